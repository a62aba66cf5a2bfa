"""Patterns and value sets that define how extract text is read and checked."""

# A number as the float parser accepts it: optional padding and sign, digits
# with an optional fraction (or a bare fraction), optional exponent.
FLOAT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# A 64-bit integer as text: optional padding and sign, ASCII digits.
INT = r"^\s*[+-]?\d+\s*\z"

# Month/day/year with one- or two-digit month and day and a four-digit year.
MDY = r"^\d{1,2}/\d{1,2}/\d{4}\z"
MDY_FORMAT = "M/d/yyyy"

# Leading and trailing Unicode white space.
STRIP = r"(?U)^\s+|\s+\z"
LEADING_SPACE = r"(?U)^\s+"
TRAILING_SPACE = r"(?U)\s+\z"
ANY_SPACE_RUN = r"(?U)\s+"

# Runs of characters that are not letters, decimal digits, '_' or white space.
SPECIAL_RUN = r"(?U)[^\p{L}\p{Nd}_\s]+"

# Cells read as missing values by the delimited reader.
NA_VALUES = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)

# Marker in a mapping row for a destination column with no source.
BLANK_SOURCE = "[BLANK]"

# Delimiter names of a feed and the character each stands for; anything else is tab.
DELIMITERS = {"pipe": "|", "comma": ","}
DEFAULT_DELIMITER = "\t"

# Record separators inside an extract's text.
RECORD_BREAK = r"\r\n|\r|\n"

# Fixed texts of verdicts and messages.
SUCCESS_MESSAGE = "File processed successfully!!!!"
NO_CONFIG_MESSAGE = "No configuration found"
INVALID_TYPE_MESSAGE = "Invalid destination file"
INVALID_PAYLOAD_MESSAGE = "Invalid payload"
# The rule and the column in the message of a failed rule.
FAILED_RULE = r"(?s)^Unable to apply the rule (.*?) on column (.*)$"
DUPLICATE_KEY = "unique_columns"
DUPLICATE_MESSAGE = "Duplicate rows found!"
DEFAULT_CURRENCY = "USD"
DEFAULT_CURRENCY_COLUMN = "ccy1"

# Unicode white space as a DuckDB (RE2) character class, for reference SQL.
SQL_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# FLOAT and INT as RE2 full-match patterns.
SQL_FLOAT = r"[\t\n\x{0B}\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x{0B}\f\r ]*"
SQL_INT = r"[\t\n\x{0B}\f\r ]*[+-]?[0-9]+[\t\n\x{0B}\f\r ]*"
