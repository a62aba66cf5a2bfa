"""Every query that has reference SQL returns exactly what DuckDB computes from the same tables."""

import os

import pytest

from ledgerwash import jobs
from ledgerwash.operators import catalog, ledger, mapping, reconcile, reports
from ledgerwash.sources import files

from .compare import duck, duck_rows, spark_rows

CASES = [
    ("runs_by_type", reports.RUNS_BY_TYPE_SQL),
    ("runs_by_client", reports.RUNS_BY_CLIENT_SQL),
    ("runs_by_status", reports.RUNS_BY_STATUS_SQL),
    ("runs_by_exec_type", reports.RUNS_BY_EXEC_TYPE_SQL),
    ("run_totals", reports.RUN_TOTALS_SQL),
    ("feed_failure_rates", reports.FEED_FAILURE_RATES_SQL),
    ("failure_reasons", reports.FAILURE_REASONS_SQL),
    ("feed_config_errors", catalog.FEED_CONFIG_ERRORS_SQL),
    ("latest_row", reports.LATEST_ROW_SQL),
    ("mis_dashboard", reports.MIS_DASHBOARD_SQL),
    ("enrich_with_names", reports.ENRICH_WITH_NAMES_SQL),
    ("active_feeds", reports.ACTIVE_FEEDS_SQL),
    ("linked_entities", reports.LINKED_ENTITIES_SQL),
    ("search_joined", reports.SEARCH_JOINED_SQL),
    ("search_columns", reports.SEARCH_COLUMNS_SQL),
    ("filter_by_keys", reports.FILTER_BY_KEYS_SQL),
    ("configured_options", reports.CONFIGURED_OPTIONS_SQL),
    ("sorted_page", reports.SORTED_PAGE_SQL),
    ("prefix_conflicts", reconcile.PREFIX_CONFLICTS_SQL),
    ("unreferenced_rows", reconcile.UNREFERENCED_ROWS_SQL),
    ("name_collisions", reconcile.NAME_COLLISIONS_SQL),
    ("diff_assignments", reconcile.DIFF_ASSIGNMENTS_SQL),
    ("replace_by_key", reconcile.REPLACE_BY_KEY_SQL),
    ("first_per_key", catalog.FIRST_PER_KEY_SQL),
    ("expand_rule_lists", catalog.EXPAND_RULE_LISTS_SQL),
    ("blank_columns", mapping.BLANK_COLUMNS_SQL),
    ("check_required", ledger.CHECK_REQUIRED_SQL),
    ("check_length", ledger.CHECK_LENGTH_SQL),
    ("check_currency", ledger.CHECK_CURRENCY_SQL),
    ("check_numeric", ledger.CHECK_NUMERIC_SQL),
    ("check_unique", ledger.CHECK_UNIQUE_SQL),
    ("default_currency", ledger.DEFAULT_CURRENCY_SQL),
    ("remove_duplicates", ledger.REMOVE_DUPLICATES_SQL),
    ("add_leading_zeros", ledger.ADD_LEADING_ZEROS_SQL),
    ("change_four_digit_currency_to_three", ledger.CHANGE_FOUR_DIGIT_CURRENCY_TO_THREE_SQL),
    ("empty_to_zero", ledger.EMPTY_TO_ZERO_SQL),
    ("replace_values", ledger.REPLACE_VALUES_SQL),
    ("remove_leading_zero", ledger.REMOVE_LEADING_ZERO_SQL),
    ("change_to_lowercase", ledger.CHANGE_TO_LOWERCASE_SQL),
    ("change_to_uppercase", ledger.CHANGE_TO_UPPERCASE_SQL),
    ("remove_leading_space", ledger.REMOVE_LEADING_SPACE_SQL),
    ("remove_trailing_space", ledger.REMOVE_TRAILING_SPACE_SQL),
    ("remove_whitespace_between", ledger.REMOVE_WHITESPACE_BETWEEN_SQL),
    ("remove_special_characters", ledger.REMOVE_SPECIAL_CHARACTERS_SQL),
    ("make_to_decimal", ledger.MAKE_TO_DECIMAL_SQL),
    ("remove_column", ledger.REMOVE_COLUMN_SQL),
    ("regex_rule", ledger.REGEX_RULE_SQL),
    ("parse_file_name", files.PARSE_FILE_NAME_SQL),
    ("late_arrivals", files.LATE_ARRIVALS_SQL),
    ("discover_files", files.DISCOVER_FILES_SQL),
    ("route_files", files.ROUTE_FILES_SQL),
    ("discover_headers", files.DISCOVER_HEADERS_SQL),
    ("redelivered_files", files.REDELIVERED_FILES_SQL),
]


_CONS = {}


def _con(root):
    if root not in _CONS:
        _CONS[root] = duck(root)
    return _CONS[root]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(_con(root), sql)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{name}: {g} != {w}"
