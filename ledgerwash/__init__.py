"""Spark-native validation and cleansing of ERP financial extracts.

The package reads ledger-balance and exchange-rate extracts (delimited files
and JSON payloads), routes each one to its feed configuration, maps its
columns onto the feed's destination layout, accepts or rejects every file
against the ruleset's checks, applies the ruleset's ordered cleansing rules and
writes clean output together with a run log.  Every step is a DataFrame
operation, so many files and feeds run in one distributed plan.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
