"""Column-level helpers: rounding, parsing of raw text, bronze path parts."""

from macroseries.functions.rounding import round_half_away, round_half_even
from macroseries.functions.parsing import (
    DECIMAL_LITERAL,
    DAY_FIRST_DATE,
    date_status,
    parse_day_first_date,
    parse_value,
    value_status,
)
from macroseries.functions.paths import file_run_date, series_folder, snapshot_path
from macroseries.functions.ratios import pct_change

__all__ = [
    "DECIMAL_LITERAL",
    "DAY_FIRST_DATE",
    "date_status",
    "file_run_date",
    "parse_day_first_date",
    "parse_value",
    "pct_change",
    "round_half_away",
    "round_half_even",
    "series_folder",
    "snapshot_path",
    "value_status",
]
