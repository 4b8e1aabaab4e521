"""Column expressions and small DataFrame helpers shared by the operators."""

from strata.functions.columns import (
    Era,
    era_label,
    family_key,
    labelled_counts,
    noon_day,
    ntz,
    five_year_eras,
    rows_equal_key,
    with_one_row,
)

__all__ = [
    "Era",
    "era_label",
    "family_key",
    "labelled_counts",
    "noon_day",
    "ntz",
    "five_year_eras",
    "rows_equal_key",
    "with_one_row",
]
