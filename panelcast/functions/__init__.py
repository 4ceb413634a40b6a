"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from panelcast.functions.columns import (
    all_present,
    canonical_key,
    clamp,
    null_as_text,
    safe_div,
    series_label,
    utc_day,
)

__all__ = ["all_present", "canonical_key", "clamp", "null_as_text", "safe_div", "series_label", "utc_day"]
