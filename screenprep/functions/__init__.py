"""Column expressions used by the jobs; all are built-in Spark expressions."""

from screenprep.functions.columns import (
    checked_not_null,
    copy_number_class,
    is_late,
    key_equal,
    normalised_text,
    sample_label,
    utc_date,
)

__all__ = [
    "checked_not_null",
    "copy_number_class",
    "is_late",
    "key_equal",
    "normalised_text",
    "sample_label",
    "utc_date",
]
