"""Readers for the raw screening tables."""

from screenprep.sources.tables import (
    SCHEMAS,
    MissingColumnsError,
    RunReport,
    read_raw,
    read_typed,
    typed,
)

__all__ = ["SCHEMAS", "MissingColumnsError", "RunReport", "read_raw", "read_typed", "typed"]
