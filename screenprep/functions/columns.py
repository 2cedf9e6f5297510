"""Scalar column expressions.

Everything here compiles to JVM-side Catalyst expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenprep.constants import (
    COPY_NUMBER_EDGES,
    COPY_NUMBER_LABELS,
    LATE_AFTER_MICROS,
    MICROS_PER_DAY,
    SAMPLE_PREFIX,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked_not_null(c: str | Column, message: str) -> Column:
    """The column itself, failing the job with ``message`` on the first NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)


def sample_label(c: str | Column) -> Column:
    """'SAMPLE_ID_' followed by the decimal integer sample id."""
    return F.concat(F.lit(SAMPLE_PREFIX), _col(c).cast("long").cast("string"))


def copy_number_class(c: str | Column) -> Column:
    """Right-closed copy-number classes -2..2; the lowest edge is included, values outside are NULL.

    ``Bucketizer`` would put a value on an inner edge into the upper bin, so the
    bins are written as a CASE chain instead.
    """
    v = _col(c)
    edges, labels = COPY_NUMBER_EDGES, COPY_NUMBER_LABELS
    expr = F.when(v.isNull() | (v < F.lit(edges[0])) | (v > F.lit(edges[-1])), F.lit(None))
    for upper, label in zip(edges[1:], labels):
        expr = expr.when(v <= F.lit(upper), F.lit(label))
    return expr.cast("int")


def key_equal(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition on several columns where NULL matches NULL."""
    cond = None
    for lcol, rcol in pairs:
        part = left[lcol].eqNullSafe(right[rcol])
        cond = part if cond is None else cond & part
    return cond


def normalised_text(c: str | Column) -> Column:
    """Lower-cased text with surrounding blanks removed; blank becomes NULL."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t == F.lit(""), F.lit(None)).otherwise(t)


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def delay_micros(loaded: str | Column, assayed: str | Column) -> Column:
    return F.unix_micros(_col(loaded)) - F.unix_micros(_col(assayed))


def is_late(loaded: str | Column = "loaded_at", assayed: str | Column = "assay_date") -> Column:
    """True when the row arrived more than 30 days after it was measured."""
    return delay_micros(loaded, assayed) > F.lit(LATE_AFTER_MICROS)
