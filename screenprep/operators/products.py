"""Correlations between the columns of two sparse matrices, over the rows where both are measured.

Cells are long: (row, key, value), at most one per row and key.  Missing cells
are not zeros, so every pair of columns has its own set of common rows.  All
their sums come from matrix products with masks of the measured cells, worked
out block by block.  A block has some columns of the right side and, as far as
they fit, all of the left: each cell of the right side is shuffled once, and
only finished correlations leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.operators.numbering import dense_row_ids
from screenprep.operators.relational import bounded_join

PAIRS = 1 << 20  # pairs of columns whose sums a task holds
LEFT_COLUMNS = 1 << 16  # most columns of the left side in a block
RIGHT_COLUMNS = 256  # most columns of the right side in a block
CONSTANT = 1e-13  # share of its squares below which a column's spread is rounding only


def _dense(cells: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The columns that lists of (column, value) hold, their values by row and column, and a mask of the measured ones."""
    column, value = (np.asarray(c) for c in cells.flatten().flatten())
    row = np.repeat(np.arange(len(cells)), np.asarray(cells.value_lengths()))
    columns, at = np.unique(column, return_inverse=True)
    values, measured = np.zeros((2, len(cells), len(columns)))
    values[row, at], measured[row, at] = value, 1
    return columns, values, measured


def _block_correlations(wide: int, narrow: int, least_rows: int, own: bool):
    """A function that correlates every two columns of a block from its rows, however many there are."""

    def correlate(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_a, first_b = key[0].as_py() * wide, key[1].as_py() * narrow
        sums = np.zeros((6, wide, narrow))
        step = max(1, PAIRS // wide)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                (i, a, in_a), (j, b, in_b) = _dense(part["a"]), _dense(part["b"])
                at = np.ix_(i - first_a, j - first_b)
                for total, x, y in zip(sums, (in_a, a, in_a, a * a, in_a, a), (in_b, in_b, b, in_b, b * b, b)):
                    total[at] += x.T @ y
        i, j = np.nonzero(sums[0] >= max(least_rows, 1))
        if own:
            i, j = (x[i + first_a < j + first_b] for x in (i, j))
        n, a, b, aa, bb, ab = sums[:, i, j]
        spread_a, spread_b = aa - a * a / n, bb - b * b / n
        varied = (spread_a > CONSTANT * aa) & (spread_b > CONSTANT * bb)
        pearson = (ab - a * b / n) / np.sqrt(np.where(varied, spread_a * spread_b, 1))
        found = (i + first_a, j + first_b, n.astype("int64"), pa.array(np.clip(pearson, -1, 1), mask=~varied))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["i", "j", "n", "pearson"])

    return correlate


def _numbered(cells: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The cells with their column's number, each less its column's mean, and the columns.

    The common offset cancels out of a correlation; without it, sums of squares keep their digits.
    """
    columns = dense_row_ids(cells.groupBy("key").agg(F.avg("value").alias("centre")), ["key"], "column").checkpoint()
    n = columns.count()
    cells = bounded_join(cells, columns, "key", small_rows=n)
    return cells.select("row", "column", (F.col("value") - F.col("centre")).alias("value")), columns.select("key", "column"), n


def correlations(left: DataFrame, right: DataFrame | None, least_rows: int) -> DataFrame:
    """Pearson correlation of every column of ``left`` with every one of ``right``.

    Returns ``left_key``, ``right_key``, ``n`` (common rows, at least
    ``least_rows``) and ``pearson``, NULL where either column is constant over
    the common rows.  Without ``right``, the columns of ``left`` are paired with
    each other, each two once, the smaller key first.

    ``left`` should be the side with fewer cells: it is broadcast if it is small enough.
    """
    own = right is None
    if not own:
        left = bounded_join(left, right.select("row").distinct(), "row", "left_semi")
    a, a_columns, a_n = _numbered(left)
    b, b_columns, b_n = (a, a_columns, a_n) if own else _numbered(right)
    wide = max(1, min(a_n, LEFT_COLUMNS))
    narrow = min(RIGHT_COLUMNS, PAIRS // wide)
    block = lambda size: F.floor(F.col("column") / size).cast("int")
    packed = lambda cells, name: cells.agg(F.collect_list(F.struct("column", "value")).alias(name))
    profiles = packed(a.groupBy(block(wide).alias("i"), "row"), "a").checkpoint()
    cells = profiles.agg(F.sum(F.size("a"))).first()[0] or 0
    # Products take far longer than reading, so the blocks go to all tasks instead of being packed by size.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = b.select(block(narrow).alias("j"), "row", "column", "value").repartition(tasks, "j")
    rows = bounded_join(packed(dealt.groupBy("j", "row"), "b"), profiles, "row", small_rows=cells)
    found = rows.select("i", "j", "a", "b").groupBy("i", "j").applyInArrow(
        _block_correlations(wide, narrow, least_rows, own), "i long, j long, n long, pearson double"
    )
    found = bounded_join(found, a_columns.toDF("left_key", "i"), "i", small_rows=a_n)
    found = bounded_join(found, b_columns.toDF("right_key", "j"), "j", small_rows=b_n)
    return found.select("left_key", "right_key", "n", "pearson")
