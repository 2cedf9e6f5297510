"""Dense 0-based row numbers over a total order, computed in parallel.

A window ``row_number()`` without a partition runs in a single task.  Instead
the rows are range-partitioned on the order, sorted inside each partition and
given a partition-local position; each partition's offset is the number of rows
in the partitions before it.  Range boundaries are sampled, so a recomputation
could cut the ranges differently: the positioned rows are checkpointed (a
reliable checkpoint in the session's shared checkpoint folder) before the
offsets are taken, which pins one consistent cut.  The numbers only depend on
the order, so they are the same on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenprep.session import ensure_checkpoint_dir


def dense_row_ids(df: DataFrame, order: Sequence[str | Column], id_col: str = "row_id") -> DataFrame:
    """Add ``id_col`` numbering the rows 0..n-1 in ``order`` (ascending, NULLs first).

    ``order`` must be a total order on the rows (a unique key), or tied rows get
    arbitrary relative positions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sort_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the shuffle partition count.
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
        .drop("_part", "_mid", "_first", "_offset")
    )
