"""Nested training subsets, to measure how a model's error falls with more data.

Within a dataset and split, the n training units (pairs, drugs or samples) are
brought into a seeded pseudo-random order; subset k is its first n / 2^k units,
rounded up.  So every subset lies within the one before, and asking for more
subsets leaves the earlier ones as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.constants import SPLIT_PARTS, SPLIT_RATIO
from screenprep.operators.numbering import dense_row_ids
from screenprep.operators.splits import assign_parts, split_cuts, unit_columns


def training_subsets(
    lists: DataFrame,
    experiments: DataFrame,
    split_type: str,
    seeds: Sequence[int],
    subsets: int = 6,
    ratio: Sequence[int] = SPLIT_RATIO,
) -> DataFrame:
    """The train rows of every split of ``lists`` with the ``smallest_subset`` that holds their unit.

    ``lists`` are internal row lists, best read from storage, since they are
    used twice.  Only units with a row there count.  The first unit outside
    each subset is looked up, and rows are placed by comparing them with these
    few, so neither rows nor units of a dataset ever meet in one task.
    """
    if subsets < 1:
        raise ValueError("subsets must be at least 1")
    units = unit_columns(split_type)
    split = ["dataset", "split_id"]
    cuts = split_cuts(experiments.select("dataset", *units), units, seeds, ratio).checkpoint()
    seed = F.element_at(F.array(*[F.lit(int(s)).cast("long") for s in seeds]), F.col("split_id") + 1)

    def train(rows: DataFrame) -> DataFrame:
        placed = assign_parts(rows, cuts, units).where(F.col("part") == SPLIT_PARTS[0]).drop("part")
        return placed.withColumn("_place", F.struct(F.xxhash64(seed, "split_id", *units).alias("hash"), *units))

    numbered = dense_row_ids(train(lists.select("dataset", *units).distinct()), [*split, "_place"], "_at")
    sizes = numbered.groupBy(*split).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    sizes = sizes.select(*split, "_first", "_n", F.explode(F.sequence(F.lit(0), F.lit(subsets - 1))).alias("_k"))
    after = sizes.select(*split, (F.col("_first") + F.ceil(F.col("_n") / F.pow(F.lit(2.0), "_k"))).alias("_at"))
    # A row per dataset, split and subset; a subset that holds all units has no unit after it.
    ends = numbered.join(F.broadcast(after), [*split, "_at"]).groupBy(*split).agg(F.collect_list("_place").alias("_ends"))
    rows = train(lists).join(F.broadcast(ends), split, "left")
    outside = F.coalesce(F.size(F.filter("_ends", lambda end: end <= F.col("_place"))), F.lit(0))
    return rows.withColumn("smallest_subset", (F.lit(subsets - 1) - outside).cast("int")).drop("_ends", "_place")
