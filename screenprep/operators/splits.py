"""Repeated, seeded train/test/validation splits over units (pairs, drugs or samples).

Within one (dataset, split) the n distinct units are ordered by a seeded 64-bit
hash of the unit, ties broken by the unit itself; with 0-based rank r a unit
goes to train when r < ceil(8n/10), to test when r < ceil(9n/10), else to val.
So train holds ceil(0.8n) units and test and val each hold 0.1n rounded up or
down: the shares hold over units, and units never straddle parts.

Ranks are never materialised.  Only the two *cut* units (those of rank
ceil(0.8n) and ceil(0.9n)) are found: units are counted per hash-prefix bucket,
the buckets holding the cut ranks are located from cumulative counts, and only
the units of those two buckets (about n / 4096 each) are ranked.  A row is
then placed by comparing its unit's (hash, unit) with the cuts, through a
broadcast of one row per (dataset, split).  The result depends only on the seeds and the set of units, not on row
order or partitioning.
"""

from __future__ import annotations

import logging
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenprep.constants import SPLIT_PARTS, SPLIT_RATIO, SPLIT_TYPES

log = logging.getLogger("screenprep")

# Hash-prefix bits used to bucket units when locating the cuts.
BUCKET_BITS = 12

UNIT_COLUMNS = {
    "mixed_set": ("improve_sample_id", "improve_drug_id"),
    "drug_blind": ("improve_drug_id",),
    "cancer_blind": ("improve_sample_id",),
}


def resolve_seeds(num_splits: int, seeds: Sequence[int] | None) -> list[int]:
    """The seeds of the run: the given ones (their count must equal num_splits) or new random ones."""
    if num_splits < 1:
        raise ValueError("num_splits must be at least 1")
    if seeds is None:
        rng = random.SystemRandom()
        drawn = [rng.randrange(0, 2**31 - 1) for _ in range(num_splits)]
        log.warning("no seeds given; splits use seeds %s", ",".join(map(str, drawn)))
        return drawn
    seeds = [int(s) for s in seeds]
    if len(seeds) != num_splits:
        raise ValueError(f"{len(seeds)} seeds given for {num_splits} splits; the counts must be equal")
    return seeds


def unit_columns(split_type: str) -> tuple[str, ...]:
    if split_type not in SPLIT_TYPES:
        raise ValueError(f"unknown split type {split_type!r}; expected one of {', '.join(SPLIT_TYPES)}")
    return UNIT_COLUMNS[split_type]


def _order_key(units: Sequence[str]) -> Column:
    return F.struct(F.col("_h"), *[F.col(u) for u in units])


def _hashed(df: DataFrame, units: Sequence[str]) -> DataFrame:
    return df.withColumn("_h", F.xxhash64(F.col("seed"), *[F.col(u) for u in units]))


def split_cuts(
    unit_rows: DataFrame,
    units: Sequence[str],
    seeds: Sequence[int],
    ratio: Sequence[int] = SPLIT_RATIO,
) -> DataFrame:
    """Per (dataset, split_id): seed, unit count n and the two cut keys (NULL = beyond the last unit).

    ``unit_rows`` holds ``dataset`` and the unit columns, repeats allowed.  The
    distinct units are computed once and checkpointed.  They are counted per
    hash bucket; that count table (at most datasets x splits x 2^BUCKET_BITS
    rows) is checkpointed too.  The cut units are then found among the units
    of the two target buckets only, filtered out before any shuffle.
    """
    total = int(sum(ratio))
    first, second = int(ratio[0]), int(ratio[0] + ratio[1])
    seed_array = F.array(*[F.lit(int(s)).cast("long") for s in seeds])

    def per_split(df: DataFrame) -> DataFrame:
        exploded = df.select("dataset", *units, F.posexplode(seed_array).alias("split_id", "seed"))
        return _hashed(exploded, units).withColumn("_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))

    # Distinct units are far fewer than rows; both passes below read this checkpoint.
    distinct_units = unit_rows.select("dataset", *units).distinct().checkpoint(eager=True)
    counts = per_split(distinct_units).groupBy("dataset", "split_id", "seed", "_b").agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy("dataset", "split_id")
    earlier = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        counts.select(
            "*",
            F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"),
            F.sum("_c").over(group).alias("n"),
        )
        .withColumn("_k1", F.floor((F.col("n") * first + total - 1) / total))
        .withColumn("_k2", F.floor((F.col("n") * second + total - 1) / total))
        .checkpoint(eager=True)
    )

    def inside(k: str):
        return (F.col("_before") <= F.col(k)) & (F.col(k) < F.col("_before") + F.col("_c"))

    # At most two rows per (dataset, split): bounded by the parameters.
    target = counts.where(inside("_k1") | inside("_k2")).select(
        "dataset",
        "split_id",
        "_b",
        F.explode(
            F.array(
                F.when(inside("_k1"), F.struct(F.lit(1).alias("which"), (F.col("_k1") - F.col("_before")).alias("local"))),
                F.when(inside("_k2"), F.struct(F.lit(2).alias("which"), (F.col("_k2") - F.col("_before")).alias("local"))),
            )
        ).alias("_t"),
    ).where(F.col("_t").isNotNull()).select("dataset", "split_id", "_b", "_t.which", "_t.local")

    in_target = per_split(distinct_units).join(F.broadcast(target), ["dataset", "split_id", "_b"])
    local_rank = F.row_number().over(Window.partitionBy("dataset", "split_id", "which").orderBy("_h", *units)) - 1
    picked = in_target.withColumn("_r", local_rank).where(F.col("_r") == F.col("local"))
    cut_rows = picked.groupBy("dataset", "split_id").agg(
        F.max(F.when(F.col("which") == 1, _order_key(units))).alias("cut1"),
        F.max(F.when(F.col("which") == 2, _order_key(units))).alias("cut2"),
    )
    sizes = counts.select("dataset", "split_id", "seed", "n").distinct()
    return sizes.join(cut_rows, ["dataset", "split_id"], "left")


def assign_parts(rows: DataFrame, cuts: DataFrame, units: Sequence[str]) -> DataFrame:
    """Repeat each row once per split of its dataset and add ``part`` from the cuts.

    ``rows`` needs ``dataset`` and the unit columns.  ``cuts`` has one row per
    (dataset, split) and is broadcast.
    """
    joined = _hashed(rows.join(F.broadcast(cuts.drop("n")), "dataset"), units)
    key = _order_key(units)
    part = (
        F.when(F.col("cut1").isNull() | (key < F.col("cut1")), F.lit(SPLIT_PARTS[0]))
        .when(F.col("cut2").isNull() | (key < F.col("cut2")), F.lit(SPLIT_PARTS[1]))
        .otherwise(F.lit(SPLIT_PARTS[2]))
    )
    return joined.withColumn("part", part).withColumn("split_id", F.col("split_id").cast("int")).drop(
        "_h", "cut1", "cut2", "seed"
    )


def unit_parts(unit_rows: DataFrame, cuts: DataFrame, units: Sequence[str]) -> DataFrame:
    """The part of every distinct unit in every split: (dataset, split_id, units..., part)."""
    distinct_units = unit_rows.select("dataset", *units).distinct()
    return assign_parts(distinct_units, cuts, units)
