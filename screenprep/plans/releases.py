"""What newly loaded experiments change: response values, and the splits of units seen before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenprep.constants import EXPERIMENT_KEY, METRICS, SPLIT_RATIO
from screenprep.functions.columns import sample_label
from screenprep.operators.splits import assign_parts, split_cuts, unit_columns, unit_parts

SAME = 1e-9  # share of the larger magnitude within which two values count as equal


def loaded_before(moment: dt.datetime | None) -> Column:
    """Whether a row was loaded before ``moment`` (UTC unless it has a time zone); always true for None."""
    if moment is None:
        return F.lit(True)
    moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    micros = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.coalesce(F.unix_micros("loaded_at") < F.lit(micros), F.lit(False))


def release_differences(experiments: DataFrame, old: dt.datetime | None, new: dt.datetime | None) -> DataFrame:
    """Response values that differ between the rows loaded before ``old`` and those loaded before ``new``.

    Both releases come from one scan: a key's values are averaged once for each.
    """
    metric, value = F.col("dose_response_metric"), F.col("dose_response_value")
    releases = {"old": loaded_before(old), "new": loaded_before(new)}
    listed = metric.isin(list(METRICS))
    keyed = experiments.groupBy("dataset", *EXPERIMENT_KEY).agg(
        F.max(listed & releases["old"]).alias("had_key"),
        *[F.avg(F.when((metric == m) & when, value)).alias(f"{name}_{m}") for name, when in releases.items() for m in METRICS],
    )
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"old_{m}").alias("old_value"), F.col(f"new_{m}").alias("new_value")) for m in METRICS])
    rows = keyed.select("dataset", *EXPERIMENT_KEY, "had_key", F.explode(pairs).alias("v")).select("*", "v.*")
    before, after = F.col("old_value"), F.col("new_value")
    apart = F.abs(before - after) > F.lit(SAME) * F.greatest(F.abs(before), F.abs(after))
    return rows.where(before.isNull() != after.isNull()).unionByName(rows.where(apart)).select(
        "dataset", sample_label("improve_sample_id").alias("improve_sample_id"), F.col("improve_drug_id").alias("improve_chem_id"),
        "time", "study", "metric", "old_value", "new_value", (~F.col("had_key")).alias("new_key"),
    )


def _in_cohorts(experiments: DataFrame, units: Sequence[str], cutoff: dt.datetime) -> DataFrame:
    """The distinct units of every dataset; ``dataset`` also tells whether a unit was first loaded after the cutoff."""
    known = experiments.groupBy("dataset", *units).agg(F.max(loaded_before(cutoff)).alias("known"))
    return known.select(F.struct("dataset", (~F.col("known")).alias("is_new")).alias("dataset"), *units)


def extended_splits(
    experiments: DataFrame, cutoff: dt.datetime, split_type: str, seeds: Sequence[int], ratio: Sequence[int] = SPLIT_RATIO
) -> DataFrame:
    """Parts of all units; units loaded before ``cutoff`` keep theirs.

    Old and new units are cut apart from each other, each by the ratio.  So the
    old ones have the parts they had when only they existed.
    """
    units = unit_columns(split_type)
    cohorts = _in_cohorts(experiments, units, cutoff).checkpoint()
    parts = assign_parts(cohorts, split_cuts(cohorts, units, seeds, ratio), units)
    ids = [F.col(c) if c in units else F.lit(None).cast(t).alias(c) for c, t in (("improve_sample_id", "long"), ("improve_drug_id", "string"))]
    return parts.select("dataset.dataset", "split_id", *ids, "part", "dataset.is_new")


def extended_lists(lists: DataFrame, parts: DataFrame, split_type: str) -> DataFrame:
    """Response rows of every dataset, split and part under extended splits."""
    units = list(unit_columns(split_type))
    return lists.select("dataset", *units, "row_id").join(parts.select("dataset", *units, "split_id", "part"), ["dataset", *units])


def split_seed_report(experiments: DataFrame, split_type: str, seeds: Sequence[int], ratio: Sequence[int]) -> DataFrame:
    """Seed and unit counts of every dataset and split: all that is needed to make the splits again."""
    units = unit_columns(split_type)
    rows = experiments.select("dataset", *units)
    cuts = split_cuts(rows, units, seeds, ratio)
    counted = unit_parts(rows, cuts, units).groupBy("dataset", "split_id").agg(
        F.count("*").alias("units"), *[F.count(F.when(F.col("part") == p, 1)).alias(f"{p}_units") for p in ("train", "test", "val")]
    )
    seed = F.element_at(F.array(*[F.lit(int(s)).cast("long") for s in seeds]), F.col("split_id") + 1)
    return counted.select(
        "dataset", "split_id", F.lit(split_type).alias("split_type"), F.lit(":".join(map(str, ratio))).alias("ratio"),
        seed.alias("seed"), "units", "train_units", "test_units", "val_units",
    )
