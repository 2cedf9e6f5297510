"""The response table, the per-dataset row lists and the split lists.

The response table stacks every dataset's dose-response fits as one row per
(dataset, experiment key) with one column per listed metric.  Its dense
``row_id`` is the identity the split lists refer to: every list of a run is
derived from one numbered response frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.constants import EXPERIMENT_KEY, METRICS, SPLIT_RATIO
from screenprep.functions.columns import checked_not_null, key_equal, sample_label
from screenprep.operators.numbering import dense_row_ids
from screenprep.operators.relational import DatasetOrder
from screenprep.operators.splits import assign_parts, resolve_seeds, split_cuts, unit_columns

LIST_COLUMNS = (
    "dataset",
    "source_dataset",
    "row_id",
    "improve_sample_id",
    "improve_chem_id",
    "time",
    "study",
)


def check_metrics(metrics: Sequence[str]) -> None:
    unknown = [m for m in metrics if m not in METRICS]
    if unknown or not metrics:
        raise ValueError(f"unknown metrics {unknown}; expected some of {', '.join(METRICS)}")


def response_keys(experiments: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """One row per (dataset, experiment key) of ``experiments``, with its metrics and whether any is ``listed``.

    One aggregation (combined map-side) pivots the metrics: each metric column
    is the mean of the key's non-null values of exactly that metric name.
    """
    metric = F.col("dose_response_metric")
    value = F.col("dose_response_value")
    keyed = experiments.select(
        "dataset",
        checked_not_null("improve_sample_id", "experiments: improve_sample_id is null").alias("improve_sample_id"),
        "improve_drug_id",
        "time",
        "study",
        "dose_response_metric",
        "dose_response_value",
    )
    return keyed.groupBy("dataset", *EXPERIMENT_KEY).agg(
        F.max(metric.isin(list(metrics)).cast("int")).alias("listed"),
        *[F.avg(F.when(metric == F.lit(m), value)).alias(m) for m in metrics],
    )


def numbered_keys(keys: DataFrame, order: DatasetOrder, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Internal response frame: row_id, dataset, numeric sample id, drug id, time, study, metrics.

    ``keys`` are those of ``response_keys``; keys with no listed metric give no
    row.  Rows are numbered in the order (dataset precedence, sample, drug,
    time, study), NULLs first.
    """
    if not order.eligible:
        raise ValueError("experiments is empty: no dataset has an experiments row")
    wide = keys.where(F.col("listed") == 1).drop("listed").withColumn("_rank", order.rank("dataset"))
    numbered = dense_row_ids(wide, ["_rank", *EXPERIMENT_KEY], "row_id")
    return numbered.select("row_id", "dataset", *EXPERIMENT_KEY, *metrics)


def numbered_response(experiments: DataFrame, order: DatasetOrder, metrics: Sequence[str] = METRICS) -> DataFrame:
    """The response frame of ``numbered_keys``, straight from the experiments."""
    return numbered_keys(response_keys(experiments, metrics), order, metrics)


def response_output(numbered: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Public layout: labelled samples and the drug id as ``improve_chem_id``."""
    return numbered.select(
        "row_id",
        "dataset",
        sample_label("improve_sample_id").alias("improve_sample_id"),
        F.col("improve_drug_id").alias("improve_chem_id"),
        "time",
        "study",
        *metrics,
    )


def row_lists(
    numbered: DataFrame, experiments: DataFrame, same_dataset: bool = False, values: Sequence[str] = ()
) -> DataFrame:
    """Internal row lists: (dataset, source_dataset, row_id, sample, drug, time, study).

    For every dataset D with experiments, the response rows whose key occurs in
    any experiments row of D (whatever the metric), NULL matching NULL.  The
    response row's own dataset is not compared unless ``same_dataset``, so a
    key shared by two datasets lists both datasets' rows for each of them.
    ``values`` names columns of the response rows to carry along.
    """
    keys = experiments.select(F.col("dataset").alias("_list_dataset"), *EXPERIMENT_KEY).distinct()
    resp = numbered.select(
        F.col("dataset").alias("source_dataset"), "row_id", *[F.col(k).alias(f"_r_{k}") for k in EXPERIMENT_KEY], *values
    )
    cond = key_equal(keys, resp, [(k, f"_r_{k}") for k in EXPERIMENT_KEY])
    if same_dataset:
        cond = cond & (keys["_list_dataset"] == resp["source_dataset"])
    joined = keys.join(resp, cond, "inner")
    return joined.select(
        F.col("_list_dataset").alias("dataset"),
        "source_dataset",
        "row_id",
        *[F.col(f"_r_{k}").alias(k) for k in EXPERIMENT_KEY],
        *values,
    )


def list_output(lists: DataFrame) -> DataFrame:
    return lists.select(
        "dataset",
        "source_dataset",
        "row_id",
        sample_label("improve_sample_id").alias("improve_sample_id"),
        F.col("improve_drug_id").alias("improve_chem_id"),
        "time",
        "study",
    )


def split_lists(
    lists: DataFrame,
    experiments: DataFrame,
    split_type: str = "mixed_set",
    num_splits: int = 10,
    seeds: Sequence[int] | None = None,
    ratio: Sequence[int] = SPLIT_RATIO,
    values: Sequence[str] = (),
) -> tuple[DataFrame, list[int]]:
    """Internal split lists (dataset, split_id, part, source_dataset, row_id, key...) and the seeds used.

    Units of dataset D are its distinct pairs, drugs or samples in experiments;
    each row of D's list takes the part of the unit of its own sample and drug.
    ``ratio`` gives the shares of train, test and val; ``values`` names further
    columns of ``lists`` to keep.
    """
    units = unit_columns(split_type)
    used = resolve_seeds(num_splits, seeds)
    unit_rows = experiments.select("dataset", *units)
    cuts = split_cuts(unit_rows, units, used, ratio)
    parts = assign_parts(lists, cuts, units)
    return parts.select("dataset", "split_id", "part", "source_dataset", "row_id", *EXPERIMENT_KEY, *values), used


def split_output(parts: DataFrame, values: Sequence[str] = ()) -> DataFrame:
    return parts.select(
        "dataset",
        "split_id",
        "part",
        "source_dataset",
        "row_id",
        sample_label("improve_sample_id").alias("improve_sample_id"),
        F.col("improve_drug_id").alias("improve_chem_id"),
        "time",
        "study",
        *values,
    )
