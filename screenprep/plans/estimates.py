"""Sketch-based estimates: distinct counts, quantiles and heavy hitters.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles keep a small,
mergeable state per group, so one pass with map-side combining serves any
input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenprep.constants import EXPERIMENT_KEY, METRICS

# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01
# Counts below this are exact: estimates under the guard are recounted exactly.
EXACT_BELOW = 1000
EXACT_GUARD = 2000
# Accuracy of percentile_approx: rank error at most n / accuracy.  Metric quantiles have few
# groups; the per-gene median has one sketch per gene, so it uses a smaller sketch that still
# keeps the rank error ten times below 1% of n.
QUANTILE_ACCURACY = 10_000
GENE_MEDIAN_ACCURACY = 1_000

UNIT_EXPRESSIONS = {
    "samples": ("improve_sample_id",),
    "drugs": ("improve_drug_id",),
    "pairs": ("improve_sample_id", "improve_drug_id"),
    "keys": EXPERIMENT_KEY,
}


def approx_distinct_units(experiments: DataFrame) -> DataFrame:
    """Per dataset: estimated distinct samples, drugs, pairs and experiment keys.

    Estimates below ``EXACT_GUARD`` are replaced by exact counts, computed only
    over the datasets that need them, whose distinct values are few.
    """
    spark = experiments.sparkSession
    exprs = {name: F.struct(*cols) for name, cols in UNIT_EXPRESSIONS.items()}
    est = experiments.groupBy("dataset").agg(
        *[F.approx_count_distinct(e, DISTINCT_RSD).alias(n) for n, e in exprs.items()]
    )
    rows = est.collect()  # one row per dataset
    result = {r["dataset"]: {n: int(r[n]) for n in exprs} for r in rows}
    need = {n: sorted(d for d, v in result.items() if v[n] < EXACT_GUARD) for n in exprs}
    wanted = sorted({d for ds in need.values() for d in ds})
    if wanted:
        aggs = []
        for n, e in exprs.items():
            if need[n]:
                aggs.append(F.count_distinct(F.when(F.col("dataset").isin(need[n]), e)).alias(n))
        exact = experiments.where(F.col("dataset").isin(wanted)).groupBy("dataset").agg(*aggs).collect()
        for r in exact:
            for n in exprs:
                if n in r.asDict() and r["dataset"] in need[n]:
                    result[r["dataset"]][n] = int(r[n])
    schema = T.StructType(
        [T.StructField("dataset", T.StringType())] + [T.StructField(n, T.LongType()) for n in exprs]
    )
    return spark.createDataFrame([(d, *[v[n] for n in exprs]) for d, v in result.items()], schema)


def approx_metric_quantiles(experiments: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    values = experiments.where(
        F.col("dose_response_metric").isin(list(metrics)) & F.col("dose_response_value").isNotNull()
    )
    grouped = values.groupBy("dataset", F.col("dose_response_metric").alias("metric")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("dose_response_value", [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    )
    return grouped.select(
        "dataset", "metric", "n", F.col("_q")[0].alias("q05"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q95")
    )


def heavy_hitter_drugs(experiments: DataFrame, share: float = 0.01) -> DataFrame:
    """Drugs holding at least ``share`` of a dataset's experiments rows.

    The per-(dataset, drug) counts are exact: drugs are a bounded reference
    list, so the aggregate has few groups and combines map-side even for a
    drug holding a large share of all rows.
    """
    counts = experiments.groupBy("dataset", "improve_drug_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy("dataset"))
    return (
        counts.withColumn("_n", total)
        .where(F.col("est_rows") >= F.lit(share) * F.col("_n"))
        .select("dataset", "improve_drug_id", "est_rows")
    )


def approx_gene_median(cells: DataFrame, value_col: str) -> DataFrame:
    return cells.groupBy("entrez_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value_col, 0.5, GENE_MEDIAN_ACCURACY).alias("median")
    )
