"""How the response to drugs goes with expression, mutations and the response to other drugs.

A sample's response to a drug is the mean of one metric over all response rows
of that sample and drug, whatever their dataset, time and study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.constants import METRICS
from screenprep.operators.products import correlations
from screenprep.operators.relational import bounded_join

ROUNDING = 1e-12  # share of a drug's squares that subtraction may leave of nothing


def sample_responses(response: DataFrame, metric: str) -> DataFrame:
    """One row per sample and drug with a finite mean of ``metric``."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {', '.join(METRICS)}")
    value = F.col(metric)
    rows = response.where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    return rows.groupBy("improve_sample_id", "improve_drug_id").agg(F.avg(metric).alias("response"))


def _cells(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.select(F.col("improve_sample_id").alias("row"), F.col(key).alias("key"), F.col(value).cast("double").alias("value"))


def expression_response_association(responses: DataFrame, expression: DataFrame, min_samples: int) -> DataFrame:
    """Per drug and gene, the correlation of response and measured expression over samples that have both."""
    finite = F.col("transcriptomics").isNotNull() & (F.abs(F.col("transcriptomics")) < float("inf"))
    genes = expression.where((F.col("entrez_id") != 0) & finite)
    found = correlations(_cells(responses, "improve_drug_id", "response"), _cells(genes, "entrez_id", "transcriptomics"), min_samples)
    return found.select(F.col("left_key").alias("improve_chem_id"), F.col("right_key").alias("entrez_id"), F.col("n").alias("samples"), "pearson")


def drug_response_similarity(responses: DataFrame, min_samples: int) -> DataFrame:
    """Per two drugs, the correlation of their responses over samples tested with both."""
    found = correlations(_cells(responses, "improve_drug_id", "response"), None, min_samples)
    return found.select(F.col("left_key").alias("drug_a"), F.col("right_key").alias("drug_b"), F.col("n").alias("samples"), "pearson")


def mutation_response_association(responses: DataFrame, counts: DataFrame, min_samples: int) -> DataFrame:
    """Per drug and gene, mean responses of mutated and other samples, and Welch's t.

    Only mutated samples are listed and summed.  What the others add up to is
    the drug's total less that.  Responses are taken relative to the drug's
    mean, so that the subtraction keeps their digits.
    """
    profiled = counts.select("improve_sample_id").distinct()
    tested = bounded_join(responses, profiled, "improve_sample_id", "left_semi")
    means = tested.groupBy("improve_drug_id").agg(F.avg("response").alias("centre"))
    tested = bounded_join(tested, means, "improve_drug_id").withColumn("off", F.col("response") - F.col("centre")).checkpoint()
    sums = (F.count("*").alias("n"), F.sum("off").alias("s"), F.sum(F.col("off") * F.col("off")).alias("ss"))
    totals = tested.groupBy("improve_drug_id", "centre").agg(*sums).toDF("improve_drug_id", "centre", "all_n", "all_s", "all_ss")

    mutated = counts.where("mutation_count > 0").select("improve_sample_id", "entrez_id")
    pairs = tested.join(mutated, "improve_sample_id").groupBy("improve_drug_id", "entrez_id").agg(*sums).where(F.col("n") >= min_samples)
    pairs = bounded_join(pairs, totals, "improve_drug_id").withColumn("other_n", F.col("all_n") - F.col("n")).where(F.col("other_n") >= min_samples)

    def group(n, s, ss):
        spread = ss - s * s / n
        return s / n, F.when(spread > ROUNDING * F.col("all_ss"), spread / (n - 1) / n).otherwise(0.0)

    mean, error = group(F.col("n"), F.col("s"), F.col("ss"))
    other_mean, other_error = group(F.col("other_n"), F.col("all_s") - F.col("s"), F.col("all_ss") - F.col("ss"))
    return pairs.select(
        F.col("improve_drug_id").alias("improve_chem_id"), "entrez_id", F.col("n").alias("mutated_samples"), F.col("other_n").alias("other_samples"),
        (F.col("centre") + mean).alias("mean_mutated"), (F.col("centre") + other_mean).alias("mean_other"),
        F.when(error + other_error > 0, (mean - other_mean) / F.sqrt(error + other_error)).alias("welch_t"),
    )
