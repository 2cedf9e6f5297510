"""Which untested drugs to try next on every sample.

The expected response of a pair is the overall mean plus what is peculiar to
its sample and to its drug, both drawn towards zero where few pairs speak for
them.  So all samples share one order of drugs: a sample's best untested drugs
lie among its first k + t, where t is the number of drugs tested on it.  No
sample is ever scored against all drugs.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from screenprep.operators.numbering import dense_row_ids
from screenprep.operators.relational import bounded_join

log = logging.getLogger("screenprep")

MOST_PRIOR = 1000.0  # keeps a slight order where samples or drugs don't seem to differ at all
PASSES = 3
GRID = 2.0**30  # effects are multiples of 1 / GRID: their sums are exact, so equal sums are ties
SAMPLE, DRUG = "improve_sample_id", "improve_drug_id"


def fit_effects(pairs: DataFrame) -> tuple[float, DataFrame, DataFrame]:
    """The mean response, and the ``effect`` of every sample and of every drug.

    ``pairs`` has one ``response`` per sample and drug, best read from storage.
    Samples and drugs take turns in explaining what the other leaves over.  An
    effect is drawn towards zero by as many pairs as the spread within groups,
    over the spread between them, calls for.
    """
    on_grid = lambda c: F.round(c * GRID) / GRID
    mean = pairs.agg(on_grid(F.avg("response"))).first()[0] or 0.0

    def left_over(key: str, others: DataFrame | None, other: str) -> DataFrame:
        rows = pairs.withColumn("effect", F.lit(0.0)) if others is None else bounded_join(pairs, others, other)
        rest = F.col("response") - F.lit(mean) - F.col("effect")
        groups = rows.groupBy(key).agg(F.count("*").alias("n"), F.avg(rest).alias("mean"), F.var_pop(rest).alias("variance")).checkpoint()
        n = F.col("n")
        prior = _prior(groups.agg(
            F.count("*").alias("groups"), F.sum(n).alias("pairs"), F.sum(n * n).alias("squares"), F.sum(n * F.col("mean")).alias("total"),
            F.sum(n * F.col("variance")).alias("within"), F.sum(n * F.col("mean") * F.col("mean")).alias("between"),
        ).first())
        return groups.select(key, on_grid(n * F.col("mean") / (n + F.lit(prior))).alias("effect"))

    drugs = None
    for _ in range(PASSES):
        samples = left_over(SAMPLE, drugs, DRUG)
        drugs = left_over(DRUG, samples, SAMPLE)
    return mean, samples, drugs


def _prior(sums: Row) -> float:
    """Variance within groups over the variance of the groups' true means, from an analysis of variance."""
    if not sums.pairs or sums.pairs <= sums.groups or sums.groups < 2:
        return MOST_PRIOR
    within = sums.within / (sums.pairs - sums.groups)
    between = sums.between - sums.total**2 / sums.pairs - (sums.groups - 1) * within
    between /= sums.pairs - sums.squares / sums.pairs
    return min(MOST_PRIOR, within / between) if between > 0 else MOST_PRIOR


def held_out_errors(pairs: DataFrame, seed: int = 0) -> DataFrame:
    """Root mean squared errors on a random tenth of the pairs, learned without them.

    One row: ``pairs`` held out, ``model_error``, and ``mean_error`` of always
    predicting the other pairs' mean.
    """
    held = F.pmod(F.xxhash64(F.lit(seed), SAMPLE, DRUG), F.lit(10)) == 0
    mean, samples, drugs = fit_effects(pairs.where(~held))
    rows = bounded_join(pairs.where(held), samples.withColumnRenamed("effect", "of_sample"), SAMPLE, "left")
    rows = bounded_join(rows, drugs.withColumnRenamed("effect", "of_drug"), DRUG, "left")
    off = F.col("response") - F.lit(mean)
    error = lambda c: F.sqrt(F.avg(c * c))
    none = F.lit(0.0)
    return rows.agg(
        F.count("*").alias("pairs"),
        error(off - F.coalesce("of_sample", none) - F.coalesce("of_drug", none)).alias("model_error"),
        error(off).alias("mean_error"),
    )


def untested_drugs(pairs: DataFrame, tested: DataFrame, k: int) -> DataFrame:
    """Per sample of ``pairs``, the ``k`` drugs with the lowest predicted response that were never tested on it.

    ``tested`` holds the samples and drugs to leave out, repeats allowed.
    Returns sample, ``rank`` from 1, drug and ``predicted``; ties go by drug id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    mean, samples, drugs = fit_effects(pairs)
    places = dense_row_ids(drugs, ["effect", DRUG], "place").checkpoint()
    n = places.count()
    done = bounded_join(tested.select(SAMPLE, DRUG).distinct(), places.select(DRUG, "place"), DRUG, small_rows=n)
    done = done.select(SAMPLE, "place").checkpoint()
    counts = done.groupBy(SAMPLE).agg(F.count("*").alias("t"))
    last: Column = F.least(F.lit(n), F.col("t") + k) - 1
    tried = samples.join(counts, SAMPLE).withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    rank = F.row_number().over(Window.partitionBy(SAMPLE).orderBy("place"))
    best = tried.join(done, [SAMPLE, "place"], "left_anti").withColumn("rank", rank).where(F.col("rank") <= k)
    found = bounded_join(best.withColumnRenamed("effect", "of_sample"), places, "place", small_rows=n)
    return found.select(SAMPLE, "rank", DRUG, (F.lit(mean) + F.col("of_sample") + F.col("effect")).alias("predicted"))


def log_errors(pairs: DataFrame) -> None:
    """Tell how well responses can be predicted, beside the plain mean."""
    found = held_out_errors(pairs).first()
    if found.pairs:
        log.warning("%d held-out pairs: error %.4g, of the mean %.4g", found.pairs, found.model_error, found.mean_error)
