"""Removing each dataset's own level and spread from merged expression values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.operators.relational import bounded_join

_INFINITE = (float("inf"), float("-inf"))


def batch_adjusted(cells: DataFrame) -> DataFrame:
    """Merged expression ``cells`` with the ``adjusted`` value beside the ``measured`` one.

    Per gene, a value's distance from its dataset's mean is scaled from the
    dataset's standard deviation to the pooled one and added to the mean over
    all datasets.  Where a dataset's values of a gene don't vary, ``adjusted``
    is that overall mean.  Values that are not finite give no row.  All sums
    are combined map-side, so a dataset or gene with many cells is no burden.
    """
    value = F.col("transcriptomics")
    cells = cells.where(value.isNotNull() & ~F.isnan(value) & ~value.isin(*_INFINITE))
    cells = cells.select("improve_sample_id", "entrez_id", "dataset", value.alias("measured"))
    own = cells.groupBy("entrez_id", "dataset").agg(
        F.count("*").alias("n"),
        F.avg("measured").alias("own"),
        F.var_pop("measured").alias("variance"),
        (F.min("measured") < F.max("measured")).alias("varies"),
    ).checkpoint()
    genes = own.groupBy("entrez_id").agg(
        (F.sum(F.col("n") * F.col("own")) / F.sum("n")).alias("grand"),
        F.sqrt(F.sum(F.col("n") * F.col("variance")) / F.sum("n")).alias("pooled"),
    )
    scaled = (F.col("measured") - F.col("own")) * F.col("pooled") / F.sqrt("variance")
    adjusted = F.when(F.col("varies") & (F.col("variance") > 0), F.col("grand") + scaled).otherwise(F.col("grand"))
    found = bounded_join(cells, own.join(genes, "entrez_id"), ["entrez_id", "dataset"])
    return found.select("improve_sample_id", "entrez_id", "dataset", "measured", adjusted.alias("adjusted"))
