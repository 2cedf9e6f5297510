"""Read a written feature matrix back into long form.

A matrix file holds gene header lines (``name<TAB>value...``), then one line
per sample (``label<TAB>value...``), values in gene-position order.  Lines
are split into arrays and exploded with their positions, in parallel per
part file; empty fields come back as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_matrix(spark: SparkSession, path: str, header_names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(cells, genes) of a matrix file.

    ``cells``: improve_sample_id (label), gene_pos, value (text, NULL when empty).
    ``genes``: gene_pos and one text column per header line.
    """
    lines = spark.read.text(path).select(F.split("value", "\t", -1).alias("_f"))
    lines = lines.select(F.col("_f")[0].alias("_label"), F.slice("_f", 2, F.size("_f")).alias("_v"))
    is_header = F.col("_label").isin(list(header_names))
    cells = lines.where(~is_header).select(
        F.col("_label").alias("improve_sample_id"), F.posexplode("_v").alias("gene_pos", "value")
    ).select("improve_sample_id", "gene_pos", F.when(F.col("value") != "", F.col("value")).alias("value"))
    headers = lines.where(is_header).select("_label", F.posexplode("_v").alias("gene_pos", "value"))
    genes = headers.groupBy("gene_pos").pivot("_label", list(header_names)).agg(
        F.first(F.when(F.col("value") != "", F.col("value")))
    )
    return cells, genes
