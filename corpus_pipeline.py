"""From raw documents to a training mix, in five stages.

Every stage takes (spark, docs, root) and returns what it keeps of ``docs``,
the documents table or the stage before.  ``root`` is the folder with the other
tables.  ``run`` writes each result as Parquet below the session's shared
checkpoint folder and reads it again for the next stage, so a lost executor
never costs more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenprep.llm.boilerplate import without_shared_lines
from screenprep.llm.decontamination import overlaps
from screenprep.llm.mixing import mixed
from screenprep.llm.near_duplicates import near_duplicates
from screenprep.llm.quality import fit_quality, quality_scores
from screenprep.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones, does not reject."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scores = quality_scores(docs, fit_quality(docs, labels))
    return docs.join(scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that many sources share; one that held nothing else goes.

    ``n_chars`` is counted again where lines were removed.
    """
    found = without_shared_lines(docs).where("lines_removed = 0 or text <> ''")
    chars = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return found.withColumn("n_chars", chars).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    found = overlaps(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def training_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of the mix, with the number of ``copies`` to train on, in place of any such column."""
    docs = docs.drop("copies")
    taken = mixed(docs).where("copies > 0").select("doc_id", "copies")
    return docs.join(taken, "doc_id").select(*docs.columns, "copies")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_texts),
    ("source mixing", training_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        out = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
