"""Checking a finished output folder before models are trained from it.

Only the folder is read, and nothing in it is changed.  Lines are numbered per
file block: a task never holds more than one block of a file in order, and the
blocks' few totals give each block its first line number.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenprep.constants import SPLIT_PARTS
from screenprep.operators.relational import union_by_name
from screenprep.plans.prepare import COPY_NUMBER_HEADER, EXPRESSION_HEADER, FEATURE_FILES, RESPONSE_FILE, SPLITS_DIR
from screenprep.session import ensure_checkpoint_dir
from screenprep.sinks import storage

FILES = {"response": RESPONSE_FILE, **FEATURE_FILES}
HEADER_LINES = {
    "response": 1,
    "cancer_gene_expression": len(EXPRESSION_HEADER),
    "cancer_copy_number": len(COPY_NUMBER_HEADER),
    "cancer_discretized_copy_number": len(COPY_NUMBER_HEADER),
    "cancer_mutation_count": len(COPY_NUMBER_HEADER),
    "drug_SMILES": 1,
}
LIST_NAME = re.compile(r"(.*)_(?:all|split_([0-9]+)_(?:" + "|".join(SPLIT_PARTS) + "))", re.DOTALL)


def _numbered(lines: DataFrame, output: str | Column, value: Column) -> DataFrame:
    """``output``, ``line`` (from 1 in every output), ``value`` and the value on the line ``before`` it."""
    output = F.lit(output) if isinstance(output, str) else output
    block = ["output", "file", "start"]
    lines = lines.select(
        output.alias("output"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        value.alias("value"),
    ).checkpoint()
    blocks = lines.groupBy(*block).agg(F.count("*").alias("n"), F.max_by("value", "at").alias("last"))
    earlier = Window.partitionBy("output").orderBy("file", "start")
    blocks = blocks.select(
        *block,
        F.coalesce(F.sum("n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lag("last").over(earlier).alias("last"),
    )
    inside = Window.partitionBy(*block).orderBy("at")
    lines = lines.select("*", F.row_number().over(inside).alias("nth"), F.lag("value").over(inside).alias("lag"))
    return lines.join(blocks, block).select(
        "output",
        (F.col("offset") + F.col("nth")).alias("line"),
        "value",
        F.when(F.col("nth") == 1, F.col("last")).otherwise(F.col("lag")).alias("before"),
    )


def _file_faults(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lines of a response or feature file with the ``fault`` of those that don't fit the header."""
    tabs = F.length("value") - F.length(F.replace("value", F.lit("\t"), F.lit("")))
    lines = _numbered(spark.read.text(f"{folder}/{FILES[name]}"), name, tabs + 1).checkpoint()
    header = lines.where("line = 1").select(F.col("value").alias("fields"))
    fault = F.when(F.col("value") < F.col("fields"), "fewer fields than the header").when(
        F.col("value") > F.col("fields"), "more fields than the header"
    )
    # The header is a single row.
    found = lines.join(F.broadcast(header), F.lit(True))
    return found.select("output", "line", (F.col("line") > HEADER_LINES[name]).alias("counted"), fault.alias("fault"))


def _list_faults(spark: SparkSession, folder: str, lists: list[tuple], responses: int) -> DataFrame:
    """Lines of the row lists with the ``fault`` of those that contradict another file or line."""
    path = f"{folder}/{SPLITS_DIR}"
    text = spark.read.option("basePath", path).schema("value string, name string").text(path)
    number = F.when(F.col("value").rlike("^[0-9]+$"), F.expr("try_cast(value AS long)"))
    names = F.broadcast(spark.createDataFrame(lists, "output string, dataset string, split_id string"))
    lines = _numbered(text, F.col("name"), number).join(names, "output").checkpoint()
    listed = lines.where("split_id IS NULL").select("dataset", "value", F.lit(True).alias("listed")).distinct()
    parts = lines.where("split_id IS NOT NULL")
    shared = parts.groupBy("dataset", "split_id", "value").agg((F.min("output") < F.max("output")).alias("shared"))
    known = shared.join(listed, ["dataset", "value"], "left")
    beyond = F.col("value").isNull() | (F.col("value") >= responses)
    fault = (
        F.when(beyond, "not the number of a response line")
        .when(F.col("value") <= F.col("before"), "does not exceed the line before")
        .when(F.col("split_id").isNotNull() & F.col("listed").isNull(), "missing from the dataset's list")
        .when(F.col("shared"), "also in another part of the split")
    )
    found = lines.join(known, ["dataset", "split_id", "value"], "left")
    return found.select("output", "line", F.lit(True).alias("counted"), fault.alias("fault"))


def check_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file that a full preparation run leaves in ``folder``.

    Expected are the response, the five feature files and, for every dataset
    and split number found in the names of row lists, the dataset's list and
    the split's train, test and val lists.  ``status`` is 'missing' (also for a
    file without its header), 'bad' or 'ok'; ``lines`` counts lines after the
    header and ``bad_lines`` those with a fault.  ``first_bad_line`` counts
    from 1, header included, and ``fault`` says what is wrong there.
    """
    ensure_checkpoint_dir(spark)
    folder = folder.rstrip("/")
    files = [name for name in FILES if storage.exists(spark, f"{folder}/{FILES[name]}")]
    present = set(storage.partition_values(spark, f"{folder}/{SPLITS_DIR}", "name"))
    named = [m.groups() for m in map(LIST_NAME.fullmatch, present) if m]
    splits = sorted({split for _, split in named if split is not None}, key=int)
    lists = [
        row
        for dataset in sorted({d for d, _ in named})
        for row in [(f"{dataset}_all", dataset, None), *((f"{dataset}_split_{i}_{p}", dataset, i) for i in splits for p in SPLIT_PARTS)]
    ]
    checked = [_file_faults(spark, folder, name) for name in files]
    if present:
        responses = checked[0].where("counted").count() if "response" in files else 0
        checked.append(_list_faults(spark, folder, lists, responses))
    expected = [(name, False) for name in FILES] + [(name, name in present) for name, _, _ in lists]
    expected = spark.createDataFrame(expected, "output string, found boolean")
    if not checked:
        checked = [expected.limit(0).select("output", F.lit(0).alias("line"), "found", F.lit("").alias("fault")).toDF("output", "line", "counted", "fault")]
    bad = F.when(F.col("fault").isNotNull(), F.col("line"))
    totals = union_by_name(checked).groupBy("output").agg(
        F.count_if("counted").alias("lines"), F.count(bad).alias("bad_lines"), F.min(bad).alias("first_bad_line"), F.min_by("fault", bad).alias("fault")
    )
    # An empty list is a folder without lines.
    found = F.col("found") | F.col("lines").isNotNull()
    count = lambda c: F.when(found, F.coalesce(c, F.lit(0))).cast("long").alias(c)
    status = F.when(~found, "missing").when(F.col("bad_lines") > 0, "bad").otherwise("ok")
    return expected.join(totals, "output", "left").select(
        "output", status.alias("status"), count("lines"), count("bad_lines"), F.col("first_bad_line").cast("long"), "fault"
    )
