"""Adding newly released datasets to the output folder of a finished run.

Published row lists and model scores refer to response row numbers and split
parts, so the new datasets come after all others and the run's own seeds are
used again.  The outputs are written into a folder beside the old one, which
stays as it is until they are complete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenprep.inputs import Inputs
from screenprep.operators.relational import union_by_name
from screenprep.plans.folder_check import FILES, HEADER_LINES, LIST_NAME
from screenprep.plans.prepare import SPLITS_DIR, process_all
from screenprep.session import ensure_checkpoint_dir
from screenprep.sinks import storage


def run_parameters(spark: SparkSession, folder: str) -> dict[str, str]:
    """The parameters that a run wrote into its output folder."""
    return dict(r.value.split("=", 1) for r in spark.read.text(f"{folder}/part-*").collect())


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    """``output``, its ``rows`` after the header and a ``digest`` of all its lines in any order.

    The train, test and val lists of a split are one output; a line that moves
    between them changes the digest.
    """
    files = [name for name in FILES if storage.exists(spark, f"{folder}/{FILES[name]}")]
    path = f"{folder}/{SPLITS_DIR}"
    lists = [(n, n if n.endswith("_all") else n.rpartition("_")[0], 0) for n in storage.partition_values(spark, path, "name") if LIST_NAME.fullmatch(n)]
    outputs = spark.createDataFrame([(n, n, HEADER_LINES[n]) for n in files] + lists, "name string, output string, header int")
    lines = [spark.read.text(f"{folder}/{FILES[n]}").select(F.lit(n).alias("name"), "value") for n in files]
    if lists:
        lines.append(spark.read.option("basePath", path).schema("value string, name string").text(path).select("name", "value"))
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), "name", "value").cast("decimal(20,0)"))
    found = union_by_name(lines).groupBy("name").agg(F.count("*").alias("n"), total(0).alias("one"), total(1).alias("other"))
    found = outputs.join(found, "name", "left")  # an empty list has no lines
    return found.groupBy("output").agg(
        F.sum(F.coalesce("n", F.lit(0)) - F.col("header")).alias("rows"), F.struct(F.sum("one"), F.sum("other")).alias("digest")
    )


def add_datasets(spark: SparkSession, root: str, folder: str, new_datasets: Sequence[str]) -> DataFrame:
    """Add ``new_datasets`` to the outputs in ``folder`` and tell what changed.

    ``root`` holds the tables of all datasets, old and new.  Afterwards
    ``folder`` holds the outputs of a run over all of them; old response rows
    keep their numbers and old units their parts.  The former outputs stay
    beside it under the name ``<folder>-before-<id>``.  A run that stops earlier
    leaves ``folder`` as it was; only between the two last renames do the former
    outputs stand under that other name alone.

    Returns ``output``, ``rows_before`` (null for a new file), ``rows_after``
    and ``changed`` for every file; the three lists of a split are one row.
    Fails before anything is written if the folder's datasets and the new ones
    aren't together those of ``root``.
    """
    ensure_checkpoint_dir(spark)
    folder = folder.rstrip("/")
    params = run_parameters(spark, folder)
    order = Inputs(spark, root).order
    present = {n.removesuffix("_all") for n in storage.partition_values(spark, f"{folder}/{SPLITS_DIR}", "name") if n.endswith("_all")}
    if present & set(new_datasets) or present | set(new_datasets) != set(order.eligible):
        raise ValueError(f"{folder} holds {sorted(present)}; with {sorted(new_datasets)} these aren't the datasets with experiments: {sorted(order.eligible)}")

    id_ = uuid.uuid4().hex
    following, before = f"{folder}-next-{id_}", f"{folder}-before-{id_}"
    process_all(
        spark, root, following, params["split_type"], int(params["num_splits"]), [int(s) for s in params["seeds"].split(",")],
        metrics=params["metrics"].split(","), ratio=[int(r) for r in params["ratio"].split(":")],
        added=json.loads(params["added"]) + [n for n in order.ranked if n in new_datasets],
    )
    old = _contents(spark, folder).select("output", F.col("rows").alias("rows_before"), F.col("digest").alias("old"))
    changes = _contents(spark, following).join(old, "output", "left").select(
        "output", "rows_before", F.col("rows").alias("rows_after"), (~F.col("digest").eqNullSafe(F.col("old"))).alias("changed")
    ).checkpoint()
    storage.rename(spark, folder, before)
    storage.rename(spark, following, folder)
    return changes
