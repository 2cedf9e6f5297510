"""Streaming ingest of experiments rows as they arrive.

Every job reads the experiments files as a file stream with the declared
schema, keeps its progress in a checkpoint folder and can be stopped and
restarted at any point:

* validated ingest appends clean rows and quarantined rows (with a reason) to
  two tables through Spark's exactly-once file sink;
* keyed aggregates (the response upsert, first-seen pairs, daily load counts,
  late arrivals) keep running totals in Spark's state store and add each
  micro-batch's touched keys to a stored Parquet table, whose readers take the
  latest row of a key.  On a large cluster the RocksDB state store provider
  keeps that state off the JVM heap.

Stored tables are compacted into snapshots from time to time, so that a read
touches one snapshot and the batches after it, however long a stream runs.

No watermark is used: the state keeps every key, so a late row (however
late) still updates its key exactly once.  A batch only writes a folder of its
own, and replaying it after a failure writes the same values again, so restarts
neither lose nor double count rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenprep.constants import EXPERIMENT_KEY, METRICS, MICROS_PER_DAY
from screenprep.functions.columns import delay_micros, is_late, sample_label, utc_date
from screenprep.plans.reports import CLEAN_COLUMNS, QUARANTINE_COLUMNS, quarantine_reason
from screenprep.session import ensure_checkpoint_dir, scratch_path
from screenprep.sinks import storage
from screenprep.sources.tables import typed


def experiments_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Experiments as a typed stream from a folder of Parquet files, or from one file.

    ``source`` is a storage root holding ``experiments.parquet`` or a folder of
    experiments files itself.
    """
    path = source.rstrip("/")
    if storage.is_dir(spark, f"{path}/experiments.parquet"):
        path = f"{path}/experiments.parquet"
    elif storage.exists(spark, f"{path}/experiments.parquet"):
        path = f"{path}/experiments.parquet"
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if storage.is_dir(spark, path):
        schema = spark.read.parquet(path).schema
        raw = reader.schema(schema).parquet(path)
    else:
        parent, name = os.path.split(path)
        schema = spark.read.parquet(path).schema
        raw = reader.schema(schema).option("pathGlobFilter", name).parquet(parent)
    return typed(raw, "experiments")


def _run(query) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


# Validated ingest


@dataclass(frozen=True)
class IngestPaths:
    clean: str
    quarantine: str
    checkpoints: str


def validated_ingest(stream: DataFrame, paths: IngestPaths, available_now: bool = True):
    """Start the clean and quarantine appends; returns the two streaming queries."""
    tagged = stream.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS, "reason")
    queries = []
    for df, out, name in ((clean, paths.clean, "clean"), (bad, paths.quarantine, "quarantine")):
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{paths.checkpoints}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(out))
    return queries


def validated_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all experiments rows that have arrived; return the clean table."""
    ensure_checkpoint_dir(spark)
    base = scratch_path(spark, "ingest")
    paths = IngestPaths(f"{base}/clean", f"{base}/quarantine", f"{base}/checkpoints")
    for q in validated_ingest(experiments_stream(spark, root), paths):
        _run(q)
    return spark.read.parquet(paths.clean)


# Keyed aggregates with upsert


SNAPSHOTS = "_snapshots"  # a name that Spark's readers of the table's own folder pass over


def upsert_into(table: str, keys: Sequence[str], compact_every: int | None = None):
    """A ``foreachBatch`` function that adds each batch's rows to ``table`` as a folder of its own.

    Stored data is never changed: a replayed batch replaces only its own
    folder, so a stop at any point loses nothing.  ``stored`` reads the latest
    row of every key.  After every ``compact_every`` batches the table is compacted.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, table, keys)

    return apply


def states(spark: SparkSession, table: str) -> tuple[str | None, list[int]]:
    """What a reader has to combine: the newest finished snapshot, if any, and the batches after it.

    Spark marks a folder as finished when all of its files are in place, so an
    unfinished one is never seen.
    """
    finished = lambda path: storage.exists(spark, f"{path}/_SUCCESS")
    snapshots = [(int(v.split("_")[0]), f"{table}/{SNAPSHOTS}/upto={v}") for v in storage.partition_values(spark, f"{table}/{SNAPSHOTS}", "upto")]
    upto, snapshot = max((s for s in snapshots if finished(s[1])), default=(None, None))
    batches = sorted(int(v) for v in storage.partition_values(spark, table, "batch"))
    return snapshot, [n for n in batches if (upto is None or n > upto) and finished(f"{table}/batch={n}")]


def compact(spark: SparkSession, table: str, keys: Sequence[str]) -> int:
    """Merge all states of ``table`` into one new snapshot; returns how many there were.

    Readers go over to the snapshot at once when it is finished.  A compaction
    that was stopped leaves a folder that no reader looks at, and the next one
    writes another.  Merged batches stay where they are and are no longer read.
    """
    snapshot, later = states(spark, table)
    if later:
        stored(spark, table, keys).write.parquet(f"{table}/{SNAPSHOTS}/upto={later[-1]}_{uuid.uuid4().hex}")
    return len(later) + (snapshot is not None)


def stored(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key of an upserted table; keys may hold NULLs."""
    snapshot, later = states(spark, table)
    merged = None if snapshot is None else spark.read.parquet(snapshot)
    if not later:
        return merged
    rows = spark.read.option("basePath", table).parquet(*[f"{table}/batch={n}" for n in later])
    if merged is not None:
        rows = rows.unionByName(merged.withColumn("batch", F.lit(later[0] - 1)))
    # Column by column: numbers and times are then merged in hash tables, a struct only by sorting all rows.
    values = [F.max_by(c, "batch").alias(c) for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(*values)


def keyed_aggregate(
    stream: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    table: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int | None = None,
):
    """Start a running aggregate by ``keys`` whose touched keys are upserted into ``table``."""
    grouped = stream.groupBy(*keys).agg(*aggs)
    # An empty first part gives the table its columns, also before a row arrives.
    stream.sparkSession.createDataFrame([], grouped.schema).write.mode("overwrite").parquet(f"{table}/batch=-1")
    writer = (
        grouped.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_into(table, keys, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


RESPONSE_KEY = ("dataset", *EXPERIMENT_KEY)
PAIR_KEY = ("dataset", "improve_sample_id", "improve_drug_id")
DAY_KEY = ("dataset", "load_day")
MONTH_KEY = ("dataset", "assay_month")


def response_state_aggs(metrics: Sequence[str] = METRICS) -> list[Column]:
    metric, value = F.col("dose_response_metric"), F.col("dose_response_value")
    listed = metric.isin(list(metrics))
    aggs = [
        F.count(F.when(listed, F.lit(1))).alias("_listed"),
        F.max(F.when(listed, F.col("loaded_at"))).alias("last_loaded_at"),
    ]
    for m in metrics:
        hit = (metric == F.lit(m)) & value.isNotNull()
        aggs += [F.sum(F.when(hit, value)).alias(f"_{m}_sum"), F.count(F.when(hit, F.lit(1))).alias(f"_{m}_n")]
    return aggs


def response_from_state(state: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """The stored running totals as response rows (keys with a listed metric only)."""
    return state.where(F.col("_listed") > 0).select(
        "dataset",
        sample_label("improve_sample_id").alias("improve_sample_id"),
        F.col("improve_drug_id").alias("improve_chem_id"),
        "time",
        "study",
        *[(F.col(f"_{m}_sum") / F.when(F.col(f"_{m}_n") > 0, F.col(f"_{m}_n"))).alias(m) for m in metrics],
        "last_loaded_at",
    )


def response_upsert(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, compact_every: int | None = None):
    """Start the response upsert: running metric sums per response key, upserted per batch."""
    return keyed_aggregate(stream, list(RESPONSE_KEY), response_state_aggs(), table, checkpoint, available_now, compact_every)


def response_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Keep a stored response table current from the arriving rows; return it."""
    base = scratch_path(spark, "response-upsert")
    _run(response_upsert(experiments_stream(spark, root), f"{base}/table", f"{base}/checkpoint"))
    return response_from_state(stored(spark, f"{base}/table", RESPONSE_KEY))


def first_seen_pairs(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, compact_every: int | None = None):
    aggs = [
        F.min("loaded_at").alias("first_loaded_at"),
        F.min("assay_date").alias("first_assay_date"),
        F.count(F.lit(1)).alias("rows"),
    ]
    return keyed_aggregate(stream, PAIR_KEY, aggs, table, checkpoint, available_now, compact_every)


def first_seen_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """When each (dataset, sample, drug) was first loaded and how many rows it has."""
    base = scratch_path(spark, "first-seen")
    _run(first_seen_pairs(experiments_stream(spark, root), f"{base}/table", f"{base}/checkpoint"))
    return stored(spark, f"{base}/table", PAIR_KEY).select(
        "dataset", "improve_sample_id", "improve_drug_id", "first_loaded_at", "first_assay_date", "rows"
    )


def daily_load_counts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, compact_every: int | None = None, metrics=METRICS):
    day = stream.withColumn("load_day", utc_date("loaded_at"))
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("dose_response_metric").isin(list(metrics)), F.lit(1))).alias("listed_metric_rows"),
        F.count(F.when(is_late(), F.lit(1))).alias("late_rows"),
    ]
    return keyed_aggregate(day, DAY_KEY, aggs, table, checkpoint, available_now, compact_every)


def daily_load_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Arriving rows per dataset and UTC arrival day, with listed-metric and late counts."""
    base = scratch_path(spark, "daily-loads")
    _run(daily_load_counts(experiments_stream(spark, root), f"{base}/table", f"{base}/checkpoint"))
    return stored(spark, f"{base}/table", DAY_KEY).select("dataset", "load_day", "rows", "listed_metric_rows", "late_rows")


def late_arrivals(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, compact_every: int | None = None):
    late = stream.where(is_late()).withColumn("assay_month", F.trunc(utc_date("assay_date"), "month"))
    aggs = [
        F.count(F.lit(1)).alias("late_rows"),
        F.max(delay_micros("loaded_at", "assay_date") / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"),
    ]
    return keyed_aggregate(late, MONTH_KEY, aggs, table, checkpoint, available_now, compact_every)


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    """Late measurements per dataset and assay month, with the largest delay in days."""
    base = scratch_path(spark, "late-arrivals")
    _run(late_arrivals(experiments_stream(spark, root), f"{base}/table", f"{base}/checkpoint"))
    return stored(spark, f"{base}/table", MONTH_KEY).select("dataset", "assay_month", "late_rows", "max_delay_days")


# Every keyed table: how its stream starts, its keys, the column that counts what went into it, and its rows for readers.
KEYED_TABLES = {
    "streaming_response_upsert": (response_upsert, RESPONSE_KEY, "_listed", response_from_state),
    "streaming_first_seen_pairs": (first_seen_pairs, PAIR_KEY, "rows", None),
    "daily_load_counts": (daily_load_counts, DAY_KEY, "rows", None),
    "late_arrivals_report": (late_arrivals, MONTH_KEY, "late_rows", None),
}


def keep_compacted(spark: SparkSession, source: str, base: str, compact_every: int, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring all keyed tables below ``base`` up to date, compacting them on the way and at the end.

    Returns per table its ``rows``, the experiments rows merged into it
    (``merged_rows``), and how many stored states a reader had to combine before
    and after the last compaction.
    """
    found = []
    for name, (start, keys, counter, shown) in KEYED_TABLES.items():
        table = f"{base}/{name}/table"
        stream = experiments_stream(spark, source, max_files_per_trigger)
        _run(start(stream, table, f"{base}/{name}/checkpoint", compact_every=compact_every))
        before = compact(spark, table, keys)
        snapshot, later = states(spark, table)
        rows = stored(spark, table, keys)
        merged = rows.agg(F.coalesce(F.sum(counter), F.lit(0)).alias("n")).first()["n"]
        found.append((name, (shown(rows) if shown else rows).count(), merged, before, len(later) + (snapshot is not None)))
    return spark.createDataFrame(found, "table_name string, rows long, merged_rows long, states_before long, states_after long")
