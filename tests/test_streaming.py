"""Streaming jobs over files that arrive in several batches, with a stop and restart between them."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from screenprep import jobs
from screenprep.plans import reports
from screenprep.sources.tables import read_typed
from screenprep.streaming import ingest
from tests.compare import normalise_rows, same_rows, spark_rows
from tests.tables import LOADED, experiment, new_root, write_table


def _arrivals(spark, tables, folder):
    """Split the experiments into four arrival files, plus re-deliveries of some rows."""
    raw = spark.read.parquet(f"{tables}/experiments.parquet")
    ordered = raw.withColumn("_k", F.ntile(4).over(Window.orderBy("loaded_at", "improve_sample_id", "improve_drug_id", "dose_response_metric", "dose_response_value")))
    files = [ordered.where(F.col("_k") == k).drop("_k") for k in range(1, 5)]
    again = files[0].limit(50).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 400 DAYS"))
    files[3] = files[3].unionByName(again).unionByName(files[1].limit(20))
    return files


def _append(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    ok, msg = same_rows(normalise_rows(spark_rows(a)), normalise_rows(spark_rows(b)))
    assert ok, msg


@pytest.fixture()
def arrival_root(spark, tables, scratch):
    root = f"{scratch}/arrivals"
    folder = f"{root}/experiments.parquet"
    files = _arrivals(spark, tables, folder)
    for f in files[:2]:
        _append(f, folder)
    spark.read.parquet(f"{tables}/dataset_catalog.parquet").write.parquet(f"{root}/dataset_catalog.parquet")
    return root, folder, files[2:]


def test_validated_ingest_holds_each_row_once_across_restart(spark, arrival_root, scratch):
    root, folder, later = arrival_root
    paths = ingest.IngestPaths(f"{scratch}/clean", f"{scratch}/quarantine", f"{scratch}/ck")
    for q in ingest.validated_ingest(ingest.experiments_stream(spark, root, 1), paths):
        ingest._run(q)
    for f in later:
        _append(f, folder)
    for q in ingest.validated_ingest(ingest.experiments_stream(spark, root, 1), paths):
        ingest._run(q)
    clean = spark.read.parquet(paths.clean)
    bad = spark.read.parquet(paths.quarantine)
    typed = read_typed(spark, root, "experiments")
    _same(clean, reports.clean_experiments(typed))
    _same(bad, reports.experiments_quarantine(typed))
    assert clean.count() + bad.count() == typed.count()


def test_response_upsert_matches_batch_result(spark, arrival_root, scratch):
    root, folder, later = arrival_root
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    ingest._run(ingest.response_upsert(ingest.experiments_stream(spark, root, 1), table, ck))
    for f in later:
        _append(f, folder)
    ingest._run(ingest.response_upsert(ingest.experiments_stream(spark, root, 1), table, ck))
    stored = ingest.response_from_state(ingest.stored(spark, table, ingest.RESPONSE_KEY)).drop("last_loaded_at")
    batch = jobs.response_table(spark, root).drop("row_id")
    _same(stored, batch)


def test_first_seen_and_daily_counts_match_batch(spark, arrival_root, scratch):
    root, folder, later = arrival_root
    runs = [
        (ingest.first_seen_pairs, f"{scratch}/pairs"),
        (ingest.daily_load_counts, f"{scratch}/daily"),
        (ingest.late_arrivals, f"{scratch}/late"),
    ]
    for start, base in runs:
        ingest._run(start(ingest.experiments_stream(spark, root, 1), f"{base}/t", f"{base}/ck"))
    for f in later:
        _append(f, folder)
    for start, base in runs:
        ingest._run(start(ingest.experiments_stream(spark, root, 1), f"{base}/t", f"{base}/ck"))
    exp = read_typed(spark, root, "experiments")
    pairs = exp.groupBy("dataset", "improve_sample_id", "improve_drug_id").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.min("assay_date").alias("first_assay_date"),
        F.count(F.lit(1)).alias("rows"))
    _same(ingest.stored(spark, f"{scratch}/pairs/t", ingest.PAIR_KEY).select(*pairs.columns), pairs)
    daily = ingest.stored(spark, f"{scratch}/daily/t", ingest.DAY_KEY)
    assert daily.agg(F.sum("rows")).first()[0] == exp.count()
    late = ingest.stored(spark, f"{scratch}/late/t", ingest.MONTH_KEY)
    late_rows = exp.where(F.unix_micros("loaded_at") - F.unix_micros("assay_date") > 30 * 86400 * 10**6).count()
    assert late.agg(F.sum("late_rows")).first()[0] == late_rows


def test_late_arrivals_without_late_rows_and_after_an_empty_batch(spark, scratch):
    root = new_root(scratch)
    folder, table, ck = f"{root}/experiments.parquet", f"{scratch}/t", f"{scratch}/ck"
    write_table(spark, root, "experiments", [experiment("a", 1, "d")])
    ingest._run(ingest.late_arrivals(ingest.experiments_stream(spark, root), table, ck))
    assert ingest.stored(spark, table, ingest.MONTH_KEY).count() == 0
    late = experiment("a", 1, "d", loaded=LOADED + dt.timedelta(days=90))
    write_table(spark, root, "experiments", [late], path=f"{scratch}/more")
    _append(spark.read.parquet(f"{scratch}/more"), folder)
    ingest._run(ingest.late_arrivals(ingest.experiments_stream(spark, root), table, ck))
    assert [r.late_rows for r in ingest.stored(spark, table, ingest.MONTH_KEY).collect()] == [1]


def test_a_replayed_batch_replaces_what_a_stopped_write_left(spark, scratch):
    table = f"{scratch}/t"
    rows = lambda n: spark.createDataFrame([("a", n), (None, n)], "k string, n long")
    write = ingest.upsert_into(table, ["k"])
    write(rows(1), 0)
    (Path(table) / "batch=1" / "_temporary" / "0").mkdir(parents=True)  # as a stop during the write leaves it
    assert {tuple(r) for r in ingest.stored(spark, table, ["k"]).collect()} == {("a", 1), (None, 1)}
    write(rows(2).where("k = 'a'"), 1)
    write(rows(2).where("k = 'a'"), 1)
    assert {tuple(r) for r in ingest.stored(spark, table, ["k"]).collect()} == {("a", 2), (None, 1)}


def test_compaction_changes_no_row_and_survives_a_stop(spark, scratch):
    table, read = f"{scratch}/t", lambda: {tuple(r) for r in ingest.stored(spark, table, ["k"]).collect()}
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, n long")
    write = ingest.upsert_into(table, ["k"], compact_every=3)
    write(rows(("a", 1), (None, 1)), 0)
    write(rows(("a", 2), ("b", 2)), 1)
    assert ingest.states(spark, table) == (None, [0, 1])
    write(rows(("b", 3)), 2)  # the third batch compacts
    first, later = ingest.states(spark, table)
    assert first and later == [] and read() == {("a", 2), (None, 1), ("b", 3)}
    write(rows((None, 4)), 3)
    (Path(table) / ingest.SNAPSHOTS / "upto=3_stopped" / "_temporary").mkdir(parents=True)  # as a stop during a compaction leaves it
    assert ingest.states(spark, table) == (first, [3]) and read() == {("a", 2), (None, 4), ("b", 3)}
    write(rows((None, 4)), 3)  # the batch is replayed after the stop
    assert ingest.compact(spark, table, ["k"]) == 2 and ingest.compact(spark, table, ["k"]) == 1
    assert read() == {("a", 2), (None, 4), ("b", 3)}
    write(rows(("c", 5)), 4)
    assert read() == {("a", 2), (None, 4), ("b", 3), ("c", 5)}


def test_compacted_tables_equal_the_batch_results(spark, arrival_root, scratch):
    root, folder, later = arrival_root
    for batch in later:
        _append(batch, folder)
    found = {r.table_name: r for r in ingest.keep_compacted(spark, root, f"{scratch}/tables", 2, 1).collect()}
    assert all(r.states_after == 1 and r.states_before <= 3 for r in found.values())
    exp, response = read_typed(spark, root, "experiments"), jobs.response_table(spark, root).drop("row_id")
    assert found["streaming_first_seen_pairs"].merged_rows == found["daily_load_counts"].merged_rows == exp.count()
    table = ingest.stored(spark, f"{scratch}/tables/streaming_response_upsert/table", ingest.RESPONSE_KEY)
    _same(ingest.response_from_state(table).drop("last_loaded_at"), response)
    assert found["streaming_response_upsert"].rows == response.count()


def test_stored_rows_are_merged_without_sorting(spark, scratch):
    for batch, value in ((0, 1.0), (1, None)):
        spark.createDataFrame([("k", value, batch)], "key string, value double, n long").write.parquet(f"{scratch}/table/batch={batch}")
    latest = ingest.stored(spark, f"{scratch}/table", ["key"])
    assert [tuple(r) for r in latest.collect()] == [("k", None, 1)]
    assert "SortAggregate" not in latest._jdf.queryExecution().executedPlan().toString()
