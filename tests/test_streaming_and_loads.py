"""Streaming jobs across restarts, and load jobs that must be idempotent or resumable."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import rows as R
from comparing import duck_for, duck_rows, spark_rows
from tripstats.plans import duckdb_sql, loads
from tripstats.plans.ingest import dedup_selected, ingest_trips
from tripstats.services import FHV, YELLOW
from tripstats.sources.raw import read_raw_trips
from tripstats.streaming import jobs


def _land(df, folder: str, name: str) -> None:
    """Make ``df`` arrive as one new file in the landing folder: written to a staging
    folder first, then put in place whole, as an uploader would."""
    staging = tempfile.mkdtemp(prefix="tripstats-stage-", dir=os.path.dirname(folder))
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    part = [f for f in os.listdir(staging + "/out") if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(staging, "out", part), os.path.join(folder, name))


def test_window_counts_survive_a_restart(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="tripstats-stream-")
    landing, result, ckpt = f"{root}/landing", f"{root}/result", f"{root}/ckpt"
    raw = read_raw_trips(spark, tiny_dir, YELLOW)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    half = len(files) // 2
    schema = raw.schema
    for start, wave in ((0, files[:half]), (half, files[half:])):
        for i, name in enumerate(wave, start=start):
            _land(raw.where(F.col("source_file") == name), landing, f"{i:04d}.parquet")
        stream = jobs.trip_stream(spark, landing, schema, max_files_per_trigger=2)
        jobs.run_complete(jobs.pickups_per_window(stream, YELLOW.pickup_col), result, ckpt)
    got = spark_rows(jobs.read_latest(spark, result))
    want = duck_rows(duck_for(tiny_dir), jobs.STREAMING_PICKUPS_PER_15MIN_WINDOW_SQL)
    assert got == want


def test_fhv_stream_ingest_equals_batch_ingest(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="tripstats-fhv-")
    landing, table, ckpt = f"{root}/landing", f"{root}/table", f"{root}/ckpt"
    raw = read_raw_trips(spark, tiny_dir, FHV)
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    for i, name in enumerate(names):
        _land(raw.where(F.col("source_file") == name), landing, f"{i:04d}.parquet")
        if i in (2, len(names) - 1):
            stream = jobs.trip_stream(spark, landing, raw.schema, max_files_per_trigger=1)
            jobs.ingest_stream(stream, FHV, table, ckpt)
    got = jobs.read_batches(spark, table, ingest_trips(raw, FHV).schema)
    assert spark_rows(got) == spark_rows(ingest_trips(raw, FHV))


def test_watermark_drops_rows_older_than_it_allows(spark):
    root = tempfile.mkdtemp(prefix="tripstats-wm-")
    landing, result, ckpt = f"{root}/landing", f"{root}/result", f"{root}/ckpt"
    first = R.yellow(spark, {"tpep_pickup_datetime": dt.datetime(2019, 3, 5, 10, 15)},
                     {"tpep_pickup_datetime": dt.datetime(2019, 3, 5, 12, 40)})
    late = R.yellow(spark, {"tpep_pickup_datetime": dt.datetime(2019, 3, 5, 9, 30)},
                    {"tpep_pickup_datetime": dt.datetime(2019, 3, 5, 11, 5)},
                    {"tpep_pickup_datetime": dt.datetime(2019, 3, 5, 15, 0)})
    for i, batch in enumerate((first, late)):
        _land(batch, landing, f"{i:04d}.parquet")
        stream = jobs.trip_stream(spark, landing, first.schema, max_files_per_trigger=1)
        counts = jobs.watermarked_hourly_counts(stream, YELLOW.pickup_col, delay="1 hour")
        jobs.run_append(counts, result, ckpt)
    got = {(r.window_start.hour, r.n_trips) for r in jobs.read_batches(
        spark, result, counts.schema).collect()}
    # after the first file the watermark is 11:40: the 09:30 row is dropped, the 11:05 row
    # still counts; hour 15 is not final yet
    assert got == {(10, 1), (11, 1), (12, 1)}


def test_replacing_objects_is_idempotent(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="tripstats-replace-")
    once = spark_rows(loads.replace_by_source_object(spark, tiny_dir, root + "/a", reloads=1))
    thrice = spark_rows(loads.replace_by_source_object(spark, tiny_dir, root + "/b", reloads=3))
    want = duck_rows(duck_for(tiny_dir), loads.REPLACE_TRIPS_BY_SOURCE_OBJECT_SQL)
    assert once == thrice == want


def test_quarantine_plus_loaded_equals_deduplicated(spark, tiny_dir):
    raw = read_raw_trips(spark, tiny_dir, YELLOW)
    per_file = lambda df: {r[0]: r[1] for r in df.groupBy("source_file").count().collect()}
    rejected = per_file(loads.quarantine_invalid(raw, YELLOW))
    loaded = per_file(ingest_trips(raw, YELLOW, keep_source_file=True))
    deduped = per_file(dedup_selected(raw, YELLOW))
    for name, n in deduped.items():
        assert rejected.get(name, 0) + loaded.get(name, 0) == n


def test_reloading_an_object_without_valid_rows_clears_its_old_rows(spark):
    tables = loads.ObjectTripTables(spark, tempfile.mkdtemp(prefix="tripstats-clear-"))
    good = R.yellow(spark, {"source_file": "yellow/2019/a.parquet"}, {"source_file": "yellow/2019/b.parquet"})
    loads.load_objects(tables, good, YELLOW)
    loads.load_objects(tables, R.yellow(spark, {"source_file": "yellow/2019/a.parquet", "fare_amount": -1.0}), YELLOW)
    assert [r.source_file for r in tables.read("yellow").collect()] == ["yellow/2019/b.parquet"]


def test_fill_shuffles_trip_rows_once(spark, tiny_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = ingest_trips(read_raw_trips(spark, tiny_dir, YELLOW), YELLOW)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_streamed_objects_equal_the_batch_ingest(spark, tiny_dir):
    got = jobs.run_streaming_ingest_fhv(spark, tiny_dir)
    assert spark_rows(got) == spark_rows(ingest_trips(read_raw_trips(spark, tiny_dir, FHV), FHV))
