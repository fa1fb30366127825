"""Availability, reprocessing, estimates and sessions on trips made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

import rows as R
from tripstats.plans.availability import last_dropoff_before_pickup
from tripstats.plans.estimates import add_summaries, estimate_periods
from tripstats.plans.reprocessing import row_changes
from tripstats.streaming.jobs import read_latest
from tripstats.streaming.sessions import follow_sessions, run_fhv_base_sessions

TRIPS = "service string, pickup_time timestamp_ntz, dropoff_time timestamp_ntz, pickup_location_id long, dropoff_location_id long"
START = dt.datetime(2019, 5, 1)


def test_last_freed_cab_equals_a_search_of_all_dropoffs(spark):
    r = random.Random(2)
    time = lambda: None if r.random() < 0.05 else START + dt.timedelta(minutes=10 * r.randrange(1000))
    trips = [(r.choice(["yellow", "fhv"]), time(), time(), r.choice([1, 1, 2, 3, None]), r.choice([1, 1, 2, None])) for _ in range(500)]
    trips += trips[:20]
    want = []
    for service, pickup, _, place, _ in trips:
        if pickup and place:
            freed = [d for s, p, d, _, at in trips if s == service and at == place and p and d and d > p and d <= pickup]
            last = max(freed, default=None)
            want.append((service, pickup, place, last, (pickup - last).total_seconds() / 60 if last else None))
    got = [tuple(x) for x in last_dropoff_before_pickup(spark.createDataFrame(trips, TRIPS)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_changes_count_repeats(spark):
    rows = [("old", 1, None)] * 3 + [("new", 1, None)] * 1 + [("new", 2, 0.5)] * 2 + [("old", 3, float("nan")), ("new", 3, None), ("other", 9, 9.0)]
    df = spark.createDataFrame(rows, "source_file string, a int, b double")
    got = {tuple(r) for r in row_changes(df, F.col("source_file") == "old", F.col("source_file") == "new").collect()}
    assert got == {(1, None, "kept", 1), (1, None, "removed", 2), (2, 0.5, "added", 2), (3, None, "kept", 1)}


def test_estimates_stay_within_their_error(spark):
    r = random.Random(7)
    trips = [("yellow", f"f{i % 9}", dt.datetime(2019, r.randint(1, 4), r.randint(1, 28)), r.randrange(90), r.randrange(90), round(r.lognormvariate(2, 1), 2))
             for i in range(20_000)]
    df = spark.createDataFrame(trips, "service string, source_file string, pickup_time timestamp_ntz, pickup_location_id long, dropoff_location_id long, fare double")
    folder = tempfile.mkdtemp(prefix="tripstats-estimates-") + "/summaries"
    add_summaries(df.where("source_file < 'f4'"), folder)
    add_summaries(df.where("source_file >= 'f4'"), folder)
    spans = {(s.first_month, s.last_month): s for s in estimate_periods(spark.read.parquet(folder)).collect()}
    assert len(spans) == 12 * 13 // 2 - 8 * 9 // 2  # spans from May on have no trip
    for (first, last), s in spans.items():
        own = [t for t in trips if first <= t[2].month <= last]
        fares = sorted(t[5] for t in own)
        assert s.n_trips == len(own) and abs(s.est_routes / len({t[3:5] for t in own}) - 1) < 0.05
        for q, fare in ((0.5, s.fare_p50), (0.9, s.fare_p90)):
            low, high = fares.index(fare) + 1, len(fares) - fares[::-1].index(fare)
            assert low - 0.01 * len(own) - 1 <= q * len(own) <= high + 0.01 * len(own) + 1


def test_late_files_join_sessions_whatever_the_order(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    pickups = {"a": [(0, "b1 "), (59, "B1"), (119, "B1")], "b": [(178, "B1"), (300, "B1"), (0, "B2")], "c": [(239, "b1"), (239, "b1")]}
    raw = R.fhv(spark, *[{"pickup_datetime": at(m), "dispatching_base_num": base, "source_file": f"fhv/2019/{name}.parquet"}
                         for name, own in pickups.items() for m, base in own])
    results = []
    for order in ("abc", "cab"):
        root = tempfile.mkdtemp(prefix="tripstats-sessions-")
        for name in order:  # every file is a run of its own, resumed from the checkpoint
            spark.createDataFrame([(f"fhv/2019/{name}.parquet",)], "source_file string").coalesce(1).write.mode("append").text(f"{root}/names")
            names = spark.readStream.schema("source_file string").text(f"{root}/names")
            follow_sessions(names, raw, f"{root}/table", f"{root}/checkpoint")
        results.append({tuple(x) for x in read_latest(spark, f"{root}/table").select("base", "session_start", "session_end", "n_trips").collect()})
    # 119 is 60 minutes after 59, 239 is 61 after 178 and 300 is 61 after 239
    assert results[0] == results[1] == {("B1", at(0), at(59), 2), ("B1", at(119), at(178), 2), ("B1", at(239), at(239), 1),
                                        ("B1", at(300), at(300), 1), ("B2", at(0), at(0), 1)}


def test_many_files_make_larger_batches_of_sessions(spark):
    # every file has one pickup of its own base and one of a base that works on without a break
    raw = R.fhv(spark, *[{"pickup_datetime": START + dt.timedelta(minutes=50 * i), "dispatching_base_num": base, "source_file": f"fhv/2019/{i}.parquet"}
                         for i in range(120) for base in ("B0", f"B{i + 1}")])
    folder = tempfile.mkdtemp(prefix="tripstats-sessions-")
    raw.write.parquet(f"{folder}/fhv_trips_raw.parquet")
    sessions = run_fhv_base_sessions(spark, folder)
    assert max(int(f.partition("batch_id=")[2].partition("/")[0]) for f in sessions.inputFiles()) < 12
    got = {s.base: (s.session_start, s.session_end, s.n_trips) for s in sessions.collect()}
    assert sessions.count() == len(got) == 121
    assert got["B0"] == (START, START + dt.timedelta(minutes=50 * 119), 120)
