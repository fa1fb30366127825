"""Cleaning steps and the ingest pipeline on hand-built rows (all made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import rows as R
from tripstats.operators.cleaning import (
    conform_schema,
    dedup_rows,
    drop_incomplete,
    fill_with_group_mode,
    filter_positive,
)
from tripstats.plans.ingest import conform_raw, ingest_trips
from tripstats.schemas import METERED_TRIP_SCHEMA
from tripstats.services import FHV, GREEN, YELLOW

NAN = float("nan")


def _codes(df, col="rate_code_id"):
    return sorted((r[0] for r in df.select(col).collect()), key=lambda v: (v is None, v))


def test_same_row_twice_in_a_file_collapses_nulls_included(spark):
    raw = R.yellow(spark, {"passenger_count": None}, {"passenger_count": None})
    assert dedup_rows(raw).count() == 1


def test_nan_and_null_are_the_same_value(spark):
    raw = R.yellow(spark, {"extra": NAN}, {"extra": None})
    out = dedup_rows(raw).collect()
    assert len(out) == 1 and out[0]["extra"] is None


def test_copies_in_different_files_survive(spark):
    raw = R.yellow(spark, {}, {"source_file": R.FILE_B})
    assert dedup_rows(raw).count() == 2
    assert dedup_rows(raw, scope=None).count() == 1


def test_dedup_is_idempotent(spark):
    raw = R.yellow(spark, {}, {}, {"tip_amount": 2.0}, {"source_file": R.FILE_B})
    once = dedup_rows(raw)
    assert sorted(map(tuple, dedup_rows(once).collect())) == sorted(map(tuple, once.collect()))


def test_green_rows_differing_only_in_trip_type_stay_two(spark):
    raw = R.green(spark, {"trip_type": 1.0}, {"trip_type": 2.0})
    out = ingest_trips(raw, GREEN)
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == 2 and rows[0] == rows[1]
    assert "trip_type" not in out.columns and "ehail_fee" not in out.columns


def test_rows_that_become_equal_after_fill_are_both_kept(spark):
    raw = R.yellow(spark, {"RatecodeID": 1.0}, {"RatecodeID": None})
    out = ingest_trips(raw, YELLOW)
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0][5] == 1


@pytest.mark.parametrize(
    "spec,expected_fill",
    [
        # distinct rows with codes 5, 5, 2, 2 and a missing one: the tie goes to 2
        ([(5.0, 1.0), (5.0, 2.0), (2.0, 3.0), (2.0, 4.0), (None, 5.0)], 2),
        # code 5 on one row copied three times, codes 1, 1 and a missing one: 1 wins
        ([(5.0, 1.0), (5.0, 1.0), (5.0, 1.0), (1.0, 2.0), (1.0, 3.0), (None, 4.0)], 1),
    ],
)
def test_mode_counts_distinct_rows_and_lowest_code_wins(spark, spec, expected_fill):
    raw = R.yellow(spark, *[{"RatecodeID": code, "tip_amount": tip} for code, tip in spec])
    out = ingest_trips(raw, YELLOW)
    filled = out.where(F.col("tip") == spec[-1][1]).select("rate_code_id").first()[0]
    assert filled == expected_fill


def test_mode_sees_rows_the_filter_removes(spark):
    raw = R.yellow(
        spark,
        {"RatecodeID": 5.0, "fare_amount": 0.0, "tip_amount": 1.0},
        {"RatecodeID": 5.0, "fare_amount": 0.0, "tip_amount": 2.0},
        {"RatecodeID": 1.0, "tip_amount": 3.0},
        {"RatecodeID": None, "tip_amount": 4.0},
    )
    out = ingest_trips(raw, YELLOW)
    assert _codes(out) == [1, 5]


def test_file_without_any_code_keeps_nulls(spark):
    raw = R.yellow(spark, {"RatecodeID": None, "tip_amount": 1.0},
                   {"RatecodeID": None, "tip_amount": 2.0},
                   {"RatecodeID": 3.0, "source_file": R.FILE_B})
    out = ingest_trips(raw, YELLOW)
    assert _codes(out) == [3, None, None]


@pytest.mark.parametrize("bad", [0.0, -1.0, None, NAN])
def test_non_positive_distance_or_fare_is_dropped(spark, bad):
    raw = R.yellow(spark, {"trip_distance": bad, "tip_amount": 1.0},
                   {"fare_amount": bad, "tip_amount": 2.0}, {"tip_amount": 3.0})
    assert [r["tip"] for r in ingest_trips(raw, YELLOW).collect()] == [3.0]
    assert filter_positive(raw, ["trip_distance", "fare_amount"]).count() == 1


def test_missing_passengers_and_zero_total_are_kept(spark):
    raw = R.yellow(spark, {"passenger_count": None}, {"total_amount": 0.0, "tip_amount": 9.0})
    assert ingest_trips(raw, YELLOW).count() == 2


def test_only_the_year_prefix_is_read(spark):
    raw = R.yellow(spark, {"source_file": "yellow/2019_reprocessed/q1.parquet"},
                   {"source_file": "yellow/2018/yellow_tripdata_2018-12.parquet"},
                   {"source_file": "Yellow/2019/x.parquet"})
    out = ingest_trips(raw, YELLOW, keep_source_file=True)
    assert [r["source_file"] for r in out.collect()] == ["yellow/2019_reprocessed/q1.parquet"]


def test_typed_output_schema_and_labels(spark):
    raw = R.yellow(spark, {"passenger_count": 2.0, "RatecodeID": 99.0})
    out = ingest_trips(raw, YELLOW)
    assert [(f.name, f.dataType) for f in out.schema] == [
        (f.name, f.dataType) for f in METERED_TRIP_SCHEMA]
    row = out.first()
    assert (row["passengers"], row["rate_code_id"], row["season"], row["pickup_period"],
            row["dropoff_period"], row["day_of_week"]) == (2, 99, "spring", "morning", "morning",
                                                          "Tuesday")


def test_fhv_keeps_every_deduplicated_row_and_its_own_labels(spark):
    raw = R.fhv(spark, {}, {}, {"PUlocationID": None, "pickup_datetime": None},
                {"pickup_datetime": R.dt.datetime(2019, 3, 5, 23, 30)})
    out = ingest_trips(raw, FHV)
    got = sorted(((r["pickup_period"], r["season"], r["day_of_week"]) for r in out.collect()),
                 key=repr)
    assert got == sorted([("Morning", "Summer", "Tuesday"), (None, "Other", None),
                          (None, "Summer", "Tuesday")], key=repr)


def test_drop_incomplete_treats_nan_as_missing(spark):
    raw = R.yellow(spark, {}, {"congestion_surcharge": None}, {"extra": NAN}, {})
    assert drop_incomplete(raw).count() == 2


def test_fill_with_group_mode_leaves_known_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", None), ("b", None)],
                               "g string, v double")
    out = fill_with_group_mode(df, "v", "g")
    assert sorted(((r.g, r.v) for r in out.collect()), key=repr) == sorted(
        [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 2.0), ("b", None)], key=repr)


def test_conform_raw_casts_and_fails_on_missing_column(spark):
    raw = R.green(spark, {"passenger_count": NAN, "RatecodeID": 5.0})
    out = conform_raw(raw, GREEN)
    row = out.first()
    assert row["passengers"] is None and row["rate_code_id"] == 5
    assert "trip_type" not in out.columns and "source_file" in out.columns
    with pytest.raises(ValueError):
        conform_schema(raw.drop("payment_type"), METERED_TRIP_SCHEMA, GREEN.renames)


def test_rate_code_stored_as_integer_in_one_file_and_double_in_another(spark):
    ints = R.yellow(spark, {}).withColumn("RatecodeID", F.lit(2).cast("bigint"))
    doubles = R.yellow(spark, {"source_file": R.FILE_B})
    both = ints.withColumn("RatecodeID", F.col("RatecodeID").cast("double")).unionByName(doubles)
    assert _codes(ingest_trips(both, YELLOW)) == [1, 2]
    assert not math.isnan(ingest_trips(both, YELLOW).first()["fare"])
