"""Builders of small raw trip tables for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

YELLOW_RAW_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, "
    "source_file string"
)
GREEN_RAW_SCHEMA = (
    "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
    "passenger_count double, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type bigint, trip_type double, "
    "congestion_surcharge double, source_file string"
)
FHV_RAW_SCHEMA = (
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
    "PUlocationID double, DOlocationID double, SR_Flag double, Affiliated_base_number string, "
    "source_file string"
)

FILE_A = "yellow/2019/yellow_tripdata_2019-03-p000-000.parquet"
FILE_B = "yellow/2019/yellow_tripdata_2019-04-p000-000.parquet"

_YELLOW_DEFAULTS = dict(
    VendorID=1, tpep_pickup_datetime=dt.datetime(2019, 3, 5, 8, 0),
    tpep_dropoff_datetime=dt.datetime(2019, 3, 5, 8, 20), passenger_count=1.0,
    trip_distance=2.0, RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=10,
    DOLocationID=20, payment_type=1, fare_amount=10.0, extra=0.5, mta_tax=0.5, tip_amount=1.0,
    tolls_amount=0.0, improvement_surcharge=0.3, total_amount=12.3, congestion_surcharge=2.5,
    source_file=FILE_A,
)
_GREEN_DEFAULTS = dict(
    VendorID=2, lpep_pickup_datetime=dt.datetime(2019, 3, 5, 8, 0),
    lpep_dropoff_datetime=dt.datetime(2019, 3, 5, 8, 20), store_and_fwd_flag="N", RatecodeID=1.0,
    PULocationID=10, DOLocationID=20, passenger_count=1.0, trip_distance=2.0, fare_amount=10.0,
    extra=0.5, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0, ehail_fee=None,
    improvement_surcharge=0.3, total_amount=12.3, payment_type=1, trip_type=1.0,
    congestion_surcharge=2.5, source_file="green/2019/green_tripdata_2019-03-p000-000.parquet",
)
_FHV_DEFAULTS = dict(
    dispatching_base_num="B00001", pickup_datetime=dt.datetime(2019, 3, 5, 8, 0),
    dropOff_datetime=dt.datetime(2019, 3, 5, 8, 20), PUlocationID=10.0, DOlocationID=20.0,
    SR_Flag=None, Affiliated_base_number="B00001",
    source_file="fhv/2019/fhv_tripdata_2019-03-p000-000.parquet",
)


def _frame(spark: SparkSession, defaults: dict, schema: str, rows: list[dict]) -> DataFrame:
    names = list(defaults)
    data = [tuple({**defaults, **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def yellow(spark: SparkSession, *rows: dict) -> DataFrame:
    return _frame(spark, _YELLOW_DEFAULTS, YELLOW_RAW_SCHEMA, list(rows))


def green(spark: SparkSession, *rows: dict) -> DataFrame:
    return _frame(spark, _GREEN_DEFAULTS, GREEN_RAW_SCHEMA, list(rows))


def fhv(spark: SparkSession, *rows: dict) -> DataFrame:
    return _frame(spark, _FHV_DEFAULTS, FHV_RAW_SCHEMA, list(rows))


def zones_fixture(spark: SparkSession) -> DataFrame:
    """Synthetic 265-zone lookup: ids 56-57 and 103-105 share names, 264/265 are
    placeholders."""
    rows = []
    for i in range(1, 266):
        zone = {57: "zone_56", 104: "zone_103", 105: "zone_103", 264: "NV", 265: "NA"}.get(
            i, f"zone_{i}")
        borough = "Unknown" if i in (264, 265) else f"borough_{i % 5}"
        service = "N/A" if i in (264, 265) else ("outer" if i % 5 else "core")
        rows.append((i, borough, zone, service))
    return spark.createDataFrame(rows, "LocationID bigint, Borough string, Zone string, "
                                       "service_zone string")
