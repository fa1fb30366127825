"""Declared schemas of the typed tables.

Every column is nullable. Times are wall-clock values without a time zone, so they
are ``timestamp_ntz`` everywhere.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Typed table of the two metered services (yellow and green cabs): 22 columns.
METERED_TRIP_SCHEMA = _schema(
    ("vendor_id", LongType()),
    ("pickup_time", TimestampNTZType()),
    ("dropoff_time", TimestampNTZType()),
    ("passengers", LongType()),
    ("distance", DoubleType()),
    ("rate_code_id", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("pickup_location_id", LongType()),
    ("dropoff_location_id", LongType()),
    ("payment_type", LongType()),
    ("fare", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("season", StringType()),
    ("pickup_period", StringType()),
    ("dropoff_period", StringType()),
    ("day_of_week", StringType()),
)

# Typed table of for-hire vehicle trips: 8 columns, no money.
FHV_TRIP_SCHEMA = _schema(
    ("pickup_time", TimestampNTZType()),
    ("dropoff_time", TimestampNTZType()),
    ("pickup_location_id", LongType()),
    ("dropoff_location_id", LongType()),
    ("season", StringType()),
    ("pickup_period", StringType()),
    ("dropoff_period", StringType()),
    ("day_of_week", StringType()),
)

# Combined table of pickup time and stored labels over all services.
COMBINED_LABELS_SCHEMA = _schema(
    ("pickup_time", TimestampNTZType()),
    ("season", StringType()),
    ("pickup_period", StringType()),
    ("day_of_week", StringType()),
)

# Zone dimension.
ZONE_SCHEMA = _schema(
    ("LocationID", LongType()),
    ("Borough", StringType()),
    ("Zone", StringType()),
    ("service_zone", StringType()),
)

# Columns shared by the trip tables of all services; used when services are combined.
COMMON_TRIP_COLUMNS = [f.name for f in FHV_TRIP_SCHEMA.fields]

# Metered trip columns without labels, plus the file a row came from.
CONFORMED_METERED_COLUMNS = [f.name for f in METERED_TRIP_SCHEMA.fields[:18]]
