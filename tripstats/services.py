"""Per-service settings.

The three ride services share one ingest pipeline; what differs between them is
held here: the raw column names, the rename map to the typed table, which cleaning
steps apply, and which labelling rules are used.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from tripstats.schemas import FHV_TRIP_SCHEMA, METERED_TRIP_SCHEMA

# Raw to typed column names of the metered feeds. Yellow and green differ only in
# the prefix of the two time columns (tpep_ and lpep_).
_METERED_RENAMES = {
    "VendorID": "vendor_id",
    "passenger_count": "passengers",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "trip_distance": "distance",
    "fare_amount": "fare",
    "tip_amount": "tip",
}


@dataclass(frozen=True)
class ServiceSpec:
    """How one service's raw feed becomes its typed trip table."""

    name: str
    raw_table: str
    table_name: str
    pickup_col: str
    dropoff_col: str
    pickup_location_col: str
    dropoff_location_col: str
    renames: dict[str, str]
    target_schema: StructType
    metered: bool
    # Raw columns kept for deduplication but left out of the typed table.
    dropped_after_dedup: tuple[str, ...] = field(default_factory=tuple)

    def prefix(self, year: int = 2019) -> str:
        """Object-name prefix the ingest reads, e.g. ``yellow/2019``."""
        return f"{self.name}/{year}"


YELLOW = ServiceSpec(
    name="yellow",
    raw_table="yellow_trips_raw",
    table_name="yellow_tripdata",
    pickup_col="tpep_pickup_datetime",
    dropoff_col="tpep_dropoff_datetime",
    pickup_location_col="PULocationID",
    dropoff_location_col="DOLocationID",
    renames={
        **_METERED_RENAMES,
        "tpep_pickup_datetime": "pickup_time",
        "tpep_dropoff_datetime": "dropoff_time",
    },
    target_schema=METERED_TRIP_SCHEMA,
    metered=True,
)

GREEN = ServiceSpec(
    name="green",
    raw_table="green_trips_raw",
    table_name="green_tripdata",
    pickup_col="lpep_pickup_datetime",
    dropoff_col="lpep_dropoff_datetime",
    pickup_location_col="PULocationID",
    dropoff_location_col="DOLocationID",
    renames={
        **_METERED_RENAMES,
        "lpep_pickup_datetime": "pickup_time",
        "lpep_dropoff_datetime": "dropoff_time",
    },
    target_schema=METERED_TRIP_SCHEMA,
    metered=True,
    dropped_after_dedup=("ehail_fee", "trip_type"),
)

FHV = ServiceSpec(
    name="fhv",
    raw_table="fhv_trips_raw",
    table_name="fhv_tripdata",
    pickup_col="pickup_datetime",
    dropoff_col="dropOff_datetime",
    pickup_location_col="PUlocationID",
    dropoff_location_col="DOlocationID",
    renames={
        "pickup_datetime": "pickup_time",
        "dropOff_datetime": "dropoff_time",
        "PUlocationID": "pickup_location_id",
        "DOlocationID": "dropoff_location_id",
    },
    target_schema=FHV_TRIP_SCHEMA,
    metered=False,
)

SERVICES = {spec.name: spec for spec in (YELLOW, GREEN, FHV)}
METERED_SERVICES = (YELLOW, GREEN)
ALL_SERVICES = (YELLOW, GREEN, FHV)
