"""Loading jobs with stronger guarantees than a plain append.

* ``load_zone_lookup``: the zone dimension, rejected whole if an id is null or
  repeated.
* ``quarantine_invalid``: metered rows removed by the distance and fare checks,
  kept with the reason beside the loaded tables.
* ``ObjectTripTables``: trip tables partitioned by source object. Loading an object
  overwrites exactly that object's partition (dynamic partition overwrite), so
  reloading is idempotent and a stopped load can simply be run again.

Loads that append newly arrived objects are in :mod:`tripstats.plans.arrivals`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.operators.cleaning import SOURCE_FILE, is_positive_sql
from tripstats.plans.duckdb_sql import with_loaded_trips
from tripstats.plans.ingest import cleaned_before_filter, ingest_trips
from tripstats.schemas import ZONE_SCHEMA
from tripstats.services import METERED_SERVICES, ServiceSpec
from tripstats.session import fresh_folder
from tripstats.sources.raw import read_raw_trips, read_table, select_prefix
from tripstats.sources.tables import TripWarehouse


class InvalidZoneLookup(ValueError):
    """The zone lookup has a null or repeated LocationID."""


# Zone dimension ----------------------------------------------------------------


def validate_zone_lookup(zones: DataFrame) -> None:
    """Raise if any LocationID is null or appears twice (one aggregation job)."""
    per_id = zones.groupBy("LocationID").agg(F.count(F.lit(1)).alias("n"))
    bad = per_id.where(F.col("LocationID").isNull() | (F.col("n") > 1)).limit(5).collect()
    if bad:
        raise InvalidZoneLookup(f"null or repeated LocationID: {[tuple(r) for r in bad]}")


def load_zone_lookup(warehouse: TripWarehouse, zones: DataFrame, name: str = "taxi_zones") -> None:
    """Validate, then create the typed zone table from the rows as they are."""
    typed = zones.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_SCHEMA])
    validate_zone_lookup(typed)
    warehouse.create_table(name, ZONE_SCHEMA)
    warehouse.append(typed, name)


# Quarantine --------------------------------------------------------------------


def rejection_reason(distance: str, fare: str) -> Column:
    """'distance', 'fare' or 'both' for a failing row; null for a valid one."""
    bad_distance, bad_fare = f"NOT {is_positive_sql(distance)}", f"NOT {is_positive_sql(fare)}"
    return F.expr(f"CASE WHEN {bad_distance} AND {bad_fare} THEN 'both' "
                  f"WHEN {bad_distance} THEN 'distance' WHEN {bad_fare} THEN 'fare' END")


def quarantine_invalid(raw: DataFrame, spec: ServiceSpec, year: int = 2019) -> DataFrame:
    """Rows of the service's ingest that the positivity check removes, with reason."""
    clean = cleaned_before_filter(raw, spec, year)
    reason = rejection_reason("trip_distance", "fare_amount")
    return clean.select(
        F.lit(spec.name).alias("service"), SOURCE_FILE,
        F.col(spec.pickup_col).alias("pickup_time"),
        F.col("trip_distance").alias("distance"), F.col("fare_amount").alias("fare"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


# Object-partitioned trip tables -------------------------------------------------

MARKER = "_only_a_marker"


class ObjectTripTables:
    """Per-service trip tables under one folder, partitioned by ``source_file``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, service: str) -> str:
        return f"{self.root}/{service}_tripdata"

    def write_objects(self, rows: DataFrame, objects: DataFrame, service: str) -> None:
        """Replace the rows of every one of ``objects`` (``source_file``); others stay.

        A partition is only replaced if something is written to it, so each object gets
        an empty marker row, which :meth:`read` leaves out. An object whose new rows are
        all invalid thereby loses its old ones. Rows are gathered by object first, so an
        object has a few files, however many tasks cleaned its rows.
        """
        marked = rows.withColumn(MARKER, F.lit(False)).unionByName(
            objects.select(SOURCE_FILE).distinct().withColumn(MARKER, F.lit(True)), allowMissingColumns=True)
        (marked.hint("rebalance", SOURCE_FILE).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(SOURCE_FILE)
             .parquet(self.path(service)))

    def read(self, service: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(service)).where(f"NOT {MARKER}").drop(MARKER)
        except AnalysisException as err:  # a table no run has written rows to yet
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def rows_per_object(self, services: Sequence[str], objects: DataFrame | None = None) -> DataFrame:
        """Loaded rows of each object, or of those in ``objects`` (``source_file``) alone."""
        parts = []
        for service in services:
            table = self.read(service)
            if table is not None and objects is not None:
                table = table.join(objects, SOURCE_FILE, "left_semi")
            if table is not None:
                parts.append(table.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("n_rows"))
                             .select(F.lit(service).alias("service"), SOURCE_FILE, "n_rows"))
        if not parts:
            return self.spark.createDataFrame([], "service string, source_file string, n_rows bigint")
        return reduce(DataFrame.unionByName, parts)


def load_objects(tables: ObjectTripTables, raw: DataFrame, spec: ServiceSpec,
                 year: int = 2019) -> None:
    """Ingest the given raw rows by the service's rules into its object tables.

    Deduplication and rate-code fill work within a file, so loading any subset
    of whole files gives exactly those files' rows of a full ingest.
    """
    tables.write_objects(ingest_trips(raw, spec, year, keep_source_file=True),
                         select_prefix(raw, spec.prefix(year)), spec.name)


def replace_by_source_object(spark: SparkSession, data_dir: str, root: str,
                             reloads: int = 2) -> DataFrame:
    """Load every metered file ``reloads`` times; return rows per service and file."""
    tables = ObjectTripTables(spark, root)
    for _ in range(reloads):
        for spec in METERED_SERVICES:
            load_objects(tables, read_raw_trips(spark, data_dir, spec), spec)
    return tables.rows_per_object([s.name for s in METERED_SERVICES])


# Jobs over a data folder ---------------------------------------------------------


def run_load_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the zone lookup, load it as a typed table and return the table."""
    warehouse = TripWarehouse.fresh(spark, "zones")
    load_zone_lookup(warehouse, read_table(spark, data_dir, "zone_lookup"))
    return warehouse.read("taxi_zones")


def run_quarantine_invalid_metered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metered rows removed by the positivity check to a quarantine table."""
    warehouse = TripWarehouse.fresh(spark, "quarantine")
    rejected = reduce(DataFrame.unionByName, [
        quarantine_invalid(read_raw_trips(spark, data_dir, spec), spec)
        for spec in METERED_SERVICES])
    warehouse.create_table_as(rejected, "metered_quarantine")
    return warehouse.read("metered_quarantine")


def run_replace_trips_by_source_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metered files twice with per-file replacement; rows per file."""
    return replace_by_source_object(spark, data_dir, fresh_folder(spark, "replace"))


# The same loads in plain SQL over the raw tables (DuckDB test oracles) -----------

LOAD_ZONE_LOOKUP_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM zone_lookup"
_REASON = """CASE WHEN NOT coalesce(trip_distance > 0, false) AND NOT coalesce(fare_amount > 0, false)
    THEN 'both' WHEN NOT coalesce(trip_distance > 0, false) THEN 'distance'
    WHEN NOT coalesce(fare_amount > 0, false) THEN 'fare' END"""
QUARANTINE_INVALID_METERED_TRIPS_SQL = with_loaded_trips(f"""
  SELECT * FROM (
    SELECT 'yellow' AS service, source_file, tpep_pickup_datetime AS pickup_time,
      trip_distance AS distance, fare_amount AS fare, {_REASON} AS reason FROM yellow_filled
    UNION ALL
    SELECT 'green', source_file, lpep_pickup_datetime, trip_distance, fare_amount, {_REASON}
    FROM green_filled) WHERE reason IS NOT NULL""")
REPLACE_TRIPS_BY_SOURCE_OBJECT_SQL = with_loaded_trips("""
  SELECT 'yellow' AS service, source_file, count(*) AS n_rows FROM yellow_tripdata GROUP BY 2
  UNION ALL SELECT 'green', source_file, count(*) FROM green_tripdata GROUP BY 2""")
