"""Data-quality and delivery checks over the raw feeds, the object listing and the
zone lookup.

* Per-file profiles: size, repeats, missing and impossible times, missing zones.
* Rows filed under the wrong month, files sharing identical rows.
* Object listing: what an ingest reads, how late monthly objects arrived, and
  how many loaded trips came from late objects.
* Zone lookup problems and trips whose pickup zone is unknown.
* For-hire base activity and shared-ride share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.functions.labels import in_year, stripped
from tripstats.operators.cleaning import SOURCE_FILE, dedup_counted, dedup_rows, nan_to_null
from tripstats.operators.zones import join_zones, unmatched_locations
from tripstats.plans.duckdb_sql import with_loaded_trips
from tripstats.plans.ingest import ingest_trips, tagged_trips
from tripstats.services import ALL_SERVICES, FHV, YELLOW, ServiceSpec
from tripstats.sources.raw import (
    read_bucket_objects,
    read_raw_trips,
    read_zone_lookup,
    select_prefix,
)

COPIES = "_copies"
MONTH_IN_NAME = r"_2019-(0[1-9]|1[0-2])-"
LATE_AFTER_DAYS = 60


def month_start(month: Column, year: int = 2019) -> Column:
    """00:00 on the first day of ``month`` of ``year`` as a wall-clock timestamp."""
    return F.make_timestamp_ntz(F.lit(year), month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def next_month_start(month: Column, year: int = 2019) -> Column:
    """00:00 on the first day of the month after ``month``."""
    return F.add_months(F.make_date(F.lit(year), month, F.lit(1)), 1).cast("timestamp_ntz")


def _count() -> Column:
    return F.count(F.lit(1))


# Raw file profiles -------------------------------------------------------------


def file_quality_profile(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """One row per file. A single dedup aggregate (distinct rows with their copy
    count) gives both the raw and the distinct counts."""
    counted = dedup_counted(raw, COPIES)
    p, d = F.col(spec.pickup_col), F.col(spec.dropoff_col)
    copies = F.col(COPIES)

    def raw_rows(cond: Column) -> Column:
        return F.sum(F.when(cond, copies).otherwise(0))

    outside = p.isNotNull() & ~in_year(spec.pickup_col, 2019)
    return counted.groupBy(SOURCE_FILE).agg(
        F.sum(copies).alias("n_rows"),
        _count().alias("n_distinct"),
        raw_rows(p.isNull()).alias("n_null_pickup"),
        raw_rows(outside).alias("n_outside_2019"),
        raw_rows(p.isNotNull() & d.isNotNull() & (d < p)).alias("n_dropoff_before_pickup"),
        raw_rows(F.col(spec.pickup_location_col).isNull()).alias("n_null_pickup_location"),
    ).select(F.lit(spec.name).alias("service"), SOURCE_FILE, "n_rows", "n_distinct",
             "n_null_pickup", "n_outside_2019", "n_dropoff_before_pickup",
             "n_null_pickup_location")


def late_rows_per_file(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Rows of monthly 2019 files whose pickup lies before or after the file's month."""
    month = F.regexp_extract(F.col(SOURCE_FILE), MONTH_IN_NAME, 1)
    monthly = raw.select(SOURCE_FILE, F.col(spec.pickup_col).alias("p"),
                         month.alias("_m")).where(F.col("_m") != "")
    monthly = monthly.withColumn("file_month", F.col("_m").cast("int"))
    agg = monthly.groupBy(SOURCE_FILE, "file_month").agg(
        _count().alias("n_rows"),
        F.count_if(F.col("p") < month_start(F.col("file_month"))).alias("n_earlier"),
        F.count_if(F.col("p") >= next_month_start(F.col("file_month"))).alias("n_later"),
    )
    return agg.select(F.lit(spec.name).alias("service"), SOURCE_FILE, "file_month", "n_rows",
                      "n_earlier", "n_later")


def cross_file_repeats(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Per file: its distinct rows that also occur in another file of the service.

    One shuffle by row content. Each map task first merges its rows into
    (content, set of files) pairs, so repeated copies are combined before the
    exchange; a content's file set holds at most one entry per file.
    """
    clean = nan_to_null(raw)
    content = [c for c in clean.columns if c != SOURCE_FILE]
    files = clean.groupBy(*content).agg(F.collect_set(SOURCE_FILE).alias("_files"))
    shared = files.where(F.size("_files") >= 2).select(F.explode("_files").alias(SOURCE_FILE))
    return shared.groupBy(SOURCE_FILE).agg(_count().alias("n_shared_rows")).select(
        F.lit(spec.name).alias("service"), SOURCE_FILE, "n_shared_rows")


# Object listing ------------------------------------------------------------------


def source_objects(objects: DataFrame, year: int = 2019) -> DataFrame:
    """Objects each service's ingest reads: name starts with '<service>/<year>'."""
    parts = [
        select_prefix(objects, spec.prefix(year), "object_name").select(
            F.lit(spec.name).alias("service"), "object_name", "size_bytes", "updated_at")
        for spec in ALL_SERVICES
    ]
    return reduce(DataFrame.unionByName, parts)


def monthly_objects(objects: DataFrame) -> DataFrame:
    """Monthly 2019 trip objects with their service and month number."""
    parts = []
    for spec in ALL_SERVICES:
        pattern = rf"^{spec.name}/2019/{spec.name}_tripdata_2019-(0[1-9]|1[0-2])-"
        month = F.regexp_extract(F.col("object_name"), pattern, 1)
        parts.append(objects.select(F.lit(spec.name).alias("service"), "object_name",
                                    "updated_at", month.alias("_m")))
    listed = reduce(DataFrame.unionByName, parts).where(F.col("_m") != "")
    return listed.withColumn("month", F.col("_m").cast("int")).drop("_m")


def object_arrival_lag_by_month(objects: DataFrame) -> DataFrame:
    agg = monthly_objects(objects).groupBy("service", "month").agg(
        _count().alias("n_objects"),
        F.min("updated_at").alias("first_arrival"),
        F.max("updated_at").alias("last_arrival"),
    )
    lag_us = F.timestamp_diff("MICROSECOND", next_month_start(F.col("month")), F.col("last_arrival"))
    lag_days = F.floor(lag_us / F.lit(86_400_000_000)).cast("int")
    return agg.select("service", "month", "n_objects", "first_arrival", "last_arrival",
                      lag_days.alias("max_lag_days"))


def late_arrival_counts(trips_with_files: DataFrame, objects: DataFrame) -> DataFrame:
    """Loaded 2019 trips per service and month, and those from objects delivered more
    than 60 days after the month ended.

    Trips are first counted per (service, file, month), which is small; only that
    summary meets the object listing.
    """
    rows = trips_with_files.where(in_year("pickup_time", 2019))
    per_file = rows.groupBy("service", SOURCE_FILE, F.month("pickup_time").alias("month")).agg(
        _count().alias("_n"))
    listed = objects.select(F.col("object_name").alias(SOURCE_FILE), "updated_at")
    joined = per_file.join(listed, SOURCE_FILE, "left")
    deadline = F.timestamp_add("DAY", F.lit(LATE_AFTER_DAYS), next_month_start(F.col("month")))
    late = F.coalesce(F.col("updated_at") > deadline, F.lit(False))
    return joined.groupBy("service", "month").agg(
        F.sum("_n").alias("n_trips"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).alias("n_late"),
    )


# Zones -------------------------------------------------------------------------


def zone_lookup_issues(zones: DataFrame) -> DataFrame:
    """Lookup rows with shared, untrimmed or placeholder names, one row per issue."""
    name_counts = zones.groupBy("Zone").agg(_count().alias("_n"))
    with_n = zones.join(name_counts, "Zone", "left")
    issues = F.array(
        F.when(F.col("_n") > 1, F.lit("shared_name")),
        F.when(F.col("Zone").rlike(r"^\s|\s$"), F.lit("untrimmed")),
        F.when(F.col("Zone").isin("NA", "NV", "N/A") | (F.col("Borough") == "Unknown")
               | (F.col("service_zone") == "N/A"), F.lit("placeholder")),
    )
    exploded = with_n.select("LocationID", F.explode(issues).alias("issue"))
    return exploded.where(F.col("issue").isNotNull())


def unmatched_pickup_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    missing = unmatched_locations(trips.select("service", "pickup_location_id"), zones)
    return missing.groupBy("service", "pickup_location_id").agg(_count().alias("n_trips"))


def pickups_with_zone_names(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    joined = join_zones(yellow.select("pickup_time", "pickup_location_id", "total_amount"), zones)
    return joined.select("pickup_time", "pickup_location_id", F.col("Borough").alias("borough"),
                         F.col("Zone").alias("zone"), "service_zone", "total_amount")


# For-hire bases --------------------------------------------------------------------


def fhv_base_trip_counts(fhv_dedup: DataFrame) -> DataFrame:
    base = F.upper(stripped("dispatching_base_num"))
    affiliated = F.upper(stripped("Affiliated_base_number"))
    rows = fhv_dedup.select(base.alias("base"), affiliated.alias("_aff"), "SR_Flag")
    return rows.groupBy("base").agg(
        _count().alias("n_trips"),
        F.count_if(F.col("SR_Flag") == 1).alias("n_shared"),
        F.count_if(F.col("_aff").isNotNull() & (F.col("_aff") != F.col("base"))).alias(
            "n_other_affiliation"),
    )


def shared_ride_share_by_month(fhv_dedup: DataFrame) -> DataFrame:
    p = F.col(FHV.pickup_col)
    rows = fhv_dedup.where(in_year(FHV.pickup_col, 2019))
    agg = rows.groupBy(F.month(p).alias("month")).agg(
        _count().alias("n_trips"), F.count_if(F.col("SR_Flag") == 1).alias("n_shared"))
    return agg.withColumn("shared_share", F.col("n_shared") / F.col("n_trips"))


# Jobs over a data folder ---------------------------------------------------------


def run_raw_file_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every raw trip file of every service."""
    return reduce(DataFrame.unionByName, [
        file_quality_profile(read_raw_trips(spark, data_dir, spec), spec) for spec in ALL_SERVICES])


def run_late_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of monthly files whose pickup is outside the file's month."""
    return reduce(DataFrame.unionByName, [
        late_rows_per_file(read_raw_trips(spark, data_dir, spec), spec) for spec in ALL_SERVICES])


def run_cross_file_repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files sharing identical rows with another file of the same service."""
    return reduce(DataFrame.unionByName, [
        cross_file_repeats(read_raw_trips(spark, data_dir, spec), spec) for spec in ALL_SERVICES])


def run_select_source_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects each service's 2019 ingest reads."""
    return source_objects(read_bucket_objects(spark, data_dir))


def run_object_arrival_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival of monthly 2019 objects relative to their month's end."""
    return object_arrival_lag_by_month(read_bucket_objects(spark, data_dir))


def run_late_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded 2019 trips per month and those delivered more than 60 days late."""
    parts = [
        ingest_trips(read_raw_trips(spark, data_dir, spec), spec, keep_source_file=True,
                     fill_codes=False).select(
            F.lit(spec.name).alias("service"), "pickup_time", SOURCE_FILE)
        for spec in ALL_SERVICES
    ]
    trips = reduce(DataFrame.unionByName, parts)
    return late_arrival_counts(trips, read_bucket_objects(spark, data_dir))


def run_zone_lookup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup rows with shared, untrimmed or placeholder names."""
    return zone_lookup_issues(read_zone_lookup(spark, data_dir))


def run_unmatched_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded trips whose pickup location is missing or unknown, per service and id."""
    trips = tagged_trips(spark, data_dir, ALL_SERVICES)
    return unmatched_pickup_locations(trips, read_zone_lookup(spark, data_dir))


def run_pickups_with_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded yellow trips with their pickup zone's names."""
    yellow = ingest_trips(read_raw_trips(spark, data_dir, YELLOW), YELLOW)
    return pickups_with_zone_names(yellow, read_zone_lookup(spark, data_dir))


def _fhv_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_rows(select_prefix(read_raw_trips(spark, data_dir, FHV), FHV.prefix(2019)))


def run_fhv_base_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, shared rides and other-base affiliations per dispatching base."""
    return fhv_base_trip_counts(_fhv_dedup(spark, data_dir))


def run_shared_ride_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of for-hire trips flagged as shared rides per 2019 month."""
    return shared_ride_share_by_month(_fhv_dedup(spark, data_dir))


# The same checks in plain SQL over the raw tables (DuckDB test oracles) -----------


def _profile_sql(service: str, p: str, d: str, loc: str, dedup: str) -> str:
    return f"""SELECT '{service}' AS service, r.source_file, r.n_rows, u.n_distinct, r.n_null_pickup,
      r.n_outside_2019, r.n_dropoff_before_pickup, r.n_null_pickup_location
    FROM (SELECT source_file, count(*) AS n_rows,
            count(*) FILTER (WHERE {p} IS NULL) AS n_null_pickup,
            count(*) FILTER (WHERE {p} < TIMESTAMP '2019-01-01' OR {p} >= TIMESTAMP '2020-01-01')
              AS n_outside_2019,
            count(*) FILTER (WHERE {d} < {p}) AS n_dropoff_before_pickup,
            count(*) FILTER (WHERE {loc} IS NULL OR isnan(CAST({loc} AS DOUBLE)))
              AS n_null_pickup_location
          FROM {service}_trips_raw GROUP BY source_file) r
    JOIN (SELECT source_file, count(*) AS n_distinct FROM ({dedup}) GROUP BY source_file) u
      ON r.source_file = u.source_file"""


_FHV_DEDUP_SQL = """SELECT DISTINCT dispatching_base_num, pickup_datetime, dropOff_datetime,
    CASE WHEN isnan(PUlocationID) THEN NULL ELSE PUlocationID END AS PUlocationID,
    CASE WHEN isnan(DOlocationID) THEN NULL ELSE DOlocationID END AS DOlocationID,
    CASE WHEN isnan(SR_Flag) THEN NULL ELSE SR_Flag END AS SR_Flag,
    Affiliated_base_number, source_file FROM fhv_trips_raw"""


def _dedup_sql(service: str) -> str:
    from tripstats.plans.steps import _GREEN_DEDUP, DEDUP_TRIPS_PER_FILE_SQL

    return {"yellow": DEDUP_TRIPS_PER_FILE_SQL, "green": _GREEN_DEDUP, "fhv": _FHV_DEDUP_SQL}[service]


RAW_FILE_QUALITY_PROFILE_SQL = " UNION ALL ".join([
    _profile_sql("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                 _dedup_sql("yellow")),
    _profile_sql("green", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
                 _dedup_sql("green")),
    _profile_sql("fhv", "pickup_datetime", "dropOff_datetime", "PUlocationID", _dedup_sql("fhv")),
])


def _late_rows_sql(service: str, p: str) -> str:
    return f"""SELECT '{service}' AS service, source_file, file_month, count(*) AS n_rows,
      count(*) FILTER (WHERE {p} < make_timestamp(2019, file_month, 1, 0, 0, 0)) AS n_earlier,
      count(*) FILTER (WHERE {p} >= make_timestamp(2019, file_month, 1, 0, 0, 0) + INTERVAL 1 MONTH)
        AS n_later
    FROM (SELECT *, CAST(regexp_extract(source_file, '_2019-(0[1-9]|1[0-2])-', 1) AS INTEGER)
            AS file_month FROM {service}_trips_raw
          WHERE regexp_matches(source_file, '_2019-(0[1-9]|1[0-2])-'))
    GROUP BY source_file, file_month"""


LATE_ROWS_PER_FILE_SQL = " UNION ALL ".join([
    _late_rows_sql("yellow", "tpep_pickup_datetime"),
    _late_rows_sql("green", "lpep_pickup_datetime"),
    _late_rows_sql("fhv", "pickup_datetime"),
])


_CONTENT_COLUMNS = {
    "yellow": "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
              "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
              "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
              "congestion_surcharge",
    "green": "VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, "
             "PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, "
             "tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, "
             "trip_type, congestion_surcharge",
    "fhv": "dispatching_base_num, pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID, "
           "SR_Flag, Affiliated_base_number",
}


def _cross_file_sql(service: str) -> str:
    return f"""SELECT '{service}' AS service, source_file, count(*) AS n_shared_rows FROM (
      SELECT source_file, count(*) OVER (PARTITION BY {_CONTENT_COLUMNS[service]}) AS n_files
      FROM ({_dedup_sql(service)})) WHERE n_files >= 2 GROUP BY source_file"""


CROSS_FILE_REPEATED_TRIPS_SQL = " UNION ALL ".join(
    _cross_file_sql(s) for s in ("yellow", "green", "fhv"))


SELECT_SOURCE_OBJECTS_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS service, object_name, size_bytes, updated_at FROM bucket_objects "
    f"WHERE starts_with(object_name, '{s}/2019')" for s in ("yellow", "green", "fhv"))
OBJECT_ARRIVAL_LAG_BY_MONTH_SQL = """SELECT service, month, count(*) AS n_objects,
    min(updated_at) AS first_arrival, max(updated_at) AS last_arrival,
    CAST(floor((epoch_us(max(updated_at))
      - epoch_us(make_timestamp(2019, month, 1, 0, 0, 0) + INTERVAL 1 MONTH)) / 86400000000.0)
      AS INTEGER) AS max_lag_days
  FROM (""" + " UNION ALL ".join(
    f"SELECT '{s}' AS service, updated_at, CAST(regexp_extract(object_name, "
    f"'^{s}/2019/{s}_tripdata_2019-(0[1-9]|1[0-2])-', 1) AS INTEGER) AS month FROM bucket_objects "
    f"WHERE regexp_matches(object_name, '^{s}/2019/{s}_tripdata_2019-(0[1-9]|1[0-2])-')"
    for s in ("yellow", "green", "fhv")) + ") GROUP BY service, month"
LATE_ARRIVAL_COUNTS_SQL = with_loaded_trips(
    """, files AS (
      SELECT 'yellow' AS service, pickup_time, source_file FROM yellow_tripdata
      UNION ALL SELECT 'green', pickup_time, source_file FROM green_tripdata
      UNION ALL SELECT 'fhv', pickup_time, source_file FROM fhv_tripdata)
    SELECT service, CAST(month(pickup_time) AS INTEGER) AS month, count(*) AS n_trips,
      count(*) FILTER (WHERE o.updated_at > make_timestamp(2019, month(pickup_time), 1, 0, 0, 0)
                       + INTERVAL 1 MONTH + INTERVAL 60 DAY) AS n_late
    FROM files f LEFT JOIN bucket_objects o ON o.object_name = f.source_file
    WHERE pickup_time >= TIMESTAMP '2019-01-01' AND pickup_time < TIMESTAMP '2020-01-01'
    GROUP BY 1, 2""")
ZONE_LOOKUP_VALIDATION_SQL = """
  SELECT LocationID, 'shared_name' AS issue FROM zone_lookup
    WHERE Zone IN (SELECT Zone FROM zone_lookup GROUP BY Zone HAVING count(*) > 1)
  UNION ALL SELECT LocationID, 'untrimmed' FROM zone_lookup WHERE regexp_matches(Zone, '^\\s|\\s$')
  UNION ALL SELECT LocationID, 'placeholder' FROM zone_lookup
    WHERE Zone IN ('NA', 'NV', 'N/A') OR Borough = 'Unknown' OR service_zone = 'N/A'"""
UNMATCHED_PICKUP_LOCATIONS_SQL = with_loaded_trips(
    """SELECT service, pickup_location_id, count(*) AS n_trips FROM loaded_trips
    WHERE pickup_location_id IS NULL OR pickup_location_id NOT IN (SELECT LocationID FROM zone_lookup)
    GROUP BY 1, 2""")
PICKUPS_WITH_ZONE_NAMES_SQL = with_loaded_trips(
    """SELECT t.pickup_time, t.pickup_location_id, z.Borough AS borough, z.Zone AS zone,
      z.service_zone, t.total_amount
    FROM yellow_tripdata t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID""")
FHV_2019_DEDUP = _FHV_DEDUP_SQL + " WHERE starts_with(source_file, 'fhv/2019')"
FHV_BASE_TRIP_COUNTS_SQL = f"""SELECT base, count(*) AS n_trips,
    count(*) FILTER (WHERE SR_Flag = 1) AS n_shared,
    count(*) FILTER (WHERE aff IS NOT NULL AND aff <> base) AS n_other_affiliation
  FROM (SELECT upper(regexp_replace(dispatching_base_num, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS base, upper(regexp_replace(Affiliated_base_number, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS aff,
          SR_Flag FROM ({FHV_2019_DEDUP})) GROUP BY base"""
SHARED_RIDE_SHARE_BY_MONTH_SQL = f"""SELECT CAST(month(pickup_datetime) AS INTEGER) AS month,
    count(*) AS n_trips, count(*) FILTER (WHERE SR_Flag = 1) AS n_shared,
    count(*) FILTER (WHERE SR_Flag = 1) / count(*) AS shared_share
  FROM ({FHV_2019_DEDUP})
  WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2020-01-01'
  GROUP BY 1"""
