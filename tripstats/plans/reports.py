"""Reports over the combined label table, the trip tables and the zone lookup.

They answer the project's "which is highest?" questions (busiest season, period,
weekday and zone, and the zone that earns the most) and show the full
distributions behind them. Each report is a DataFrame -> DataFrame function; the
``run_*`` functions compute their inputs from the raw feeds of a data folder.

Stored labels are grouped exactly as stored: the services spell them differently
('winter' and 'Winter', '0' and 'Other'), and those spellings stay separate
groups unless a report says it merges them. Null is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.functions import labels as L
from tripstats.operators.topk import top_k, top_with_ties
from tripstats.operators.zones import join_zones
from tripstats.plans.duckdb_sql import with_loaded_trips
from tripstats.plans.ingest import combined_trips, service_trips, tagged_trips
from tripstats.services import ALL_SERVICES, GREEN, METERED_SERVICES, YELLOW
from tripstats.sources.raw import read_zone_lookup


def count_by(df: DataFrame, key: Column, key_name: str, count_name: str) -> DataFrame:
    """Rows per value of ``key`` (an expression, grouped by itself); null is a group."""
    return df.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))


# Distributions over the combined label table -------------------------------


def season_counts_stored(trips: DataFrame) -> DataFrame:
    return count_by(trips, F.col("season"), "season", "ride_count")


def season_counts_by_month(trips: DataFrame) -> DataFrame:
    return count_by(trips, L.season_by_month("pickup_time"), "season", "ride_count")


def pickup_period_counts_stored(trips: DataFrame) -> DataFrame:
    return count_by(trips, F.col("pickup_period"), "pickup_period", "pickup_count")


def pickup_period_counts_normalized(trips: DataFrame) -> DataFrame:
    """Counts per merged period spelling, over rows with a stored period.

    The for-hire 'Late Night' and the metered '0' have no mapping and join the
    null group.
    """
    stored = trips.where(F.col("pickup_period").isNotNull())
    return count_by(stored, L.normalize_period("pickup_period"), "pickup_period",
                    "pickup_count")


def weekday_counts_stored(trips: DataFrame) -> DataFrame:
    return count_by(trips, F.col("day_of_week"), "day_of_week", "pickup_count")


def weekday_number_counts(trips: DataFrame) -> DataFrame:
    return count_by(trips, L.weekday_number("pickup_time"), "day_number", "pickup_count")


def weekday_name_counts(trips: DataFrame) -> DataFrame:
    return count_by(trips, L.weekday_name("pickup_time"), "day_of_week", "pickup_count")


# Winners ---------------------------------------------------------------------


def top_season_stored(trips: DataFrame) -> DataFrame:
    return top_k(season_counts_stored(trips), "ride_count", "season")


def top_season_by_month(trips: DataFrame) -> DataFrame:
    return top_k(season_counts_by_month(trips), "ride_count", "season")


def top_pickup_period_stored(trips: DataFrame) -> DataFrame:
    return top_k(pickup_period_counts_stored(trips), "pickup_count", "pickup_period")


def top_pickup_period_normalized(trips: DataFrame) -> DataFrame:
    """Every merged period whose count is the largest (all tied winners)."""
    return top_with_ties(pickup_period_counts_normalized(trips), "pickup_count")


def top_weekday_stored(trips: DataFrame) -> DataFrame:
    return top_k(weekday_counts_stored(trips), "pickup_count", "day_of_week")


def top_weekday_number(trips: DataFrame) -> DataFrame:
    return top_k(weekday_number_counts(trips), "pickup_count", "day_number")


def top_weekday_name(trips: DataFrame) -> DataFrame:
    return top_k(weekday_name_counts(trips), "pickup_count", "day_of_week")


def period_normalization(trips: DataFrame) -> DataFrame:
    """Each distinct stored pickup period (null included) and its merged name."""
    stored = trips.select("pickup_period").distinct()
    return stored.select("pickup_period",
                         L.normalize_period("pickup_period").alias("normalized"))


# Zone lookup only ------------------------------------------------------------


def top_zone_name_by_lookup_rows(zones: DataFrame) -> DataFrame:
    """Zone name on the most lookup rows (names repeat across ids)."""
    counts = count_by(zones, F.col("Zone"), "zone", "location_count")
    return top_k(counts, "location_count", "zone")


def top_service_zone_by_lookup_rows(zones: DataFrame) -> DataFrame:
    counts = count_by(zones, F.col("service_zone"), "service_zone", "location_count")
    return top_k(counts, "location_count", "service_zone")


# Zone reports over trip tables -----------------------------------------------


def zone_revenue(trip_tables: Sequence[DataFrame], zones: DataFrame) -> DataFrame:
    """Summed total amount per pickup zone name over the given tables, with repeats.

    The same table may be passed twice, which counts its trips twice.
    """
    parts = [t.select("pickup_location_id", "total_amount") for t in trip_tables]
    joined = join_zones(reduce(DataFrame.unionAll, parts), zones)
    return joined.groupBy(F.col("Zone").alias("zone")).agg(
        F.sum("total_amount").alias("total_amount_paid")
    )


def top_zone_by_revenue(trip_tables: Sequence[DataFrame], zones: DataFrame) -> DataFrame:
    return top_k(zone_revenue(trip_tables, zones), "total_amount_paid", "zone")


def pickups_by_zone_column(
    trip_tables: Sequence[DataFrame], zones: DataFrame, zone_col: str, out_col: str
) -> DataFrame:
    parts = [t.select("pickup_location_id") for t in trip_tables]
    joined = join_zones(reduce(DataFrame.unionAll, parts), zones)
    return count_by(joined, F.col(zone_col), out_col, "pickup_count")


def top_pickup_zone(trip_tables: Sequence[DataFrame], zones: DataFrame) -> DataFrame:
    counts = pickups_by_zone_column(trip_tables, zones, "Zone", "zone")
    return top_k(counts, "pickup_count", "zone")


def top_pickup_service_zone(trip_tables: Sequence[DataFrame], zones: DataFrame) -> DataFrame:
    counts = pickups_by_zone_column(trip_tables, zones, "service_zone", "service_zone")
    return top_k(counts, "pickup_count", "service_zone")


def zone_revenue_totals(metered: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and paid amount per service and pickup zone name."""
    joined = join_zones(metered.select("service", "pickup_location_id", "total_amount"), zones)
    return joined.groupBy("service", F.col("Zone").alias("zone")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("total_amount").alias("total_amount_paid"),
    )


def zone_pickup_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per service, borough and zone name."""
    joined = join_zones(trips.select("service", "pickup_location_id"), zones)
    return joined.groupBy(
        "service", F.col("Borough").alias("borough"), F.col("Zone").alias("zone")
    ).agg(F.count(F.lit(1)).alias("pickup_count"))


# Jobs over a data folder -----------------------------------------------------


def run_top_season_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored season label with the most pickups over all services."""
    return top_season_stored(combined_trips(spark, data_dir))


def run_top_season_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar season (from the pickup month) with the most pickups."""
    return top_season_by_month(combined_trips(spark, data_dir))


def run_top_pickup_period_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pickup period with the most pickups."""
    return top_pickup_period_stored(combined_trips(spark, data_dir))


def run_top_pickup_period_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest merged pickup period, every tied winner."""
    return top_pickup_period_normalized(combined_trips(spark, data_dir))


def run_top_weekday_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weekday name with the most pickups."""
    return top_weekday_stored(combined_trips(spark, data_dir))


def run_top_weekday_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest weekday as 1 (Sunday) to 7, from the pickup time."""
    return top_weekday_number(combined_trips(spark, data_dir))


def run_top_weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest weekday by full name, from the pickup time."""
    return top_weekday_name(combined_trips(spark, data_dir))


def run_season_counts_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per stored season label."""
    return season_counts_stored(combined_trips(spark, data_dir))


def run_season_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per calendar season of the pickup month."""
    return season_counts_by_month(combined_trips(spark, data_dir))


def run_pickup_period_counts_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per stored pickup period."""
    return pickup_period_counts_stored(combined_trips(spark, data_dir))


def run_pickup_period_counts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per merged pickup period."""
    return pickup_period_counts_normalized(combined_trips(spark, data_dir))


def run_weekday_counts_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per stored weekday name."""
    return weekday_counts_stored(combined_trips(spark, data_dir))


def run_normalize_period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored pickup period spelling and its merged name."""
    return period_normalization(combined_trips(spark, data_dir))


def run_top_zone_name_by_lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone name on the most zone lookup rows."""
    return top_zone_name_by_lookup_rows(read_zone_lookup(spark, data_dir))


def run_top_service_zone_by_lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service zone on the most zone lookup rows."""
    return top_service_zone_by_lookup_rows(read_zone_lookup(spark, data_dir))


def run_top_zone_by_revenue_yellow_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top revenue zone over the yellow table taken twice (every yellow total doubled)."""
    yellow = service_trips(spark, data_dir, YELLOW, fill_codes=False)
    return top_zone_by_revenue([yellow, yellow], read_zone_lookup(spark, data_dir))


def run_top_zone_by_revenue_metered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top revenue zone over yellow and green trips, each counted once."""
    tables = [service_trips(spark, data_dir, spec, fill_codes=False) for spec in (YELLOW, GREEN)]
    return top_zone_by_revenue(tables, read_zone_lookup(spark, data_dir))


def run_top_pickup_zone_all_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone name with the most pickups over all three services."""
    tables = [service_trips(spark, data_dir, spec, fill_codes=False) for spec in ALL_SERVICES]
    return top_pickup_zone(tables, read_zone_lookup(spark, data_dir))


def run_top_pickup_service_zone_all_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service zone with the most pickups over all three services."""
    tables = [service_trips(spark, data_dir, spec, fill_codes=False) for spec in ALL_SERVICES]
    return top_pickup_service_zone(tables, read_zone_lookup(spark, data_dir))


def run_zone_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and paid amount per metered service and pickup zone name."""
    metered = tagged_trips(spark, data_dir, METERED_SERVICES,
                           columns=["pickup_location_id", "total_amount"])
    return zone_revenue_totals(metered, read_zone_lookup(spark, data_dir))


def run_zone_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per service, borough and zone name."""
    trips = tagged_trips(spark, data_dir, ALL_SERVICES)
    return zone_pickup_counts(trips, read_zone_lookup(spark, data_dir))


# The same reports in plain SQL over the raw tables (DuckDB test oracles) -----

_TOP1 = "ORDER BY {n} DESC, {k} ASC NULLS LAST LIMIT 1"
MONTH_SEASON = (
    "CASE WHEN month(pickup_time) IN (12, 1, 2) THEN 'Winter' "
    "WHEN month(pickup_time) IN (3, 4, 5) THEN 'Spring' "
    "WHEN month(pickup_time) IN (6, 7, 8) THEN 'Summer' "
    "WHEN month(pickup_time) IN (9, 10, 11) THEN 'Autumn' END"
)
NORMALIZED_PERIOD = (
    "CASE WHEN lower(pickup_period) = 'midnight' THEN 'Late Night' "
    "WHEN lower(pickup_period) = 'morning' THEN 'Morning' "
    "WHEN lower(pickup_period) = 'afternoon' THEN 'Afternoon' "
    "WHEN lower(pickup_period) = 'evening' THEN 'Evening' END"
)

SEASON_COUNTS_STORED_SQL = with_loaded_trips(
    "SELECT season, count(*) AS ride_count FROM trips GROUP BY season")
SEASON_COUNTS_BY_MONTH_SQL = with_loaded_trips(
    f"SELECT {MONTH_SEASON} AS season, count(*) AS ride_count FROM trips GROUP BY 1")
PICKUP_PERIOD_COUNTS_STORED_SQL = with_loaded_trips(
    "SELECT pickup_period, count(*) AS pickup_count FROM trips GROUP BY pickup_period")
PICKUP_PERIOD_COUNTS_NORMALIZED_SQL = with_loaded_trips(
    f"SELECT {NORMALIZED_PERIOD} AS pickup_period, count(*) AS pickup_count FROM trips "
    "WHERE pickup_period IS NOT NULL GROUP BY 1")
WEEKDAY_COUNTS_STORED_SQL = with_loaded_trips(
    "SELECT day_of_week, count(*) AS pickup_count FROM trips GROUP BY day_of_week")
TOP_SEASON_STORED_SQL = SEASON_COUNTS_STORED_SQL + " " + _TOP1.format(n="ride_count", k="season")
TOP_SEASON_BY_MONTH_SQL = SEASON_COUNTS_BY_MONTH_SQL + " " + _TOP1.format(n="ride_count",
                                                                          k="season")
TOP_PICKUP_PERIOD_STORED_SQL = PICKUP_PERIOD_COUNTS_STORED_SQL + " " + _TOP1.format(
    n="pickup_count", k="pickup_period")
TOP_PICKUP_PERIOD_NORMALIZED_SQL = with_loaded_trips(
    f"""SELECT * FROM (
      SELECT {NORMALIZED_PERIOD} AS pickup_period, count(*) AS pickup_count FROM trips
      WHERE pickup_period IS NOT NULL GROUP BY 1) c
    WHERE pickup_count = (SELECT max(pickup_count) FROM (
      SELECT count(*) AS pickup_count FROM trips WHERE pickup_period IS NOT NULL
      GROUP BY {NORMALIZED_PERIOD}))""")
TOP_WEEKDAY_STORED_SQL = WEEKDAY_COUNTS_STORED_SQL + " " + _TOP1.format(n="pickup_count",
                                                                        k="day_of_week")
TOP_WEEKDAY_NUMBER_SQL = with_loaded_trips(
    "SELECT CAST(dayofweek(pickup_time) + 1 AS INTEGER) AS day_number, count(*) AS pickup_count "
    "FROM trips GROUP BY 1 " + _TOP1.format(n="pickup_count", k="day_number"))
TOP_WEEKDAY_NAME_SQL = with_loaded_trips(
    "SELECT dayname(pickup_time) AS day_of_week, count(*) AS pickup_count "
    "FROM trips GROUP BY 1 " + _TOP1.format(n="pickup_count", k="day_of_week"))
NORMALIZE_PERIOD_LABEL_SQL = with_loaded_trips(
    f"SELECT pickup_period, {NORMALIZED_PERIOD} AS normalized FROM (SELECT DISTINCT pickup_period FROM trips)")
TOP_ZONE_NAME_BY_LOOKUP_ROWS_SQL = (
    "SELECT Zone AS zone, count(*) AS location_count FROM zone_lookup GROUP BY Zone "
    + _TOP1.format(n="location_count", k="zone"))
TOP_SERVICE_ZONE_BY_LOOKUP_ROWS_SQL = (
    "SELECT service_zone, count(*) AS location_count FROM zone_lookup GROUP BY service_zone "
    + _TOP1.format(n="location_count", k="service_zone"))
TOP_ZONE_BY_REVENUE_YELLOW_TWICE_SQL = with_loaded_trips(
    """SELECT z.Zone AS zone, sum(t.total_amount) AS total_amount_paid
    FROM (SELECT pickup_location_id, total_amount FROM yellow_tripdata
          UNION ALL SELECT pickup_location_id, total_amount FROM yellow_tripdata) t
    JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
    GROUP BY z.Zone """ + _TOP1.format(n="total_amount_paid", k="zone"))
TOP_ZONE_BY_REVENUE_METERED_SQL = with_loaded_trips(
    """SELECT z.Zone AS zone, sum(t.total_amount) AS total_amount_paid
    FROM (SELECT pickup_location_id, total_amount FROM yellow_tripdata
          UNION ALL SELECT pickup_location_id, total_amount FROM green_tripdata) t
    JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
    GROUP BY z.Zone """ + _TOP1.format(n="total_amount_paid", k="zone"))
TOP_PICKUP_ZONE_ALL_SERVICES_SQL = with_loaded_trips(
    """SELECT z.Zone AS zone, count(*) AS pickup_count
    FROM loaded_trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
    GROUP BY z.Zone """ + _TOP1.format(n="pickup_count", k="zone"))
TOP_PICKUP_SERVICE_ZONE_ALL_SERVICES_SQL = with_loaded_trips(
    """SELECT z.service_zone, count(*) AS pickup_count
    FROM loaded_trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
    GROUP BY z.service_zone """ + _TOP1.format(n="pickup_count", k="service_zone"))
ZONE_REVENUE_TOTALS_SQL = with_loaded_trips(
    """SELECT t.service, z.Zone AS zone, count(*) AS n_trips, sum(t.total_amount) AS total_amount_paid
    FROM metered_trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
    GROUP BY t.service, z.Zone""")
ZONE_PICKUP_COUNTS_SQL = with_loaded_trips(
    """SELECT t.service, z.Borough AS borough, z.Zone AS zone, count(*) AS pickup_count
    FROM loaded_trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
    GROUP BY t.service, z.Borough, z.Zone""")
