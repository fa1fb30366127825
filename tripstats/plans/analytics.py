"""Operational analytics over the loaded trip tables.

Volumes by hour, day and month, revenue and tipping, durations and speeds, flows
between locations, rankings within boroughs and locations, rolling and
month-over-month views, exact and approximate distinct counts and quantiles.

Inputs are service-tagged trip frames (``service`` plus typed trip columns). Every
aggregate is partial on the map side, so a hot pickup zone is combined before the
shuffle. Windows only ever run over already-aggregated rows whose groups are
bounded (24 hours, 365 dates, 12 months, the zones of one borough).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstats.functions import labels as L
from tripstats.operators.topk import rank_within
from tripstats.operators.zones import join_zones
from tripstats.plans.duckdb_sql import with_loaded_trips
from tripstats.plans.ingest import tagged_trips
from tripstats.schemas import METERED_TRIP_SCHEMA
from tripstats.services import ALL_SERVICES, FHV, METERED_SERVICES
from tripstats.sources.raw import read_zone_lookup

MICROS_PER_MINUTE = 60_000_000
SERVICE_NAMES = tuple(s.name for s in ALL_SERVICES)


def duration_minutes(pickup: str = "pickup_time", dropoff: str = "dropoff_time") -> Column:
    """Dropoff minus pickup in minutes (wall-clock, no time zone)."""
    return F.expr(f"timestampdiff(MICROSECOND, {L.sql_ref(pickup)}, {L.sql_ref(dropoff)}) "
                  f"/ {MICROS_PER_MINUTE}")


in_year = L.in_year


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when the denominator is null or 0."""
    return F.when(den != 0, num / den)


def _count() -> Column:
    return F.count(F.lit(1))


def date_spine(spark: SparkSession, services: tuple[str, ...], year: int) -> DataFrame:
    """One row per service and calendar date of ``year`` (generated, not read)."""
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    svc = spark.createDataFrame([(s,) for s in services], "service string")
    return svc.select(
        "service",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias(
            "pickup_date"
        ),
    )


def month_spine(spark: SparkSession, services: tuple[str, ...]) -> DataFrame:
    """One row per service and month number 1-12."""
    return spark.createDataFrame(
        [(s, m) for s in services for m in range(1, 13)], "service string, month int"
    )


# Volumes -----------------------------------------------------------------------


def hourly_pickups_by_service(trips: DataFrame) -> DataFrame:
    picked = trips.where(F.col("pickup_time").isNotNull())
    return picked.groupBy("service", F.hour("pickup_time").alias("hour")).agg(
        _count().alias("n_trips"))


def monthly_trips_by_service(trips: DataFrame) -> DataFrame:
    picked = trips.where(F.col("pickup_time").isNotNull())
    month = F.trunc(F.to_date("pickup_time"), "month").alias("pickup_month")
    return picked.groupBy("service", month).agg(_count().alias("n_trips"))


def daily_revenue_metered(metered: DataFrame) -> DataFrame:
    picked = metered.where(F.col("pickup_time").isNotNull())
    return picked.groupBy("service", F.to_date("pickup_time").alias("pickup_date")).agg(
        _count().alias("n_trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("total_amount").alias("avg_total"),
    )


def weekday_hour_pickup_matrix(trips: DataFrame) -> DataFrame:
    """Seven rows (Sunday=1 .. Saturday=7) by 24 hour columns h00..h23."""
    picked = trips.where(F.col("pickup_time").isNotNull())
    cells = picked.groupBy(
        L.weekday_number("pickup_time").alias("day_number"),
        F.hour("pickup_time").alias("hour"),
    ).agg(_count().alias("n"))
    grid = cells.groupBy("day_number").pivot("hour", list(range(24))).agg(F.first("n"))
    days = grid.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("day_number"))
    full = days.join(grid, "day_number", "left")
    return full.select(
        "day_number",
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in range(24)],
    )


def season_by_service_pivot(trips: DataFrame) -> DataFrame:
    """Rows per stored season value, one count column per service."""
    counts = trips.groupBy("season").pivot("service", list(SERVICE_NAMES)).agg(_count())
    return counts.select(
        "season", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in SERVICE_NAMES]
    )


def zone_to_zone_flows(trips: DataFrame) -> DataFrame:
    both = trips.where(F.col("pickup_location_id").isNotNull()
                       & F.col("dropoff_location_id").isNotNull())
    return both.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _count().alias("n_trips"))


def dropoff_zone_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    joined = join_zones(trips.select("dropoff_location_id"), zones, "dropoff_location_id")
    return joined.groupBy(F.col("Zone").alias("zone")).agg(_count().alias("n_dropoffs"))


def distinct_pickup_zones_per_day(trips: DataFrame) -> DataFrame:
    known = trips.where(F.col("pickup_time").isNotNull()
                        & F.col("pickup_location_id").isNotNull())
    return known.groupBy("service", F.to_date("pickup_time").alias("pickup_date")).agg(
        F.countDistinct("pickup_location_id").alias("n_zones"),
        _count().alias("n_trips"),
    )


# Money -----------------------------------------------------------------------


def borough_revenue_rollup(metered: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per borough and zone, borough subtotals and a grand total."""
    joined = join_zones(metered.select("pickup_location_id", "total_amount"), zones)
    rolled = joined.rollup(F.col("Borough").alias("borough"), F.col("Zone").alias("zone")).agg(
        _count().alias("n_trips"),
        F.sum("total_amount").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, "zone").when(F.col("_gid") == 1, "borough")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "borough", "zone", "n_trips", "revenue")


def revenue_by_payment_type(metered: DataFrame) -> DataFrame:
    return metered.groupBy("service", "payment_type").agg(
        _count().alias("n_trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("tip").alias("avg_tip"),
    )


def tip_rate_by_period_and_weekday(metered: DataFrame) -> DataFrame:
    card = metered.where(F.col("payment_type") == 1)
    both = F.col("tip").isNotNull() & F.col("fare").isNotNull()
    agg = card.groupBy("pickup_period", "day_of_week").agg(
        _count().alias("n_trips"),
        F.sum(F.when(both, F.col("tip"))).alias("_tips"),
        F.sum(F.when(both, F.col("fare"))).alias("_fares"),
    )
    return agg.select("pickup_period", "day_of_week", "n_trips",
                      safe_ratio(F.col("_tips"), F.col("_fares")).alias("tip_rate"))


def fare_per_mile_by_rate_code(metered: DataFrame) -> DataFrame:
    agg = metered.groupBy("service", "rate_code_id").agg(
        _count().alias("n_trips"), F.sum("fare").alias("_fare"), F.sum("distance").alias("_dist"))
    return agg.select("service", "rate_code_id", "n_trips",
                      safe_ratio(F.col("_fare"), F.col("_dist")).alias("fare_per_mile"))


def congestion_surcharge_by_month(metered: DataFrame, year: int = 2019) -> DataFrame:
    rows = metered.where(in_year("pickup_time", year))
    surcharge = F.col("congestion_surcharge")
    return rows.groupBy("service", F.month("pickup_time").alias("month")).agg(
        _count().alias("n_trips"),
        F.count_if(surcharge > 0).alias("n_charged"),
        F.count_if(surcharge.isNull()).alias("n_missing"),
        F.coalesce(F.sum(surcharge), F.lit(0.0)).alias("surcharge_total"),
    )


def month_over_month_revenue_change(metered: DataFrame, year: int = 2019) -> DataFrame:
    rows = metered.where(in_year("pickup_time", year))
    monthly = rows.groupBy("service", F.month("pickup_time").alias("month")).agg(
        F.sum("total_amount").alias("_rev"))
    services = tuple(s.name for s in METERED_SERVICES)
    spine = month_spine(metered.sparkSession, services)
    full = spine.join(monthly, ["service", "month"], "left").select(
        "service", "month", F.coalesce(F.col("_rev"), F.lit(0.0)).alias("revenue"))
    prev = F.lag("revenue").over(Window.partitionBy("service").orderBy("month"))
    with_prev = full.withColumn("prev_revenue", prev)
    change = safe_ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
    return with_prev.select("service", "month", "revenue", "prev_revenue",
                            change.alias("change_ratio"))


# Durations and speed -------------------------------------------------------------


def plausible_durations(trips: DataFrame, max_minutes: float = 1440.0) -> DataFrame:
    """Trips with both times and 0 < duration <= ``max_minutes``, with duration_min."""
    dur = duration_minutes()
    with_dur = trips.withColumn("duration_min", dur)
    return with_dur.where((F.col("duration_min") > 0) & (F.col("duration_min") <= max_minutes))


def trip_duration_by_pickup_zone(trips: DataFrame) -> DataFrame:
    rows = plausible_durations(trips.where(F.col("pickup_location_id").isNotNull()))
    return rows.groupBy("pickup_location_id").agg(
        _count().alias("n_trips"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.max("duration_min").alias("max_duration_min"),
    )


def average_speed_by_hour(metered: DataFrame) -> DataFrame:
    rows = plausible_durations(metered)
    agg = rows.groupBy(F.hour("pickup_time").alias("hour")).agg(
        _count().alias("n_trips"),
        F.sum("distance").alias("_miles"),
        F.sum(F.col("duration_min") / 60.0).alias("_hours"),
    )
    return agg.select("hour", "n_trips", safe_ratio(F.col("_miles"), F.col("_hours")).alias("avg_mph"))


# Rankings ----------------------------------------------------------------------


def top_zones_per_borough(trips: DataFrame, zones: DataFrame, top: int = 3) -> DataFrame:
    joined = join_zones(trips.select("pickup_location_id"), zones)
    counts = joined.groupBy(F.col("Borough").alias("borough"), F.col("Zone").alias("zone")).agg(
        _count().alias("n_pickups"))
    ranked = rank_within(counts, "borough", [F.col("n_pickups").desc()], top)
    return ranked.select("borough", "zone", "n_pickups", F.col("rank").cast("int"))


def busiest_hour_per_zone(trips: DataFrame) -> DataFrame:
    known = trips.where(F.col("pickup_time").isNotNull()
                        & F.col("pickup_location_id").isNotNull())
    counts = known.groupBy("pickup_location_id", F.hour("pickup_time").alias("hour")).agg(
        _count().alias("n_trips"))
    ranked = rank_within(counts, "pickup_location_id", [F.col("n_trips").desc()], 1)
    return ranked.select("pickup_location_id", "hour", "n_trips")


def service_zone_pickup_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    joined = join_zones(trips.select("service", "pickup_location_id"), zones)
    counts = joined.groupBy("service", "service_zone").agg(_count().alias("n_trips"))
    total = F.sum("n_trips").over(Window.partitionBy("service"))
    return counts.select("service", "service_zone", "n_trips",
                         (F.col("n_trips") / total).alias("share"))


# Calendar views ------------------------------------------------------------------


def daily_counts_2019(trips: DataFrame, year: int = 2019) -> DataFrame:
    """Trips per service and pickup date of ``year``, every date (0 when none)."""
    rows = trips.where(in_year("pickup_time", year))
    daily = rows.groupBy("service", F.to_date("pickup_time").alias("pickup_date")).agg(
        _count().alias("_n"))
    spine = date_spine(trips.sparkSession, SERVICE_NAMES, year)
    return spine.join(daily, ["service", "pickup_date"], "left").select(
        "service", "pickup_date", F.coalesce(F.col("_n"), F.lit(0)).alias("n_day"))


def rolling_7day_pickups(trips: DataFrame, year: int = 2019) -> DataFrame:
    days = daily_counts_2019(trips, year)
    trailing = Window.partitionBy("service").orderBy("pickup_date").rowsBetween(-6, 0)
    return days.select("service", "pickup_date", "n_day",
                       F.sum("n_day").over(trailing).alias("n_7day"))


def daily_volume_anomalies(trips: DataFrame, year: int = 2019, threshold: float = 3.0) -> DataFrame:
    days = daily_counts_2019(trips, year).withColumnRenamed("n_day", "n_trips")
    per_service = Window.partitionBy("service")
    mean = F.avg("n_trips").over(per_service)
    std = F.stddev_pop("n_trips").over(per_service)
    scored = days.select("service", "pickup_date", "n_trips",
                         safe_ratio(F.col("n_trips") - mean, std).alias("z_score"))
    return scored.withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z_score")) > threshold, F.lit(False)))


# Approximate aggregates ------------------------------------------------------------


def approx_distinct_zone_pairs_per_month(trips: DataFrame, year: int = 2019,
                                         rsd: float = 0.01) -> DataFrame:
    rows = trips.where(in_year("pickup_time", year)
                       & F.col("pickup_location_id").isNotNull()
                       & F.col("dropoff_location_id").isNotNull())
    pair = F.struct("pickup_location_id", "dropoff_location_id")
    return rows.groupBy("service", F.month("pickup_time").alias("month")).agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("est_pairs"))


def approx_fare_quantiles_by_zone(metered: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = metered.where(F.col("pickup_location_id").isNotNull())
    q = F.percentile_approx("fare", [0.5, 0.9], accuracy)
    agg = rows.groupBy("pickup_location_id").agg(_count().alias("n_trips"), q.alias("_q"))
    return agg.select("pickup_location_id", "n_trips", F.col("_q")[0].alias("fare_p50"),
                      F.col("_q")[1].alias("fare_p90"))


def approx_median_duration_by_service(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = plausible_durations(trips)
    return rows.groupBy("service").agg(
        _count().alias("n_trips"),
        F.percentile_approx("duration_min", 0.5, accuracy).alias("median_min"),
    )


# Jobs over a data folder ---------------------------------------------------------


def _all(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_trips(spark, data_dir, ALL_SERVICES)


def _metered(spark: SparkSession, data_dir: str, with_rate_code: bool = False) -> DataFrame:
    """Metered trips; the rate-code column (and its fill) only when asked for."""
    columns = [f.name for f in METERED_TRIP_SCHEMA.fields
               if with_rate_code or f.name != "rate_code_id"]
    return tagged_trips(spark, data_dir, METERED_SERVICES, columns=columns)


def run_hourly_pickups_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per service and hour of day."""
    return hourly_pickups_by_service(_all(spark, data_dir))


def run_monthly_trips_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service and pickup month, stray years included."""
    return monthly_trips_by_service(_all(spark, data_dir))


def run_daily_revenue_metered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, revenue and average paid amount per metered service."""
    return daily_revenue_metered(_metered(spark, data_dir))


def run_zone_to_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per directed pickup-dropoff location pair."""
    return zone_to_zone_flows(_all(spark, data_dir))


def run_dropoff_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropoffs per zone name over all services."""
    return dropoff_zone_counts(_all(spark, data_dir), read_zone_lookup(spark, data_dir))


def run_borough_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered revenue by borough and zone with subtotals and a total."""
    return borough_revenue_rollup(_metered(spark, data_dir), read_zone_lookup(spark, data_dir))


def run_revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and average tip per metered service and payment type."""
    return revenue_by_payment_type(_metered(spark, data_dir))


def run_tip_rate_by_period_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card tip share of fare per stored pickup period and weekday."""
    return tip_rate_by_period_and_weekday(_metered(spark, data_dir))


def run_trip_duration_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and longest plausible duration per pickup location."""
    return trip_duration_by_pickup_zone(_all(spark, data_dir))


def run_average_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average metered speed per pickup hour."""
    return average_speed_by_hour(_metered(spark, data_dir))


def run_fare_per_mile_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per mile per metered service and rate code."""
    return fare_per_mile_by_rate_code(_metered(spark, data_dir, with_rate_code=True))


def run_weekday_hour_pickup_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday-by-hour pickup grid."""
    return weekday_hour_pickup_matrix(_all(spark, data_dir))


def run_season_by_service_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored season labels against services."""
    return season_by_service_pivot(_all(spark, data_dir))


def run_congestion_surcharge_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion surcharge per metered service and 2019 month."""
    return congestion_surcharge_by_month(_metered(spark, data_dir))


def run_top_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three busiest pickup zones of each borough, ties included."""
    return top_zones_per_borough(_all(spark, data_dir), read_zone_lookup(spark, data_dir))


def run_busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest hour(s) of each pickup location."""
    return busiest_hour_per_zone(_all(spark, data_dir))


def run_rolling_7day_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and trailing seven-day pickups per service over 2019."""
    return rolling_7day_pickups(_all(spark, data_dir))


def run_month_over_month_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly 2019 metered revenue and its change from the month before."""
    return month_over_month_revenue_change(_metered(spark, data_dir))


def run_distinct_pickup_zones_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct pickup locations per service and day."""
    return distinct_pickup_zones_per_day(_all(spark, data_dir))


def run_approx_distinct_zone_pairs_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct location pairs per service and 2019 month."""
    return approx_distinct_zone_pairs_per_month(_all(spark, data_dir))


def run_approx_fare_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup location."""
    return approx_fare_quantiles_by_zone(_metered(spark, data_dir))


def run_approx_median_duration_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median trip duration per service."""
    return approx_median_duration_by_service(_all(spark, data_dir))


def run_daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """2019 days whose volume is more than three deviations from the service mean."""
    return daily_volume_anomalies(_all(spark, data_dir))


def run_service_zone_pickup_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each service's matched pickups per service zone."""
    return service_zone_pickup_share(_all(spark, data_dir), read_zone_lookup(spark, data_dir))


# The same analytics in plain SQL over the raw tables (DuckDB test oracles) -------

_DUR = "(epoch_us(dropoff_time) - epoch_us(pickup_time)) / 60000000.0"
_IN_2019 = "pickup_time >= TIMESTAMP '2019-01-01' AND pickup_time < TIMESTAMP '2020-01-01'"

HOURLY_PICKUPS_BY_SERVICE_SQL = with_loaded_trips(
    "SELECT service, CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS n_trips "
    "FROM loaded_trips WHERE pickup_time IS NOT NULL GROUP BY 1, 2")
MONTHLY_TRIPS_BY_SERVICE_SQL = with_loaded_trips(
    "SELECT service, CAST(date_trunc('month', pickup_time) AS DATE) AS pickup_month, "
    "count(*) AS n_trips FROM loaded_trips WHERE pickup_time IS NOT NULL GROUP BY 1, 2")
DAILY_REVENUE_METERED_SQL = with_loaded_trips(
    "SELECT service, CAST(pickup_time AS DATE) AS pickup_date, count(*) AS n_trips, "
    "sum(total_amount) AS revenue, avg(total_amount) AS avg_total "
    "FROM metered_trips WHERE pickup_time IS NOT NULL GROUP BY 1, 2")
ZONE_TO_ZONE_FLOWS_SQL = with_loaded_trips(
    "SELECT pickup_location_id, dropoff_location_id, count(*) AS n_trips FROM loaded_trips "
    "WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY 1, 2")
DROPOFF_ZONE_COUNTS_SQL = with_loaded_trips(
    "SELECT z.Zone AS zone, count(*) AS n_dropoffs FROM loaded_trips t "
    "JOIN zone_lookup z ON t.dropoff_location_id = z.LocationID GROUP BY 1")
BOROUGH_REVENUE_ROLLUP_SQL = with_loaded_trips(
    """SELECT 'zone' AS level, z.Borough AS borough, z.Zone AS zone, count(*) AS n_trips,
         sum(total_amount) AS revenue
       FROM metered_trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID GROUP BY 2, 3
       UNION ALL
       SELECT 'borough', z.Borough, NULL, count(*), sum(total_amount)
       FROM metered_trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID GROUP BY 2
       UNION ALL
       SELECT 'total', NULL, NULL, count(*), sum(total_amount)
       FROM metered_trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID""")
REVENUE_BY_PAYMENT_TYPE_SQL = with_loaded_trips(
    "SELECT service, payment_type, count(*) AS n_trips, sum(total_amount) AS revenue, "
    "avg(tip) AS avg_tip FROM metered_trips GROUP BY 1, 2")
TIP_RATE_BY_PERIOD_AND_WEEKDAY_SQL = with_loaded_trips(
    """SELECT pickup_period, day_of_week, count(*) AS n_trips,
         CASE WHEN sum(CASE WHEN tip IS NOT NULL AND fare IS NOT NULL THEN fare END) <> 0
              THEN sum(CASE WHEN tip IS NOT NULL AND fare IS NOT NULL THEN tip END)
                 / sum(CASE WHEN tip IS NOT NULL AND fare IS NOT NULL THEN fare END) END AS tip_rate
       FROM metered_trips WHERE payment_type = 1 GROUP BY 1, 2""")
TRIP_DURATION_BY_PICKUP_ZONE_SQL = with_loaded_trips(
    f"""SELECT pickup_location_id, count(*) AS n_trips, avg(d) AS avg_duration_min,
          max(d) AS max_duration_min
        FROM (SELECT pickup_location_id, {_DUR} AS d FROM loaded_trips
              WHERE pickup_location_id IS NOT NULL) WHERE d > 0 AND d <= 1440 GROUP BY 1""")
AVERAGE_SPEED_BY_HOUR_SQL = with_loaded_trips(
    f"""SELECT CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS n_trips,
          sum(distance) / sum(d / 60.0) AS avg_mph
        FROM (SELECT pickup_time, distance, {_DUR} AS d FROM metered_trips)
        WHERE d > 0 AND d <= 1440 GROUP BY 1""")
FARE_PER_MILE_BY_RATE_CODE_SQL = with_loaded_trips(
    "SELECT service, rate_code_id, count(*) AS n_trips, "
    "CASE WHEN sum(distance) <> 0 THEN sum(fare) / sum(distance) END AS fare_per_mile "
    "FROM metered_trips GROUP BY 1, 2")
WEEKDAY_HOUR_PICKUP_MATRIX_SQL = with_loaded_trips(
    "SELECT CAST(d.day_number AS INTEGER) AS day_number, "
    + ", ".join(f"count(t.h) FILTER (WHERE t.h = {h}) AS h{h:02d}" for h in range(24))
    + """ FROM range(1, 8) d(day_number) LEFT JOIN (
          SELECT dayofweek(pickup_time) + 1 AS dn, hour(pickup_time) AS h FROM loaded_trips
          WHERE pickup_time IS NOT NULL) t ON t.dn = d.day_number GROUP BY d.day_number""")
SEASON_BY_SERVICE_PIVOT_SQL = with_loaded_trips(
    "SELECT season, count(*) FILTER (WHERE service = 'yellow') AS yellow, "
    "count(*) FILTER (WHERE service = 'green') AS green, "
    "count(*) FILTER (WHERE service = 'fhv') AS fhv FROM loaded_trips GROUP BY season")
CONGESTION_SURCHARGE_BY_MONTH_SQL = with_loaded_trips(
    f"""SELECT service, CAST(month(pickup_time) AS INTEGER) AS month, count(*) AS n_trips,
          count(*) FILTER (WHERE congestion_surcharge > 0) AS n_charged,
          count(*) FILTER (WHERE congestion_surcharge IS NULL) AS n_missing,
          coalesce(sum(congestion_surcharge), 0.0) AS surcharge_total
        FROM metered_trips WHERE {_IN_2019} GROUP BY 1, 2""")
TOP_ZONES_PER_BOROUGH_SQL = with_loaded_trips(
    """SELECT borough, zone, n_pickups, CAST(rk AS INTEGER) AS rank FROM (
         SELECT borough, zone, n_pickups,
                rank() OVER (PARTITION BY borough ORDER BY n_pickups DESC) AS rk
         FROM (SELECT z.Borough AS borough, z.Zone AS zone, count(*) AS n_pickups
               FROM loaded_trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
               GROUP BY 1, 2)) WHERE rk <= 3""")
BUSIEST_HOUR_PER_ZONE_SQL = with_loaded_trips(
    """SELECT pickup_location_id, hour, n_trips FROM (
         SELECT pickup_location_id, hour, n_trips,
                max(n_trips) OVER (PARTITION BY pickup_location_id) AS best
         FROM (SELECT pickup_location_id, CAST(hour(pickup_time) AS INTEGER) AS hour,
                      count(*) AS n_trips FROM loaded_trips
               WHERE pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL GROUP BY 1, 2))
       WHERE n_trips = best""")
_DAILY_2019 = f"""daily AS (
  SELECT s.service, CAST(d.pickup_date AS DATE) AS pickup_date, coalesce(c.n, 0) AS n_day
  FROM (VALUES ('yellow'), ('green'), ('fhv')) s(service)
  CROSS JOIN range(DATE '2019-01-01', DATE '2020-01-01', INTERVAL 1 DAY) d(pickup_date)
  LEFT JOIN (SELECT service, CAST(pickup_time AS DATE) AS dte, count(*) AS n FROM loaded_trips
             WHERE {_IN_2019} GROUP BY 1, 2) c
    ON c.service = s.service AND c.dte = CAST(d.pickup_date AS DATE))"""
ROLLING_7DAY_PICKUPS_SQL = with_loaded_trips(
    f""", {_DAILY_2019}
    SELECT service, pickup_date, n_day,
      sum(n_day) OVER (PARTITION BY service ORDER BY pickup_date
                       ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n_7day
    FROM daily""")
DAILY_VOLUME_ANOMALIES_SQL = with_loaded_trips(
    f""", {_DAILY_2019}
    SELECT service, pickup_date, n_trips, z_score, coalesce(abs(z_score) > 3, false) AS is_anomaly
    FROM (SELECT service, pickup_date, n_day AS n_trips,
            CASE WHEN stddev_pop(n_day) OVER w <> 0
                 THEN (n_day - avg(n_day) OVER w) / stddev_pop(n_day) OVER w END AS z_score
          FROM daily WINDOW w AS (PARTITION BY service))""")
MONTH_OVER_MONTH_REVENUE_CHANGE_SQL = with_loaded_trips(
    f"""SELECT service, month, revenue, prev_revenue,
          CASE WHEN prev_revenue <> 0 THEN (revenue - prev_revenue) / prev_revenue END AS change_ratio
        FROM (SELECT s.service, CAST(m.month AS INTEGER) AS month, coalesce(r.rev, 0.0) AS revenue,
                lag(coalesce(r.rev, 0.0)) OVER (PARTITION BY s.service ORDER BY m.month) AS prev_revenue
              FROM (VALUES ('yellow'), ('green')) s(service) CROSS JOIN range(1, 13) m(month)
              LEFT JOIN (SELECT service, month(pickup_time) AS mo, sum(total_amount) AS rev
                         FROM metered_trips WHERE {_IN_2019} GROUP BY 1, 2) r
                ON r.service = s.service AND r.mo = m.month)""")
DISTINCT_PICKUP_ZONES_PER_DAY_SQL = with_loaded_trips(
    "SELECT service, CAST(pickup_time AS DATE) AS pickup_date, "
    "count(DISTINCT pickup_location_id) AS n_zones, count(*) AS n_trips FROM loaded_trips "
    "WHERE pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL GROUP BY 1, 2")
SERVICE_ZONE_PICKUP_SHARE_SQL = with_loaded_trips(
    """SELECT service, service_zone, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY service) AS share
       FROM (SELECT t.service, z.service_zone, count(*) AS n_trips FROM loaded_trips t
             JOIN zone_lookup z ON t.pickup_location_id = z.LocationID GROUP BY 1, 2)""")


# Per-service views -----------------------------------------------------------------


def top_pickup_zone_per_service(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The busiest pickup zone name(s) of each service, ties included."""
    joined = join_zones(trips.select("service", "pickup_location_id"), zones)
    counts = joined.groupBy("service", F.col("Zone").alias("zone")).agg(
        _count().alias("pickup_count"))
    ranked = rank_within(counts, "service", [F.col("pickup_count").desc()], 1)
    return ranked.select("service", "zone", "pickup_count")


def fhv_base_monthly_activity(fhv_dedup: DataFrame, year: int = 2019) -> DataFrame:
    """For-hire trips per normalised dispatching base and pickup month of ``year``."""
    rows = fhv_dedup.where(in_year("pickup_datetime", year))
    base = F.upper(L.stripped("dispatching_base_num")).alias("base")
    return rows.groupBy(base, F.month("pickup_datetime").alias("month")).agg(
        _count().alias("n_trips"))


def run_top_pickup_zone_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest pickup zone name of each service."""
    return top_pickup_zone_per_service(_all(spark, data_dir), read_zone_lookup(spark, data_dir))


def run_fhv_base_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per for-hire base and 2019 month, after per-file deduplication."""
    from tripstats.operators.cleaning import dedup_rows
    from tripstats.sources.raw import read_raw_trips, select_prefix

    raw = read_raw_trips(spark, data_dir, FHV)
    return fhv_base_monthly_activity(dedup_rows(select_prefix(raw, FHV.prefix(2019))))


TOP_PICKUP_ZONE_PER_SERVICE_SQL = with_loaded_trips(
    """SELECT service, zone, pickup_count FROM (
         SELECT service, zone, pickup_count,
                max(pickup_count) OVER (PARTITION BY service) AS best
         FROM (SELECT t.service, z.Zone AS zone, count(*) AS pickup_count
               FROM loaded_trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
               GROUP BY 1, 2)) WHERE pickup_count = best""")
FHV_BASE_MONTHLY_ACTIVITY_SQL = with_loaded_trips(
    f"""SELECT upper(regexp_replace(dispatching_base_num, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS base,
          CAST(month(pickup_time) AS INTEGER) AS month, count(*) AS n_trips
        FROM fhv_tripdata WHERE {_IN_2019} GROUP BY 1, 2""")
