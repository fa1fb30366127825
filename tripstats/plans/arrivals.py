"""Service tables that grow as trip files arrive, and the reports that follow them.

A load takes a set of objects (trip files) that no earlier load recorded. It first stages
their cleaned trips under an id of its own and then records the objects with that id, in one
small file. The service tables are views that show the trips of recorded loads alone. So a
load that stops before its record leaves nothing to see and its objects are taken again, and
one that stops after it is complete: no trip is lost or doubled, and reports may read the
tables at any time.

The five questions (busiest season, period of the day, weekday and zone, and the zone that
earns the most) are counted once for each load, over its own trips. Later months add up
these counts and read no trips of earlier loads.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstats.functions import labels as L
from tripstats.operators.zones import join_zones
from tripstats.plans.duckdb_sql import with_loaded_trips
from tripstats.plans.ingest import ingest_trips
from tripstats.plans.quality import source_objects
from tripstats.plans.reports import MONTH_SEASON, NORMALIZED_PERIOD
from tripstats.services import ALL_SERVICES, METERED_SERVICES, SERVICES
from tripstats.session import stored_once
from tripstats.sources.raw import SOURCE_FILE, read_bucket_objects, read_raw_trips, read_zone_lookup, select_prefix
from tripstats.sources.tables import TripWarehouse

RECORD = "trip_loads"
COUNTS = "question_counts"


class GrowingTables:
    """The service tables of a warehouse, fed load by load.

    ``warehouse.read("yellow_tripdata")`` and the like, and so every report over stored
    trips, see the recorded loads.
    """

    def __init__(self, warehouse: TripWarehouse):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {warehouse.qualified(RECORD)} "
                       "(service STRING, object_name STRING, rows_loaded BIGINT, load_id STRING) USING parquet")
        for spec in ALL_SERVICES:
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.target_schema)
            shown = ", ".join(f.name for f in spec.target_schema)
            staged = warehouse.qualified(self.staged(spec.name))
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {staged} ({columns}, {SOURCE_FILE} STRING, load_id STRING) "
                           "USING parquet PARTITIONED BY (load_id)")
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {warehouse.qualified(spec.table_name)} AS SELECT {shown} FROM {staged} "
                           f"WHERE load_id IN (SELECT load_id FROM {warehouse.qualified(RECORD)})")

    @staticmethod
    def staged(service: str) -> str:
        return f"{service}_staged"

    def recorded(self) -> DataFrame:
        """One row for each object loaded: ``service``, ``object_name``, ``rows_loaded``, ``load_id``."""
        return self.warehouse.read(RECORD)

    def load(self, feeds: Mapping[str, DataFrame], objects: DataFrame,
             summarize: Callable[[str], None] | None = None) -> None:
        """Load the ``objects`` (``service``, ``object_name``) that are not recorded yet.

        ``feeds`` has each service's raw rows. ``summarize`` is called with the load's id
        before the load is recorded; what it stores under that id counts from then on too.
        """
        taken = stored_once(objects.select("service", "object_name").distinct()
                            .join(self.recorded(), "object_name", "left_anti"), "load")
        # the range of names lets the scan skip row groups of other files
        spans = taken.groupBy("service").agg(F.min("object_name").alias("low"), F.max("object_name").alias("high")).collect()
        if not spans:
            return
        load_id = uuid.uuid4().hex
        for service, low, high in spans:
            names = taken.where(F.col("service") == service).select(F.col("object_name").alias(SOURCE_FILE))
            raw = feeds[service].where(F.col(SOURCE_FILE).between(low, high)).join(names, SOURCE_FILE, "left_semi")
            self.stage(service, raw, load_id)
        if summarize:
            summarize(load_id)
        self.record(taken, load_id)

    def stage(self, service: str, raw: DataFrame, load_id: str) -> None:
        trips = ingest_trips(raw, SERVICES[service], keep_source_file=True)
        self.warehouse.append(trips.withColumn("load_id", F.lit(load_id)), self.staged(service))

    def record(self, taken: DataFrame, load_id: str) -> None:
        """Make the staged trips count. One task writes one file, which appears whole or not at all."""
        rows = self.staged_trips(load_id).groupBy(F.col(SOURCE_FILE).alias("object_name")).agg(F.count("*").alias("n"))
        done = taken.join(rows, "object_name", "left").select(
            "service", "object_name", F.coalesce("n", F.lit(0)).alias("rows_loaded"), F.lit(load_id).alias("load_id"))
        self.warehouse.append(done.coalesce(1), RECORD)

    def staged_trips(self, load_id: str) -> DataFrame:
        """The trips of one load with their service; a for-hire trip has no amount."""
        parts = [self.warehouse.read(self.staged(s.name)).where(F.col("load_id") == load_id).select(
            F.lit(s.name).alias("service"), SOURCE_FILE, "pickup_time", "pickup_period", "pickup_location_id",
            (F.col("total_amount") if s.metered else F.lit(None).cast("double")).alias("total_amount")) for s in ALL_SERVICES]
        return parts[0].union(parts[1]).union(parts[2])


def incremental_ingest(spark: SparkSession, data_dir: str, tables: GrowingTables, max_objects: int | None = None) -> DataFrame:
    """One run: load the trip objects of the listing that are not recorded yet.

    ``max_objects`` bounds how many a run takes (oldest first by update time), so that a large
    backlog can be worked off over several runs. Returns the record after the run.
    """
    pending = trip_objects(read_bucket_objects(spark, data_dir)).join(tables.recorded(), "object_name", "left_anti")
    if max_objects is not None:
        pending = pending.orderBy("updated_at", "object_name").limit(max_objects)
    tables.load(raw_feeds(spark, data_dir), pending)
    return tables.recorded().drop("load_id")


def trip_objects(objects: DataFrame, year: int = 2019) -> DataFrame:
    """Listed objects that an ingest reads and that are trip files ('.parquet' names)."""
    return source_objects(objects, year).where(F.col("object_name").endswith(".parquet"))


def raw_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {spec.name: read_raw_trips(spark, data_dir, spec) for spec in ALL_SERVICES}


# The five questions --------------------------------------------------------------


def count_answers(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``question``, ``answer`` and ``value``: trips, or for 'revenue' the sum paid, of each answer.

    ``trips`` is aggregated once to days, periods and locations; the questions read that.
    """
    daily = (trips.groupBy(F.to_date("pickup_time").alias("day"), "pickup_period", "pickup_location_id",
                           F.col("service").isin([s.name for s in METERED_SERVICES]).alias("metered"))
             .agg(F.count("*").alias("n"), F.sum("total_amount").alias("paid")))
    located = join_zones(daily, zones)

    def counted(rows: DataFrame, question: str, answer, value: str = "n") -> DataFrame:
        return rows.groupBy(answer.alias("answer")).agg(F.sum(value).cast("double").alias("value")).select(
            F.lit(question).alias("question"), "answer", "value")

    return (counted(daily, "season", L.season_by_month("day"))
            .union(counted(daily.where("pickup_period IS NOT NULL"), "period", L.normalize_period("pickup_period")))
            .union(counted(daily, "weekday", L.weekday_name("day")))
            .union(counted(located, "zone", F.col("Zone")))
            .union(counted(located.where("metered"), "revenue", F.col("Zone"), "paid")))


def monthly_winners(counts: DataFrame) -> DataFrame:
    """The winners of every question after each month's loads, all ties included.

    ``counts`` has the answers' values by ``month`` of arrival: a few hundred short rows each.
    Sums of money tie when they are equal to the cent.
    """
    months = counts.select(F.col("month").alias("report_month")).distinct()
    so_far = (counts.join(F.broadcast(months), F.col("month") <= F.col("report_month"))
              .groupBy("report_month", "question", "answer").agg(F.sum("value").alias("value")))
    best = Window.partitionBy("report_month", "question").orderBy(F.round("value", 2).desc_nulls_last())
    return so_far.withColumn("place", F.rank().over(best)).where("place = 1").drop("place")


def load_month(tables: GrowingTables, feeds: Mapping[str, DataFrame], objects: DataFrame, zones: DataFrame, month) -> None:
    """Append one month's new files to the service tables and store the counts of their answers."""

    def store_counts(load_id: str) -> None:
        counts = count_answers(tables.staged_trips(load_id), zones).select(
            F.lit(month).cast("date").alias("month"), "question", "answer", "value", F.lit(load_id).alias("load_id"))
        counts.coalesce(1).write.mode("append").format("parquet").saveAsTable(tables.warehouse.qualified(COUNTS))

    tables.load(feeds, objects, store_counts)


def recorded_counts(tables: GrowingTables) -> DataFrame:
    """The counts of all loads that are complete."""
    return tables.warehouse.read(COUNTS).join(tables.recorded().select("load_id").distinct(), "load_id", "left_semi")


def arrivals_by_month(feeds: Mapping[str, DataFrame], listing: DataFrame, year: int = 2019) -> DataFrame:
    """``service``, ``object_name`` and ``month`` of each file with trips of the year's prefix.

    A file arrives in the month of its last update; unlisted ones arrive with the last month.
    """
    files = None
    for spec in ALL_SERVICES:
        own = select_prefix(feeds[spec.name], spec.prefix(year)).select(
            F.lit(spec.name).alias("service"), F.col(SOURCE_FILE).alias("object_name")).distinct()
        files = own if files is None else files.union(own)
    listed = listing.select("object_name", F.trunc("updated_at", "month").alias("month"))
    return files.join(listed, "object_name", "left").select(
        "service", "object_name", F.coalesce("month", F.max("month").over(Window.partitionBy())).alias("month"))


# Jobs over a data folder ---------------------------------------------------------


def run_incremental_ingest_new_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work off all trip objects in a few runs, then one run with nothing new; return the record."""
    tables = GrowingTables(TripWarehouse.fresh(spark, "incremental"))
    batch = trip_objects(read_bucket_objects(spark, data_dir)).count() // 3 + 1
    for _ in range(4):
        record = incremental_ingest(spark, data_dir, tables, max_objects=batch)
    return record


def run_monthly_questions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the deliveries month by month and answer the five questions after each."""
    tables = GrowingTables(TripWarehouse.fresh(spark, "monthly"))
    feeds, zones = raw_feeds(spark, data_dir), read_zone_lookup(spark, data_dir)
    arrivals = stored_once(arrivals_by_month(feeds, read_bucket_objects(spark, data_dir)), "arrivals")
    for (month,) in arrivals.select("month").distinct().orderBy("month").collect():
        load_month(tables, feeds, arrivals.where(F.col("month") == month), zones, month)
    return monthly_winners(recorded_counts(tables))


# The same results in plain SQL over the raw tables -------------------------------

INCREMENTAL_INGEST_NEW_OBJECTS_SQL = with_loaded_trips("""
  , loaded AS (
    SELECT source_file, count(*) AS n FROM yellow_tripdata GROUP BY 1
    UNION ALL SELECT source_file, count(*) FROM green_tripdata GROUP BY 1
    UNION ALL SELECT source_file, count(*) FROM fhv_tripdata GROUP BY 1),
  chosen AS (""" + " UNION ALL ".join(
    f"SELECT '{s}' AS service, object_name FROM bucket_objects "
    f"WHERE starts_with(object_name, '{s}/2019') AND ends_with(object_name, '.parquet')"
    for s in ("yellow", "green", "fhv")) + """)
  SELECT c.service, c.object_name, coalesce(l.n, 0) AS rows_loaded
  FROM chosen c LEFT JOIN loaded l ON l.source_file = c.object_name""")


# Trips of every file that had arrived by each month, then the five counts.
MONTHLY_QUESTIONS_REPORT_SQL = with_loaded_trips(f"""
  , files AS (
    SELECT DISTINCT source_file FROM yellow_trips_raw WHERE starts_with(source_file, 'yellow/2019')
    UNION SELECT DISTINCT source_file FROM green_trips_raw WHERE starts_with(source_file, 'green/2019')
    UNION SELECT DISTINCT source_file FROM fhv_trips_raw WHERE starts_with(source_file, 'fhv/2019')),
  listed AS (
    SELECT source_file, CAST(date_trunc('month', updated_at) AS DATE) AS month
    FROM files LEFT JOIN bucket_objects ON object_name = source_file),
  arrivals AS (SELECT source_file, coalesce(month, (SELECT max(month) FROM listed)) AS month FROM listed),
  moved AS (
    SELECT source_file, pickup_time, pickup_period, pickup_location_id, total_amount, true AS metered FROM yellow_tripdata
    UNION ALL SELECT source_file, pickup_time, pickup_period, pickup_location_id, total_amount, true FROM green_tripdata
    UNION ALL SELECT source_file, pickup_time, pickup_period, pickup_location_id, NULL, false FROM fhv_tripdata),
  so_far AS (
    SELECT m.month AS report_month, t.*, z.Zone, z.LocationID IS NOT NULL AS located
    FROM (SELECT DISTINCT month FROM arrivals) m JOIN arrivals a ON a.month <= m.month
    JOIN moved t ON t.source_file = a.source_file LEFT JOIN zone_lookup z ON z.LocationID = t.pickup_location_id),
  counted AS (
    SELECT report_month, 'season' AS question, {MONTH_SEASON} AS answer, count(*)::DOUBLE AS value FROM so_far GROUP BY 1, 3
    UNION ALL SELECT report_month, 'period', {NORMALIZED_PERIOD}, count(*) FROM so_far WHERE pickup_period IS NOT NULL GROUP BY 1, 3
    UNION ALL SELECT report_month, 'weekday', dayname(pickup_time), count(*) FROM so_far GROUP BY 1, 3
    UNION ALL SELECT report_month, 'zone', Zone, count(*) FROM so_far WHERE located GROUP BY 1, 3
    UNION ALL SELECT report_month, 'revenue', Zone, sum(total_amount) FROM so_far WHERE located AND metered GROUP BY 1, 3)
  SELECT report_month, question, answer, value FROM counted
  QUALIFY rank() OVER (PARTITION BY report_month, question ORDER BY round(value, 2) DESC NULLS LAST) = 1""")
