"""A daily summary per pickup location, kept current while trip files arrive.

Every file's own daily totals, its share, are stored beside the summary. A delivery
replaces the shares of its files, and only the days that these touched before or touch
now are summed anew. The summary is written before the shares: if a run stops in
between, the same delivery run again finds the old shares and repairs both.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.operators.cleaning import SOURCE_FILE
from tripstats.plans.duckdb_sql import with_loaded_trips
from tripstats.plans.ingest import ingest_trips
from tripstats.plans.loads import MARKER, ObjectTripTables
from tripstats.services import ALL_SERVICES, ServiceSpec
from tripstats.session import fresh_folder, stored_once
from tripstats.sources.raw import read_raw_trips, read_zone_lookup, select_prefix

DAY_KEY = ["pickup_date", "pickup_location_id"]
TOTALS = {"n_trips": "bigint", "revenue": "double", "distance": "double"}


def file_shares(raw: DataFrame, spec: ServiceSpec, year: int = 2019) -> DataFrame:
    """Daily totals of every file; trips without pickup time or location don't count."""
    trips = ingest_trips(raw, spec, year, keep_source_file=True, fill_codes=False)
    revenue, distance = ("total_amount", "distance") if spec.metered else (F.lit(None), F.lit(None))
    return (trips.where("pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL")
            .groupBy(SOURCE_FILE, F.to_date("pickup_time").alias("pickup_date"), "pickup_location_id")
            .agg(F.count(F.lit(1)).alias("n_trips"), F.sum(revenue).cast("double").alias("revenue"),
                 F.sum(distance).cast("double").alias("distance")))


class ZoneDaySummary:
    """The summary table and the shares behind it, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.shares = ObjectTripTables(spark, f"{root}/shares")
        self.path = f"{root}/zone_days"

    def deliver(self, raw: DataFrame, spec: ServiceSpec, zones: DataFrame, year: int = 2019) -> None:
        """Take in a service's new or repeated files, given as their raw rows."""
        files = select_prefix(raw, spec.prefix(year)).select(SOURCE_FILE).distinct()
        new = stored_once(file_shares(raw, spec, year), "shares")
        old = self.shares.read(spec.name)
        days, all_shares = new.select("pickup_date"), new
        if old is not None:
            days = days.union(old.join(files, SOURCE_FILE, "left_semi").select("pickup_date"))
            all_shares = new.unionByName(old.join(files, SOURCE_FILE, "left_anti"))
        days = days.distinct()
        totals = (all_shares.join(days, "pickup_date", "left_semi").groupBy(*DAY_KEY)
                  .agg(*[F.sum(c).alias(c) for c in TOTALS]))
        names = zones.groupBy(F.col("LocationID").alias("pickup_location_id")).agg(F.min("Zone").alias("zone"))
        # a day is only replaced if something is written to it, so each gets a marker row
        rows = totals.join(names, "pickup_location_id", "left").withColumn(MARKER, F.lit(False)).unionByName(
            days.withColumn(MARKER, F.lit(True)), allowMissingColumns=True)
        (rows.withColumn("service", F.lit(spec.name)).hint("rebalance", "pickup_date")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("service", "pickup_date").parquet(self.path))
        self.shares.write_objects(new, files, spec.name)

    def read(self) -> DataFrame:
        """One row per service, date and pickup location; empty before the first delivery."""
        columns = f"pickup_location_id bigint, zone string, {', '.join(f'{c} {t}' for c, t in TOTALS.items())}"
        schema = f"service string, pickup_date date, {columns}"
        try:
            stored = self.spark.read.schema(f"{schema}, {MARKER} boolean").parquet(self.path)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], schema)
            raise
        return stored.where(f"NOT {MARKER}").select(
            "service", "pickup_date", "pickup_location_id", "zone", *TOTALS)


def run_refresh_zone_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in each service's files in two deliveries, the second of which repeats some
    files of the first, and return the summary."""
    summary = ZoneDaySummary(spark, fresh_folder(spark, "zone-days"))
    zones = read_zone_lookup(spark, data_dir)
    third = F.pmod(F.xxhash64(SOURCE_FILE), F.lit(3))
    for spec in ALL_SERVICES:
        raw = read_raw_trips(spark, data_dir, spec)
        summary.deliver(raw.where(third <= 1), spec, zones)
        summary.deliver(raw.where(third >= 1), spec, zones)
    return summary.read()


# The same summary in plain SQL over the raw tables (DuckDB) -----------------------

ZONE_DAY_SUMMARY_SQL = with_loaded_trips("""
  , located AS (
    SELECT 'yellow' AS service, pickup_time, pickup_location_id, total_amount, distance FROM yellow_tripdata
    UNION ALL SELECT 'green', pickup_time, pickup_location_id, total_amount, distance FROM green_tripdata
    UNION ALL SELECT 'fhv', pickup_time, pickup_location_id, NULL, NULL FROM fhv_tripdata)
  SELECT service, CAST(pickup_time AS DATE) AS pickup_date, pickup_location_id,
    (SELECT min(z.Zone) FROM zone_lookup z WHERE z.LocationID = pickup_location_id) AS zone,
    count(*) AS n_trips, sum(total_amount) AS revenue, sum(distance) AS distance
  FROM located WHERE pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL
  GROUP BY service, CAST(pickup_time AS DATE), pickup_location_id""")
