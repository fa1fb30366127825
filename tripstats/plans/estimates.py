"""Usual fares and numbers of routes of any span of months, from small stored summaries.

Each source file leaves one summary for each pickup date: the number of trips, a theta sketch
of its routes and a KLL sketch of its fares. Sketches merge without growing in error, so any
span is answered from the summaries alone, and a new file only adds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.functions.labels import in_year
from tripstats.plans.ingest import ingest_trips
from tripstats.services import METERED_SERVICES
from tripstats.session import fresh_folder
from tripstats.sources.raw import SOURCE_FILE, read_raw_trips

ROUTE_BITS = 15     # 2**15 entries: about 0.6 % standard error
FARE_K = 1000       # ranks within about 0.3 % of the trips


def summarize_trips(trips: DataFrame) -> DataFrame:
    """One summary for each ``service``, ``source_file`` and pickup date."""
    route = F.concat_ws(">", F.coalesce(F.col("pickup_location_id").cast("string"), F.lit("-")),
                        F.coalesce(F.col("dropoff_location_id").cast("string"), F.lit("-")))
    return (trips.withColumn("route", route).groupBy("service", SOURCE_FILE, F.to_date("pickup_time").alias("pickup_date"))
            .agg(F.count("*").alias("n_trips"), F.expr(f"theta_sketch_agg(route, {ROUTE_BITS})").alias("routes"),
                 F.expr(f"kll_sketch_agg_double(fare, {FARE_K})").alias("fares")))


def add_summaries(trips: DataFrame, folder: str) -> None:
    """Store the summaries of newly loaded files beside those of earlier ones."""
    summarize_trips(trips).write.mode("append").parquet(folder)


def merged(summaries: DataFrame, *keys) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("n_trips").alias("n_trips"), F.expr(f"theta_union_agg(routes, {ROUTE_BITS})").alias("routes"),
        F.expr(f"kll_merge_agg_double(fares, {FARE_K})").alias("fares"))


def estimate_periods(summaries: DataFrame, year: int = 2019) -> DataFrame:
    """Trips, estimated routes and usual fares of every span of whole months of the year.

    ``n_trips`` is exact. Summaries are merged to months first, so a span merges at most 12.
    """
    monthly = merged(summaries.where(F.year("pickup_date") == year), "service", F.month("pickup_date").alias("month"))
    spans = monthly.withColumn("first_month", F.explode(F.sequence(F.lit(1), "month"))).withColumn(
        "last_month", F.explode(F.sequence("month", F.lit(12))))
    return merged(spans, "service", "first_month", "last_month").select(
        "service", "first_month", "last_month", "n_trips", F.expr("double(theta_sketch_estimate(routes))").alias("est_routes"),
        *[F.expr(f"kll_sketch_get_quantile_double(fares, {q})").alias(name) for name, q in (("fare_p50", 0.5), ("fare_p90", 0.9))])


def run_period_estimates_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summaries of the metered services' files, one service after the other, and
    answer every span from them."""
    folder = fresh_folder(spark, "summaries")
    for spec in METERED_SERVICES:
        trips = ingest_trips(read_raw_trips(spark, data_dir, spec), spec, keep_source_file=True, fill_codes=False)
        add_summaries(trips.where(in_year("pickup_time", 2019)).withColumn("service", F.lit(spec.name)), folder)
    return estimate_periods(spark.read.parquet(folder))
