"""Reports for sizing the fleet and auditing what it charges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstats.plans.ingest import tagged_trips
from tripstats.services import ALL_SERVICES, METERED_SERVICES
from tripstats.sources.raw import read_zone_lookup

CHARGES = ("fare", "extra", "mta_tax", "tip", "tolls_amount", "improvement_surcharge", "congestion_surcharge")


def peak_trips_underway(trips: DataFrame, services: list[str], year: int = 2019) -> DataFrame:
    """Largest number of trips underway at once, per service and date, and when it began.

    Counts trips of up to 24 hours, from the pickup up to, but not at, the dropoff. Each is
    cut at midnight, so a date's starts and ends are summed by instant and added up within
    the date alone.
    """
    midnight = F.date_trunc("day", "pickup_time").cast("timestamp_ntz")
    day = F.expr("INTERVAL 1 DAY")
    lasting = trips.where("pickup_time < dropoff_time AND dropoff_time <= pickup_time + INTERVAL 24 HOURS")
    pieces = (lasting.select("service", "pickup_time", "dropoff_time", F.explode(F.array(midnight, midnight + day)).alias("day"))
              .select("service", "day", F.greatest("pickup_time", "day").alias("start"), F.least("dropoff_time", F.col("day") + day).alias("end"))
              .where("start < end"))
    changes = pieces.select("service", "day", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))).alias("c"))
    dates = trips.sparkSession.createDataFrame([(s,) for s in services], "service string").select(
        "service", F.explode(F.expr(
            f"transform(sequence(DATE'{year}-01-01', DATE'{year}-12-31'), d -> CAST(d AS TIMESTAMP_NTZ))")).alias("day"))
    every = (changes.select("service", "day", "c.at", "c.n").union(dates.select("service", "day", "day", F.lit(0)))
             .where(F.year("day") == year).groupBy("service", "day", "at").agg(F.sum("n").alias("n")))
    so_far = F.sum("n").over(Window.partitionBy("service", "day").orderBy("at"))
    return (every.withColumn("underway", so_far).groupBy("service", "day").agg(
        F.max("underway").alias("max_underway"), F.min_by("at", F.struct(-F.col("underway"), F.col("at"))).alias("first_reached"))
        .select("service", F.to_date("day").alias("trip_date"), "max_underway", "first_reached"))


def poolable_trips_by_location(trips: DataFrame, zones: DataFrame, minutes: int = 5) -> DataFrame:
    """Trips per pickup location, and those that another trip to the same borough starts
    within ``minutes`` of.

    Two trips in one slot of that many minutes always fit together, so only slots with a
    single trip look at the last trip of the slot before and the first of the one after.
    """
    span = minutes * 60_000_000
    known = trips.where("pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL")
    single = known.select("service", "pickup_time", "dropoff_time", "pickup_location_id", "dropoff_location_id").distinct()
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'2000-01-01 00:00:00'"), F.col("pickup_time"))
    slots = (single.join(zones.select(F.col("LocationID").alias("dropoff_location_id"), "Borough"), "dropoff_location_id")
             .withColumn("t", micros).withColumn("slot", F.floor(F.col("t") / span))
             .groupBy("pickup_location_id", "Borough", "slot")
             .agg(F.count("*").alias("n"), F.min("t").alias("first"), F.max("t").alias("last")))
    along = Window.partitionBy("pickup_location_id", "Borough").orderBy("slot")
    near = ((F.col("n") > 1) | (F.col("first") - F.lag("last").over(along) <= span)
            | (F.lead("first").over(along) - F.col("last") <= span))
    return (slots.withColumn("poolable", F.when(near, F.col("n")).otherwise(0)).groupBy("pickup_location_id")
            .agg(F.sum("n").alias("n_trips"), F.sum("poolable").alias("n_poolable")))


def audit_metered_charges(trips: DataFrame) -> DataFrame:
    """Trips whose total isn't the sum of their charges, or whose fare is over five times
    the lower median of their route; one row per trip and failed check."""
    shown = ["service", "pickup_time", "dropoff_time", "pickup_location_id", "dropoff_location_id", "fare", "total_amount"]
    charges = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in CHARGES])
    totals = trips.select(*shown, F.lit("total").alias("failed_check"), charges.alias("expected")).where(
        "total_amount IS NULL OR abs(total_amount - expected) > 0.005")
    route = ["service", "pickup_location_id", "dropoff_location_id"]
    fares = trips.where("fare IS NOT NULL").groupBy(*route, "fare").agg(F.count("*").alias("n"))
    below = Window.partitionBy(*route).orderBy("fare")
    usual = (fares.withColumn("up_to", F.sum("n").over(below)).withColumn("all", F.sum("n").over(Window.partitionBy(*route)))
             .where("2 * up_to >= all").groupBy(*[F.col(c).alias(f"_{c}") for c in route]).agg(F.min("fare").alias("expected")))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in route])
    routes = trips.join(usual, same).where("fare > 5 * expected + 0.005").select(
        *shown, F.lit("route").alias("failed_check"), "expected")
    return totals.unionByName(routes)


def run_peak_trips_underway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak of trips underway per service and date of 2019."""
    return peak_trips_underway(tagged_trips(spark, data_dir, ALL_SERVICES), [s.name for s in ALL_SERVICES])


def run_poolable_trips_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that could have shared a cab, per pickup location."""
    return poolable_trips_by_location(tagged_trips(spark, data_dir, ALL_SERVICES), read_zone_lookup(spark, data_dir))


def run_audit_metered_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered trips with a wrong total or an unusual fare."""
    columns = ["pickup_time", "dropoff_time", "pickup_location_id", "dropoff_location_id", "total_amount", *CHARGES]
    return audit_metered_charges(tagged_trips(spark, data_dir, METERED_SERVICES, columns))
