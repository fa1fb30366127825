"""When a cab was last freed at the place of each pickup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstats.plans.analytics import duration_minutes
from tripstats.plans.duckdb_sql import with_loaded_trips
from tripstats.plans.ingest import tagged_trips
from tripstats.session import stored_once


def last_dropoff_before_pickup(trips: DataFrame) -> DataFrame:
    """For every pickup the latest dropoff of its service at the same location until then.

    ``trips`` has ``service``, both times and both location ids. A trip frees a cab if its
    dropoff lies after its pickup. ``last_dropoff_time`` and ``minutes_since`` are null where
    no cab was freed before; trips without pickup time or location are left out.

    Pickups and dropoffs of a location are merged in order of time, a day at a time, so a busy
    location is spread over as many tasks as there are days. What a day doesn't know is
    carried over from the days before, of which only the latest dropoff is needed.
    """
    pickups = trips.where("pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL").select(
        "service", "pickup_location_id", F.col("pickup_time").alias("time"), F.lit(None).cast("timestamp_ntz").alias("freed"))
    dropoffs = trips.where("dropoff_time > pickup_time AND dropoff_location_id IS NOT NULL").select(
        "service", F.col("dropoff_location_id").alias("pickup_location_id"),
        F.col("dropoff_time").alias("time"), F.col("dropoff_time").alias("freed")).distinct()
    events = pickups.union(dropoffs).withColumn("day", F.to_date("time"))
    place = ["service", "pickup_location_id"]
    until_now = Window.partitionBy(*place, "day").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = events.withColumn("same_day", F.max("freed").over(until_now)).where("freed IS NULL")
    days_before = Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*place, "day").agg(F.max("freed").alias("latest")).withColumn("earlier", F.max("latest").over(days_before))
    return (merged.join(carried, [*place, "day"])
            .select("service", F.col("time").alias("pickup_time"), "pickup_location_id",
                    F.coalesce("same_day", "earlier").alias("last_dropoff_time"))
            .withColumn("minutes_since", duration_minutes("last_dropoff_time", "pickup_time")))


def run_last_dropoff_before_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last freed cab before every loaded pickup, all services."""
    columns = ["pickup_time", "dropoff_time", "pickup_location_id", "dropoff_location_id"]
    return last_dropoff_before_pickup(stored_once(tagged_trips(spark, data_dir, columns=columns), "availability"))


LAST_DROPOFF_BEFORE_PICKUP_SQL = with_loaded_trips("""
  , freed AS (SELECT DISTINCT service, dropoff_location_id AS place, dropoff_time FROM loaded_trips WHERE dropoff_time > pickup_time)
  SELECT t.service, t.pickup_time, t.pickup_location_id, f.dropoff_time AS last_dropoff_time,
    (epoch_us(t.pickup_time) - epoch_us(f.dropoff_time)) / 60000000.0 AS minutes_since
  FROM (SELECT * FROM loaded_trips WHERE pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL) t
  ASOF LEFT JOIN freed f ON t.service = f.service AND t.pickup_location_id = f.place AND t.pickup_time >= f.dropoff_time""")
