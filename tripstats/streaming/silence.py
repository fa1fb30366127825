"""Alerts for pickup locations that fall silent, raised while the feed goes on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripstats.functions.labels import in_year
from tripstats.operators.cleaning import nan_to_null
from tripstats.services import FHV, GREEN, YELLOW
from tripstats.session import fresh_folder
from tripstats.sources.raw import read_raw_trips
from tripstats.streaming.jobs import run_append

HOUR = 3_600_000_000  # microseconds
PICKUP = "pickup_location_id long, pickup_time timestamp_ntz"
ALERT = "pickup_location_id long, last_pickup timestamp_ntz, alert_time timestamp_ntz"
# The feed's clock runs so far behind its latest row, so that rows of one instant may
# arrive in two batches.
DELAY_SECONDS = 1
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def hourly_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last pickup of each location and hour, so that a busy location has few rows to shuffle."""
    for batch in batches:
        spans = pa.Table.from_batches([batch]).group_by(["location", "hour"]).aggregate([("at", "min"), ("at", "max")])
        yield from spans.select(["location", "at_min", "at_max"]).to_batches()


def silence_alerts(pickups: DataFrame, hours: int = 24) -> DataFrame:
    """One row for each time that a location has no pickup for ``hours``.

    ``pickups`` is a stream with ``pickup_location_id`` and ``pickup_time``, in order of time
    from batch to batch; within a batch any order will do. The state of a location is its
    last pickup and a timer. If the feed's clock passes the timer, the alert is raised and the
    state forgotten, so a silence gives one alert however long it lasts. Rows without a
    location only move the clock; rows without a time are ignored.
    """
    most = hours * HOUR

    def follow(key: tuple, spans: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            silent = [state.get[0]]
            state.remove()
        elif key[0] is None or pd.isna(key[0]):
            return
        else:
            rows = pd.concat(spans).sort_values("at_min")
            first, last = rows["at_min"].to_numpy(), np.maximum.accumulate(rows["at_max"].to_numpy())
            before = np.append(state.get[0] if state.exists else first[0], last[:-1])
            silent = before[first - before >= most]
            latest = int(max(last[-1], before[0]))
            state.update((latest,))
            state.setTimeoutTimestamp(-(-(latest + most) // 1000))
        yield pd.DataFrame({"location": key[0], "at": silent}, dtype="int64")

    at = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, pickup_time)")
    spans = (pickups.where("pickup_time IS NOT NULL").select(F.col("pickup_location_id").alias("location"), at.alias("at"))
             .withColumn("hour", F.expr(f"at div {HOUR}"))
             .mapInArrow(hourly_spans, "location long, at_min long, at_max long")
             .withColumn("event", F.timestamp_micros("at_max")).withWatermark("event", f"{DELAY_SECONDS} seconds"))
    alerts = spans.groupBy("location").applyInPandasWithState(
        follow, "location long, at long", "last long", "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.selectExpr("location AS pickup_location_id", f"timestampadd(MICROSECOND, at, {_EPOCH}) AS last_pickup",
                             f"timestampadd(MICROSECOND, at + {most}, {_EPOCH}) AS alert_time")


def follow_silence(spark: SparkSession, feed: str, alerts: str, checkpoint: str) -> None:
    """Raise the alerts due by the latest row of the Parquet files under ``feed``.

    Called again with the same folders, it goes on with the files that have come since; a
    batch that was stopped half-way is written anew, never twice.
    """
    run_append(silence_alerts(spark.readStream.schema(PICKUP).parquet(feed)), alerts, checkpoint)


def clock_row(spark: SparkSession, until: str) -> DataFrame:
    """A row without a location that moves the feed's clock just past ``until``."""
    return spark.sql(f"SELECT cast(NULL AS long) AS pickup_location_id, "
                     f"timestampadd(MILLISECOND, {1000 * DELAY_SECONDS + 1}, TIMESTAMP_NTZ '{until}') AS pickup_time")


def run_silent_location_alerts(spark: SparkSession, data_dir: str, months_at_once: int = 2) -> DataFrame:
    """Alerts of 2019 over the pickups of all services, fed in order of time.

    The stream is stopped after every few months of the feed and started again from its checkpoint.
    """
    root = fresh_folder(spark, "silence")
    for spec in (YELLOW, GREEN, FHV):
        (nan_to_null(read_raw_trips(spark, data_dir, spec).where(in_year(spec.pickup_col, 2019))
                     .select(F.col(spec.pickup_location_col).alias("pickup_location_id"), F.col(spec.pickup_col).alias("pickup_time")))
         .where("pickup_location_id IS NOT NULL").withColumn("pickup_location_id", F.col("pickup_location_id").cast("long"))
         .withColumn("part", F.floor((F.month("pickup_time") - 1) / months_at_once).cast("int"))
         .write.mode("append").partitionBy("part").parquet(f"{root}/pickups"))
    pickups = spark.read.schema(f"{PICKUP}, part int").parquet(f"{root}/pickups")
    parts = -(-12 // months_at_once)
    for part in range(parts):
        arrived = pickups.where(F.col("part") == part).drop("part")
        if part == parts - 1:
            arrived = arrived.union(clock_row(spark, "2020-01-01 00:00:00"))
        arrived.write.mode("append").parquet(f"{root}/feed")
        follow_silence(spark, f"{root}/feed", f"{root}/alerts", f"{root}/checkpoint")
    return spark.read.schema(ALERT).parquet(f"{root}/alerts/batch_id=*")


SILENT_LOCATION_ALERTS_SQL = """WITH pickups AS (
    SELECT PULocationID AS location, tpep_pickup_datetime AS t FROM yellow_trips_raw
    UNION SELECT PULocationID, lpep_pickup_datetime FROM green_trips_raw
    UNION SELECT CASE WHEN NOT isnan(PUlocationID) THEN PUlocationID::BIGINT END, pickup_datetime FROM fhv_trips_raw),
  followed AS (SELECT *, lead(t) OVER (PARTITION BY location ORDER BY t) AS next FROM pickups
    WHERE location IS NOT NULL AND t >= TIMESTAMP '2019-01-01' AND t < TIMESTAMP '2020-01-01')
  SELECT location AS pickup_location_id, t AS last_pickup, t + INTERVAL 24 HOUR AS alert_time FROM followed
  WHERE coalesce(next >= t + INTERVAL 24 HOUR, true) AND t + INTERVAL 24 HOUR <= TIMESTAMP '2020-01-01'"""
