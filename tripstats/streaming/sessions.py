"""Working sessions of for-hire bases, kept current while trip files arrive in any order."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstats.functions.labels import stripped
from tripstats.operators.cleaning import dedup_rows
from tripstats.plans.quality import FHV_2019_DEDUP
from tripstats.services import FHV
from tripstats.session import fresh_folder
from tripstats.sources.raw import SOURCE_FILE, read_raw_trips, select_prefix
from tripstats.streaming.jobs import BATCH_COL, read_latest, trip_stream

SESSION = "base string, session_start timestamp_ntz, session_end timestamp_ntz, n_trips long"


def hourly_runs(raw: DataFrame) -> DataFrame:
    """Pickups of each base and clock hour as one short session.

    Pickups of one hour are less than 60 minutes apart, so they always belong together. A
    busy base thereby has at most one row for each hour, counted before the shuffle.
    """
    pickups = dedup_rows(raw).where("pickup_datetime IS NOT NULL").select(
        F.upper(stripped("dispatching_base_num")).alias("base"), F.col("pickup_datetime").alias("t"))
    return pickups.groupBy("base", F.to_date("t").alias("day"), F.hour("t").alias("hour")).agg(
        F.min("t").alias("session_start"), F.max("t").alias("session_end"), F.count("*").alias("n_trips")).drop("day", "hour")


def join_sessions(parts: DataFrame, minutes: int = 60) -> DataFrame:
    """Sessions of each base, joined where one starts less than ``minutes`` after another ends."""
    order = Window.partitionBy("base").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") >= F.timestamp_add("MINUTE", F.lit(minutes), before), F.lit(True))
    return (parts.withColumn("apart", apart).withColumn("number", F.count_if("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("base", "number").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                           F.sum("n_trips").alias("n_trips")).drop("number"))


def follow_sessions(arriving: DataFrame, raw: DataFrame | None, table: str, checkpoint: str) -> None:
    """Keep the sessions of the arriving files under ``table`` until nothing new is left.

    ``arriving`` is a stream of raw rows, whole files at a time. If ``raw`` has the rows, it is
    one of ``source_file`` names; every batch then looks through ``raw``. Each batch joins
    the sessions before it with the new pickups and writes them as the next version of the
    table. A batch that is run again after a stop starts from the same version as before, so
    nothing is lost or counted twice. Late files may lengthen sessions or join two into one.
    """

    def update(batch: DataFrame, number: int) -> None:
        new = hourly_runs(batch if raw is None else raw.join(batch.distinct(), SOURCE_FILE, "left_semi"))
        try:
            versions = batch.sparkSession.read.schema(f"{SESSION}, {BATCH_COL} long").parquet(table).where(F.col(BATCH_COL) < number)
            last = versions.agg(F.max(BATCH_COL)).first()[0]
            new = new.unionByName(versions.where(F.col(BATCH_COL) == last).drop(BATCH_COL))
        except AnalysisException as err:  # the first batch
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
        join_sessions(new).write.mode("overwrite").parquet(f"{table}/{BATCH_COL}={number}")

    (arriving.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def run_fhv_base_sessions(spark: SparkSession, data_dir: str, files_per_batch: int = 8, max_batches: int = 12) -> DataFrame:
    """Sessions of all bases after the 2019 for-hire files have arrived, some at a time.

    The feed is laid out once, ``files_per_batch`` files together, so that a batch reads its
    own rows only. Every batch writes all sessions anew: there are at most ``max_batches``, and
    more files make them larger.
    """
    root = fresh_folder(spark, "sessions")
    raw = select_prefix(read_raw_trips(spark, data_dir, FHV), FHV.prefix(2019))
    groups = max(1, raw.select(SOURCE_FILE).distinct().count() // files_per_batch)
    raw.repartition(groups, SOURCE_FILE).write.parquet(f"{root}/files")
    arriving = trip_stream(spark, f"{root}/files", raw.schema, max_files_per_trigger=-(-groups // max_batches))
    follow_sessions(arriving, None, f"{root}/table", f"{root}/checkpoint")
    return read_latest(spark, f"{root}/table").select("base", "session_start", "session_end", "n_trips")


FHV_BASE_SESSIONS_SQL = f"""WITH pickups AS (
    SELECT upper(regexp_replace(dispatching_base_num, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS base, pickup_datetime AS t
    FROM ({FHV_2019_DEDUP}) WHERE pickup_datetime IS NOT NULL),
  marked AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY base ORDER BY t) >= INTERVAL 60 MINUTE, true) AS first FROM pickups),
  numbered AS (SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY base ORDER BY t ROWS UNBOUNDED PRECEDING) AS number FROM marked)
  SELECT base, min(t) AS session_start, max(t) AS session_end, count(*) AS n_trips FROM numbered GROUP BY base, number"""
