"""Structured Streaming jobs over the raw trip feeds.

Raw trip files land in a folder; each job reads them with the file stream source,
keeps its aggregation state in a checkpoint folder and writes results with
``foreachBatch`` so that a restarted query neither loses nor double counts rows:

* complete-mode aggregates write each micro-batch's full result as a snapshot in
  its own batch folder (the state in the checkpoint holds the totals); the
  latest snapshot is the current result;
* append-mode results and ingested rows are written to one folder per batch id.

Only a batch replayed after a failure rewrites a folder, and only its own.

The ``run_*`` helpers use the ``availableNow`` trigger: they process everything
that has arrived, in as many micro-batches as the source limits allow, then stop.
Started again with the same checkpoint, they pick up only newly arrived files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstats.functions.labels import in_year
from tripstats.operators.cleaning import is_positive_sql
from tripstats.plans.ingest import ingest_trips
from tripstats.schemas import FHV_TRIP_SCHEMA
from tripstats.services import FHV, YELLOW, ServiceSpec
from tripstats.session import fresh_folder, stored_once
from tripstats.sources.raw import SOURCE_FILE, read_bucket_objects, read_raw_trips, read_table, select_prefix

BATCH_COL = "batch_id"
_EPOCH = "1970-01-01 00:00:00"


# Sources ---------------------------------------------------------------------------


def single_table_glob(data_dir: str, table: str) -> str:
    """Glob matching exactly one Parquet table file, usable as a stream source path."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def trip_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw trip rows arriving as Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# Time helpers: watermarks need an instant, trip times are wall-clock values -------


def wall_clock_to_instant(ts: Column) -> Column:
    """The instant whose UTC reading equals the wall-clock time (no zone rules apply)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)
    return F.timestamp_micros(micros)


def instant_to_wall_clock(ts: Column) -> Column:
    """Inverse of :func:`wall_clock_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(_EPOCH).cast("timestamp_ntz"))


# Streaming aggregations -------------------------------------------------------------


def pickups_per_window(stream: DataFrame, pickup_col: str, minutes: int = 15,
                       year: int = 2019) -> DataFrame:
    """Pickups per tumbling wall-clock window of ``minutes`` (pickups of ``year`` only)."""
    p = F.col(pickup_col)
    counted = stream.where(in_year(pickup_col, year)).groupBy(
        F.window(p, f"{minutes} minutes").alias("w")).agg(F.count(F.lit(1)).alias("n_trips"))
    return counted.select(F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "n_trips")


def zone_revenue_running(stream: DataFrame) -> DataFrame:
    """Running trips and revenue per pickup location over rows with positive
    distance and fare."""
    valid = stream.where(f"{is_positive_sql('trip_distance')} AND {is_positive_sql('fare_amount')}")
    return valid.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"))


def watermarked_hourly_counts(stream: DataFrame, pickup_col: str, delay: str = "2 hours",
                              year: int = 2019) -> DataFrame:
    """Hourly pickup counts, finalised once the watermark passes the hour.

    Rows whose pickup is older than the watermark (the latest pickup seen minus
    ``delay``) when they arrive are dropped, and each hour is emitted once. Only
    pickups of ``year`` take part, so a stray far-future time cannot push the
    watermark past all real data.
    """
    p = F.col(pickup_col)
    event = wall_clock_to_instant(p).alias("_event")
    timed = stream.where(in_year(pickup_col, year)).select(event)
    counted = timed.withWatermark("_event", delay).groupBy(
        F.window("_event", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n_trips"))
    return counted.select(instant_to_wall_clock(F.col("w.start")).alias("window_start"),
                          instant_to_wall_clock(F.col("w.end")).alias("window_end"), "n_trips")


# Sinks ---------------------------------------------------------------------------------


def _batch_folder(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")
    return write


def run_complete(agg: DataFrame, result_path: str, checkpoint: str) -> None:
    """Run a streaming aggregate over all arrived files; each batch writes a snapshot
    of the totals (read the current one with :func:`read_latest`)."""
    query = (agg.writeStream.outputMode("complete")
             .foreachBatch(_batch_folder(result_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_append(rows: DataFrame, result_path: str, checkpoint: str, transform=None) -> None:
    """Run an append-mode stream over all arrived files, one result folder per batch."""
    query = (rows.writeStream.outputMode("append")
             .foreachBatch(_batch_folder(result_path, transform))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_latest(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest snapshot written by :func:`run_complete`."""
    snapshots = spark.read.parquet(result_path)
    latest = snapshots.agg(F.max(BATCH_COL)).first()[0]
    return snapshots.where(F.col(BATCH_COL) == latest).drop(BATCH_COL)


def read_batches(spark: SparkSession, result_path: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`run_append`, in ``schema`` (no batch column)."""
    return spark.read.schema(schema).parquet(f"{result_path}/{BATCH_COL}=*")


def ingest_stream(stream: DataFrame, spec: ServiceSpec, table_path: str, checkpoint: str,
                  year: int = 2019) -> None:
    """Ingest arriving raw files by the service's rules into ``table_path``.

    The file source never splits a file across micro-batches, so per-file
    deduplication inside a batch equals the batch job's.
    """
    run_append(stream, table_path, checkpoint,
               transform=lambda batch: ingest_trips(batch, spec, year))


# Jobs over a data folder: the raw table file is the stream source -----------------


def _raw_yellow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = read_table(spark, data_dir, YELLOW.raw_table).schema
    return trip_stream(spark, single_table_glob(data_dir, YELLOW.raw_table), schema)


def run_streaming_pickups_per_15min_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw yellow rows and count 2019 pickups per 15-minute window."""
    root = fresh_folder(spark, "stream_windows")
    agg = pickups_per_window(_raw_yellow_stream(spark, data_dir), YELLOW.pickup_col)
    run_complete(agg, f"{root}/result", f"{root}/checkpoint")
    return read_latest(spark, f"{root}/result")


def run_streaming_zone_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw yellow rows and keep trips and revenue per pickup location."""
    root = fresh_folder(spark, "stream_zone_revenue")
    run_complete(zone_revenue_running(_raw_yellow_stream(spark, data_dir)),
                 f"{root}/result", f"{root}/checkpoint")
    return read_latest(spark, f"{root}/result")


def run_streaming_watermarked_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw yellow rows into watermarked hourly pickup counts."""
    root = fresh_folder(spark, "stream_watermark")
    counts = watermarked_hourly_counts(_raw_yellow_stream(spark, data_dir), YELLOW.pickup_col)
    run_append(counts, f"{root}/result", f"{root}/checkpoint")
    schema = StructType([f for f in counts.schema.fields])
    return read_batches(spark, f"{root}/result", schema)


def ingest_announced(spark: SparkSession, names: str, raw: DataFrame, spec: ServiceSpec,
                     table_path: str, checkpoint: str, objects_per_batch: int = 1) -> None:
    """Ingest the objects whose names arrive as text files under ``names``.

    Each micro-batch selects the raw rows of its objects, ingests and appends them. The
    checkpoint remembers which names are done, so a stopped run resumes behind them.
    """
    arriving = (spark.readStream.schema(f"{SOURCE_FILE} string")
                .option("maxFilesPerTrigger", objects_per_batch).text(names))
    run_append(arriving, table_path, checkpoint, transform=lambda batch: ingest_trips(
        raw.join(batch.distinct(), SOURCE_FILE, "left_semi"), spec))


def run_streaming_ingest_fhv(spark: SparkSession, data_dir: str, waves: int = 2) -> DataFrame:
    """Ingest the for-hire trip files as they arrive, in ``waves`` runs of one stream.

    Objects are announced in the order of their last update, unlisted ones last; every run
    resumes from the checkpoint of the one before.
    """
    root = fresh_folder(spark, "fhv_stream")
    raw = read_raw_trips(spark, data_dir, FHV)
    listed = read_bucket_objects(spark, data_dir).select(F.col("object_name").alias(SOURCE_FILE), "updated_at")
    arrivals = (select_prefix(raw, FHV.prefix(2019)).select(SOURCE_FILE).distinct()
                .join(listed, SOURCE_FILE, "left")
                .withColumn("wave", F.ntile(waves).over(Window.orderBy(F.col("updated_at").asc_nulls_last(), SOURCE_FILE))))
    arrivals = stored_once(arrivals, "fhv_arrivals")  # one short row for each file
    for wave in range(1, waves + 1):
        (arrivals.where(F.col("wave") == wave).repartitionByRange(4, "updated_at", SOURCE_FILE)
         .select(SOURCE_FILE).write.mode("append").text(f"{root}/names"))
        ingest_announced(spark, f"{root}/names", raw, FHV, f"{root}/fhv_tripdata", f"{root}/checkpoint")
    return read_batches(spark, f"{root}/fhv_tripdata", FHV_TRIP_SCHEMA)


# The same results in plain SQL over the raw tables (DuckDB test oracles) ---------

STREAMING_PICKUPS_PER_15MIN_WINDOW_SQL = """SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime)
    AS window_start,
  time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) + INTERVAL 15 MINUTE AS window_end,
  count(*) AS n_trips
FROM yellow_trips_raw
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-01-01' AND tpep_pickup_datetime < TIMESTAMP '2020-01-01'
GROUP BY 1, 2"""
STREAMING_ZONE_REVENUE_TOTALS_SQL = """SELECT PULocationID, count(*) AS n_trips, sum(total_amount) AS revenue
FROM yellow_trips_raw
WHERE trip_distance > 0 AND NOT isnan(trip_distance) AND fare_amount > 0 AND NOT isnan(fare_amount)
GROUP BY PULocationID"""
