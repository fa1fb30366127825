"""What a reprocessed delivery changes against the files that it is meant to replace."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.operators.cleaning import nan_to_null
from tripstats.services import ALL_SERVICES, ServiceSpec
from tripstats.sources.raw import SOURCE_FILE, read_raw_trips


def row_changes(rows: DataFrame, is_old: Column, is_new: Column) -> DataFrame:
    """Distinct rows with ``change`` and ``n_copies``; repeats count.

    Of a row that stands ``a`` times among the old and ``b`` times among the new rows, the
    smaller number is kept and the rest added or removed. ``source_file`` is not compared;
    null equals null and NaN counts as null. Copies are counted before the shuffle.
    """
    clean = nan_to_null(rows)
    content = [c for c in clean.columns if c != SOURCE_FILE]
    counts = clean.where(is_old | is_new).groupBy(*content).agg(F.count_if(is_old).alias("_old"), F.count_if(is_new).alias("_new"))
    changes = F.expr("""explode(filter(array(
        struct('kept' AS change, least(_old, _new) AS n_copies), struct('added' AS change, _new - _old AS n_copies),
        struct('removed' AS change, _old - _new AS n_copies)), c -> c.n_copies > 0))""")
    return counts.withColumn("_change", changes).select(*content, "_change.*")


def reprocessed_quarter_changes(raw: DataFrame, spec: ServiceSpec, year: int = 2019) -> DataFrame:
    """Changes that the reprocessed files make to those of January to March."""
    file = F.col(SOURCE_FILE)
    monthly = [file.startswith(f"{spec.name}/{year}/{spec.name}_tripdata_{year}-{month}-") for month in ("01", "02", "03")]
    changed = row_changes(raw, reduce(Column.__or__, monthly), file.startswith(f"{spec.name}/{year}_reprocessed/"))
    return changed.select(
        F.lit(spec.name).alias("service"), "change",
        F.col(spec.pickup_col).alias("pickup_time"), F.col(spec.dropoff_col).alias("dropoff_time"),
        F.col(spec.pickup_location_col).cast("bigint").alias("pickup_location_id"),
        F.col(spec.dropoff_location_col).cast("bigint").alias("dropoff_location_id"),
        (F.col("total_amount") if spec.metered else F.lit(None).cast("double")).alias("total_amount"), "n_copies")


def run_reprocessed_quarter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the reprocessed quarter adds, removes and keeps, per service."""
    return reduce(DataFrame.union, [reprocessed_quarter_changes(read_raw_trips(spark, data_dir, s), s) for s in ALL_SERVICES])


def _changes_sql(service: str, pickup: str, dropoff: str, places: tuple[str, str], numbers: list[str], total: str) -> str:
    clean = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in numbers)
    rows = f"SELECT * EXCLUDE (source_file) REPLACE ({clean}) FROM {service}_trips_raw WHERE"
    old = f"({rows} regexp_matches(source_file, '^{service}/2019/{service}_tripdata_2019-0[123]-'))"
    new = f"({rows} starts_with(source_file, '{service}/2019_reprocessed/'))"
    parts = (("kept", f"{old} INTERSECT ALL {new}"), ("removed", f"{old} EXCEPT ALL {new}"), ("added", f"{new} EXCEPT ALL {old}"))
    return " UNION ALL ".join(
        f"SELECT '{service}' AS service, '{change}' AS change, {pickup} AS pickup_time, {dropoff} AS dropoff_time, "
        f"{places[0]}::BIGINT AS pickup_location_id, {places[1]}::BIGINT AS dropoff_location_id, {total} AS total_amount, n_copies "
        f"FROM (SELECT *, count(*) AS n_copies FROM ({rows}) GROUP BY ALL)" for change, rows in parts)


_METERED = ["passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "total_amount", "congestion_surcharge"]
REPROCESSED_QUARTER_CHANGES_SQL = " UNION ALL ".join([
    _changes_sql("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", ("PULocationID", "DOLocationID"), _METERED, "total_amount"),
    _changes_sql("green", "lpep_pickup_datetime", "lpep_dropoff_datetime", ("PULocationID", "DOLocationID"),
                 [*_METERED, "ehail_fee", "trip_type"], "total_amount"),
    _changes_sql("fhv", "pickup_datetime", "dropOff_datetime", ("PUlocationID", "DOlocationID"),
                 ["PUlocationID", "DOlocationID", "SR_Flag"], "NULL")])
