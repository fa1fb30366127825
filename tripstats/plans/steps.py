"""Single pipeline steps applied to a whole raw feed, for inspection and reuse.

Each function runs one cleaning or labelling step of the ingest on its own, over
every raw row (all files, uncleaned unless the step says otherwise), so the step
can be checked and its effect measured apart from the rest of the pipeline.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.functions import labels as L
from tripstats.operators.cleaning import (
    SOURCE_FILE,
    dedup_rows,
    drop_incomplete,
    fill_with_group_mode,
    filter_positive,
)
from tripstats.operators.topk import first_rows_per_group
from tripstats.plans.ingest import POSITIVE_COLUMNS, RATE_CODE
from tripstats.services import FHV, METERED_SERVICES, YELLOW
from tripstats.sources.raw import read_raw_trips


def rate_code_modes(dedup: DataFrame) -> DataFrame:
    """Per file: most common non-null rate code (lowest on a tie) and missing count."""
    return dedup.groupBy(SOURCE_FILE).agg(
        F.mode(F.col(RATE_CODE), deterministic=True).cast("bigint").alias("rate_code_mode"),
        F.count_if(F.col(RATE_CODE).isNull()).alias("n_missing"),
    )


def season_labels_metered(raw: DataFrame) -> DataFrame:
    p, d = YELLOW.pickup_col, YELLOW.dropoff_col
    return raw.select(F.col(p).alias("pickup_time"), F.col(d).alias("dropoff_time"),
                      L.season_metered(p, d).alias("season"))


def season_labels_fhv(raw: DataFrame) -> DataFrame:
    p, d = FHV.pickup_col, FHV.dropoff_col
    return raw.select(F.col(p).alias("pickup_time"), F.col(d).alias("dropoff_time"),
                      L.season_fhv(p, d).alias("season"))


def season_labels_by_month(raw: DataFrame, pickup_col: str) -> DataFrame:
    return raw.select(F.col(pickup_col).alias("pickup_time"),
                      L.season_by_month(pickup_col).alias("season"))


def period_labels(raw: DataFrame, pickup_col: str, dropoff_col: str, metered: bool) -> DataFrame:
    label = L.period_metered if metered else L.period_fhv
    return raw.select(F.col(pickup_col).alias("pickup_time"),
                      F.col(dropoff_col).alias("dropoff_time"),
                      label(pickup_col).alias("pickup_period"),
                      label(dropoff_col).alias("dropoff_period"))


def weekday_labels(raw: DataFrame, pickup_col: str) -> DataFrame:
    return raw.select(F.col(pickup_col).alias("pickup_time"),
                      L.weekday_number(pickup_col).alias("day_number"),
                      L.weekday_name(pickup_col).alias("day_name"))


def preview_first_rows(raw: DataFrame, pickup_col: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of every file by pickup time, null pickups last."""
    return first_rows_per_group(raw, SOURCE_FILE, [F.col(pickup_col).asc_nulls_last()], n)


# Jobs over a data folder ---------------------------------------------------------


def _yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_trips(spark, data_dir, YELLOW)


def run_dedup_trips_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows with repeats inside one file removed (copies across files stay)."""
    return dedup_rows(_yellow(spark, data_dir))


def run_dedup_trips_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows with repeats anywhere removed, ignoring the file."""
    return dedup_rows(_yellow(spark, data_dir), scope=None)


def run_rate_code_mode_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common rate code and missing-code count of every metered file."""
    parts = [
        rate_code_modes(dedup_rows(read_raw_trips(spark, data_dir, spec))).select(
            F.lit(spec.name).alias("service"), SOURCE_FILE, "rate_code_mode", "n_missing")
        for spec in METERED_SERVICES
    ]
    return reduce(DataFrame.unionByName, parts)


def run_impute_rate_code_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated yellow rows with missing rate codes filled from their file's mode."""
    return fill_with_group_mode(dedup_rows(_yellow(spark, data_dir)), RATE_CODE, SOURCE_FILE)


def run_filter_positive_distance_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows with positive distance and fare, repeats kept."""
    return filter_positive(_yellow(spark, data_dir), POSITIVE_COLUMNS)


def run_drop_incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows with a value in every column."""
    return drop_incomplete(_yellow(spark, data_dir))


def run_label_season_metered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered season label of every raw yellow row."""
    return season_labels_metered(_yellow(spark, data_dir))


def run_label_season_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire season label of every raw FHV row."""
    return season_labels_fhv(read_raw_trips(spark, data_dir, FHV))


def run_label_season_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar season of every raw FHV pickup."""
    return season_labels_by_month(read_raw_trips(spark, data_dir, FHV), FHV.pickup_col)


def run_label_period_metered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered time-of-day periods of every raw yellow row."""
    return period_labels(_yellow(spark, data_dir), YELLOW.pickup_col, YELLOW.dropoff_col, True)


def run_label_period_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire time-of-day periods of every raw FHV row."""
    return period_labels(read_raw_trips(spark, data_dir, FHV), FHV.pickup_col, FHV.dropoff_col,
                         False)


def run_label_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday number and name of every raw yellow pickup."""
    return weekday_labels(_yellow(spark, data_dir), YELLOW.pickup_col)


def run_preview_first_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five trips of every yellow file by pickup time."""
    return preview_first_rows(_yellow(spark, data_dir), YELLOW.pickup_col)


# The same steps in plain SQL over the raw tables (DuckDB test oracles) ---------

_YELLOW_COLS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, "
    "mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"
)
_YELLOW_NO_NAN = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    if c in ("passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax",
             "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
             "congestion_surcharge")
    else c
    for c in _YELLOW_COLS.split(", ")
)
DEDUP_TRIPS_PER_FILE_SQL = f"SELECT DISTINCT {_YELLOW_NO_NAN}, source_file FROM yellow_trips_raw"
DEDUP_TRIPS_GLOBAL_SQL = f"SELECT DISTINCT {_YELLOW_NO_NAN} FROM yellow_trips_raw"
_MODES = """SELECT source_file, RatecodeID AS mode_code FROM (
    SELECT source_file, RatecodeID,
      row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, RatecodeID) AS rn
    FROM d WHERE RatecodeID IS NOT NULL GROUP BY 1, 2) WHERE rn = 1"""
IMPUTE_RATE_CODE_PER_FILE_SQL = f"""WITH d AS ({DEDUP_TRIPS_PER_FILE_SQL}), m AS ({_MODES})
SELECT d.* REPLACE (coalesce(d.RatecodeID, m.mode_code) AS RatecodeID)
FROM d LEFT JOIN m ON d.source_file = m.source_file"""
_GREEN_DEDUP = """SELECT DISTINCT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
    store_and_fwd_flag, CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS RatecodeID,
    PULocationID, DOLocationID,
    CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS passenger_count,
    CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
    CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
    CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
    CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
    CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
    CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
    CASE WHEN isnan(ehail_fee) THEN NULL ELSE ehail_fee END AS ehail_fee,
    CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
    CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
    payment_type, CASE WHEN isnan(trip_type) THEN NULL ELSE trip_type END AS trip_type,
    CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
    source_file FROM green_trips_raw"""
_MODE_STATS = """SELECT '{svc}' AS service, source_file, CAST(m.mode_code AS BIGINT) AS rate_code_mode,
    count(*) FILTER (WHERE d.RatecodeID IS NULL) AS n_missing
  FROM ({dedup}) d LEFT JOIN (
    SELECT source_file AS f, RatecodeID AS mode_code FROM (
      SELECT source_file, RatecodeID,
        row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, RatecodeID) AS rn
      FROM ({dedup}) WHERE RatecodeID IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
  ) m ON d.source_file = m.f GROUP BY source_file, m.mode_code"""
RATE_CODE_MODE_PER_FILE_SQL = (
    _MODE_STATS.format(svc="yellow", dedup=DEDUP_TRIPS_PER_FILE_SQL)
    + " UNION ALL "
    + _MODE_STATS.format(svc="green", dedup=_GREEN_DEDUP)
)
FILTER_POSITIVE_DISTANCE_FARE_SQL = (
    "SELECT * FROM yellow_trips_raw WHERE trip_distance > 0 AND NOT isnan(trip_distance) "
    "AND fare_amount > 0 AND NOT isnan(fare_amount)")
DROP_INCOMPLETE_TRIPS_SQL = "SELECT * FROM yellow_trips_raw WHERE " + " AND ".join(
    [f"{c} IS NOT NULL" for c in _YELLOW_COLS.split(", ") + ["source_file"]]
    + [f"NOT isnan({c})" for c in ("passenger_count", "trip_distance", "RatecodeID", "fare_amount",
                                   "extra", "mta_tax", "tip_amount", "tolls_amount",
                                   "improvement_surcharge", "total_amount", "congestion_surcharge")]
)
_SEASONS = [("2019-01-01", "2019-02-28", "winter"), ("2019-03-01", "2019-05-31", "spring"),
            ("2019-06-01", "2019-08-31", "summer"), ("2019-09-01", "2019-11-30", "autumn"),
            ("2019-12-01", "2019-12-31", "winter")]
LABEL_SEASON_METERED_SQL = (
    "SELECT tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time, CASE "
    + " ".join(
        f"WHEN tpep_pickup_datetime BETWEEN TIMESTAMP '{a}' AND TIMESTAMP '{b}' AND "
        f"tpep_dropoff_datetime BETWEEN TIMESTAMP '{a}' AND TIMESTAMP '{b}' THEN '{s}'"
        for a, b, s in _SEASONS)
    + " ELSE '0' END AS season FROM yellow_trips_raw")
LABEL_SEASON_FHV_SQL = """SELECT pickup_datetime AS pickup_time, dropOff_datetime AS dropoff_time,
  CASE WHEN pickup_datetime BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-02-28'
        AND dropOff_datetime BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-02-28' THEN 'Winter'
       WHEN pickup_datetime BETWEEN TIMESTAMP '2019-03-01' AND TIMESTAMP '2019-05-31'
        AND dropOff_datetime BETWEEN TIMESTAMP '2019-03-01' AND TIMESTAMP '2019-05-31' THEN 'Summer'
       ELSE 'Other' END AS season FROM fhv_trips_raw"""
LABEL_SEASON_BY_MONTH_SQL = """SELECT pickup_datetime AS pickup_time,
  CASE WHEN month(pickup_datetime) IN (12, 1, 2) THEN 'Winter'
       WHEN month(pickup_datetime) IN (3, 4, 5) THEN 'Spring'
       WHEN month(pickup_datetime) IN (6, 7, 8) THEN 'Summer'
       WHEN month(pickup_datetime) IN (9, 10, 11) THEN 'Autumn' END AS season FROM fhv_trips_raw"""


def _metered_period_sql(t: str) -> str:
    return (f"CASE WHEN hour({t}) < 6 THEN 'midnight' WHEN hour({t}) < 12 THEN 'morning' "
            f"WHEN hour({t}) < 18 THEN 'afternoon' WHEN hour({t}) < 24 THEN 'evening' ELSE '0' END")


def _fhv_period_sql(t: str) -> str:
    return (f"CASE WHEN hour({t}) < 4 THEN 'Late Night' WHEN hour({t}) < 11 THEN 'Morning' "
            f"WHEN hour({t}) < 16 THEN 'Afternoon' WHEN hour({t}) < 23 THEN 'Evening' END")


LABEL_PERIOD_METERED_SQL = (
    "SELECT tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time, "
    f"{_metered_period_sql('tpep_pickup_datetime')} AS pickup_period, "
    f"{_metered_period_sql('tpep_dropoff_datetime')} AS dropoff_period FROM yellow_trips_raw")
LABEL_PERIOD_FHV_SQL = (
    "SELECT pickup_datetime AS pickup_time, dropOff_datetime AS dropoff_time, "
    f"{_fhv_period_sql('pickup_datetime')} AS pickup_period, "
    f"{_fhv_period_sql('dropOff_datetime')} AS dropoff_period FROM fhv_trips_raw")
LABEL_WEEKDAY_SQL = (
    "SELECT tpep_pickup_datetime AS pickup_time, "
    "CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_number, "
    "dayname(tpep_pickup_datetime) AS day_name FROM yellow_trips_raw")
