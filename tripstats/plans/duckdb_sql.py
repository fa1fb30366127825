"""Plain-SQL statements of what the ingest jobs compute, for DuckDB.

They state the ingest rules a second, independent way and serve as test oracles:
the raw tables are registered as views under their own names and each constant
defines common table expressions that the report statements build on.

* ``YELLOW_TRIPDATA_CTE``, ``GREEN_TRIPDATA_CTE``, ``FHV_TRIPDATA_CTE``: the typed
  trip tables, as ``yellow_tripdata``, ``green_tripdata`` and ``fhv_tripdata``.
* ``LOADED_TRIPS_CTE``: all three tables plus ``loaded_trips`` (service-tagged common
  columns), ``metered_trips`` (service-tagged metered columns) and ``trips`` (the
  combined label table).
"""

from __future__ import annotations

_METERED_DOUBLES = [
    "passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge",
]


def _no_nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS {col}"


def _metered_season(p: str, d: str) -> str:
    ranges = [
        ("2019-01-01", "2019-02-28", "winter"),
        ("2019-03-01", "2019-05-31", "spring"),
        ("2019-06-01", "2019-08-31", "summer"),
        ("2019-09-01", "2019-11-30", "autumn"),
        ("2019-12-01", "2019-12-31", "winter"),
    ]
    whens = " ".join(
        f"WHEN {p} BETWEEN TIMESTAMP '{a}' AND TIMESTAMP '{b}' "
        f"AND {d} BETWEEN TIMESTAMP '{a}' AND TIMESTAMP '{b}' THEN '{lab}'"
        for a, b, lab in ranges
    )
    return f"CASE {whens} ELSE '0' END"


def _metered_period(t: str) -> str:
    return (
        f"CASE WHEN hour({t}) < 6 THEN 'midnight' WHEN hour({t}) < 12 THEN 'morning' "
        f"WHEN hour({t}) < 18 THEN 'afternoon' WHEN hour({t}) < 24 THEN 'evening' ELSE '0' END"
    )


def _metered_cte(service: str, prefix: str, extra_raw: list[str]) -> str:
    p, d = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    raw_cols = (
        ["VendorID", p, d, "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type",
         "source_file"]
        + [_no_nan(c) for c in _METERED_DOUBLES]
        + [_no_nan(c) for c in extra_raw]
    )
    return f"""
{service}_dedup AS (
  SELECT DISTINCT {', '.join(raw_cols)}
  FROM {service}_trips_raw WHERE starts_with(source_file, '{service}/2019')
),
{service}_modes AS (
  SELECT source_file, RatecodeID AS mode_code FROM (
    SELECT source_file, RatecodeID,
           row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, RatecodeID) AS rn
    FROM {service}_dedup WHERE RatecodeID IS NOT NULL GROUP BY source_file, RatecodeID
  ) WHERE rn = 1
),
{service}_filled AS (
  SELECT d.* REPLACE (coalesce(d.RatecodeID, m.mode_code) AS RatecodeID)
  FROM {service}_dedup d LEFT JOIN {service}_modes m ON d.source_file = m.source_file
),
{service}_tripdata AS (
  SELECT CAST(VendorID AS BIGINT) AS vendor_id, {p} AS pickup_time, {d} AS dropoff_time,
    CAST(passenger_count AS BIGINT) AS passengers, trip_distance AS distance,
    CAST(RatecodeID AS BIGINT) AS rate_code_id, store_and_fwd_flag,
    CAST(PULocationID AS BIGINT) AS pickup_location_id,
    CAST(DOLocationID AS BIGINT) AS dropoff_location_id, CAST(payment_type AS BIGINT) AS payment_type,
    fare_amount AS fare, extra, mta_tax, tip_amount AS tip, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge,
    {_metered_season(p, d)} AS season,
    {_metered_period(p)} AS pickup_period,
    {_metered_period(d)} AS dropoff_period,
    dayname({p}) AS day_of_week,
    source_file
  FROM {service}_filled WHERE trip_distance > 0 AND fare_amount > 0
)"""


YELLOW_TRIPDATA_CTE = _metered_cte("yellow", "tpep", [])
GREEN_TRIPDATA_CTE = _metered_cte("green", "lpep", ["ehail_fee", "trip_type"])

FHV_TRIPDATA_CTE = """
fhv_dedup AS (
  SELECT DISTINCT dispatching_base_num, pickup_datetime, dropOff_datetime,
    CASE WHEN isnan(PUlocationID) THEN NULL ELSE PUlocationID END AS PUlocationID,
    CASE WHEN isnan(DOlocationID) THEN NULL ELSE DOlocationID END AS DOlocationID,
    CASE WHEN isnan(SR_Flag) THEN NULL ELSE SR_Flag END AS SR_Flag,
    Affiliated_base_number, source_file
  FROM fhv_trips_raw WHERE starts_with(source_file, 'fhv/2019')
),
fhv_tripdata AS (
  SELECT pickup_datetime AS pickup_time, dropOff_datetime AS dropoff_time,
    CAST(PUlocationID AS BIGINT) AS pickup_location_id,
    CAST(DOlocationID AS BIGINT) AS dropoff_location_id,
    CASE
      WHEN pickup_datetime BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-02-28'
       AND dropOff_datetime BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-02-28' THEN 'Winter'
      WHEN pickup_datetime BETWEEN TIMESTAMP '2019-03-01' AND TIMESTAMP '2019-05-31'
       AND dropOff_datetime BETWEEN TIMESTAMP '2019-03-01' AND TIMESTAMP '2019-05-31' THEN 'Summer'
      ELSE 'Other' END AS season,
    CASE WHEN hour(pickup_datetime) < 4 THEN 'Late Night' WHEN hour(pickup_datetime) < 11 THEN 'Morning'
         WHEN hour(pickup_datetime) < 16 THEN 'Afternoon' WHEN hour(pickup_datetime) < 23 THEN 'Evening'
    END AS pickup_period,
    CASE WHEN hour(dropOff_datetime) < 4 THEN 'Late Night' WHEN hour(dropOff_datetime) < 11 THEN 'Morning'
         WHEN hour(dropOff_datetime) < 16 THEN 'Afternoon' WHEN hour(dropOff_datetime) < 23 THEN 'Evening'
    END AS dropoff_period,
    dayname(pickup_datetime) AS day_of_week,
    dispatching_base_num, SR_Flag, Affiliated_base_number, source_file
  FROM fhv_dedup
)"""

_COMMON = (
    "pickup_time, dropoff_time, pickup_location_id, dropoff_location_id, season, "
    "pickup_period, dropoff_period, day_of_week"
)
_METERED_COLS = (
    "vendor_id, pickup_time, dropoff_time, passengers, distance, rate_code_id, store_and_fwd_flag, "
    "pickup_location_id, dropoff_location_id, payment_type, fare, extra, mta_tax, tip, tolls_amount, "
    "improvement_surcharge, total_amount, congestion_surcharge, season, pickup_period, "
    "dropoff_period, day_of_week"
)

LOADED_TRIPS_CTE = (
    "WITH "
    + YELLOW_TRIPDATA_CTE
    + ","
    + GREEN_TRIPDATA_CTE
    + ","
    + FHV_TRIPDATA_CTE
    + f""",
loaded_trips AS (
  SELECT 'yellow' AS service, {_COMMON} FROM yellow_tripdata
  UNION ALL SELECT 'green' AS service, {_COMMON} FROM green_tripdata
  UNION ALL SELECT 'fhv' AS service, {_COMMON} FROM fhv_tripdata
),
metered_trips AS (
  SELECT 'yellow' AS service, {_METERED_COLS} FROM yellow_tripdata
  UNION ALL SELECT 'green' AS service, {_METERED_COLS} FROM green_tripdata
),
trips AS (
  SELECT pickup_time, season, pickup_period, day_of_week FROM fhv_tripdata
  UNION ALL SELECT pickup_time, season, pickup_period, day_of_week FROM green_tripdata
  UNION ALL SELECT pickup_time, season, pickup_period, day_of_week FROM yellow_tripdata
)
"""
)

_METERED_SELECT = _METERED_COLS

YELLOW_TRIPDATA_SQL = LOADED_TRIPS_CTE + f"SELECT {_METERED_SELECT} FROM yellow_tripdata"
GREEN_TRIPDATA_SQL = LOADED_TRIPS_CTE + f"SELECT {_METERED_SELECT} FROM green_tripdata"
FHV_TRIPDATA_SQL = LOADED_TRIPS_CTE + f"SELECT {_COMMON} FROM fhv_tripdata"
COMBINED_TRIP_LABELS_SQL = LOADED_TRIPS_CTE + "SELECT * FROM trips"
INGEST_TABLE_STATS_SQL = LOADED_TRIPS_CTE + """
SELECT 'yellow_tripdata' AS table_name, count(*) AS n_rows, 22 AS n_columns FROM yellow_tripdata
UNION ALL SELECT 'green_tripdata', count(*), 22 FROM green_tripdata
UNION ALL SELECT 'fhv_tripdata', count(*), 8 FROM fhv_tripdata"""


def with_loaded_trips(select: str) -> str:
    """A report statement over the ingest CTEs."""
    return LOADED_TRIPS_CTE + select
