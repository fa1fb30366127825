"""Ingest pipelines: raw monthly trip files -> typed, labelled trip tables.

One pipeline serves all three services; the service settings choose the steps.

Metered services (yellow, green), in this order, because the order changes the
result:

1. select the year's files by object-name prefix;
2. NaN -> null, then remove rows repeated within a file (all raw columns,
   ``source_file`` included, so copies in different files stay);
3. fill a missing rate code with the file's most common code among its
   deduplicated rows (lowest code on a tie; a file without codes keeps nulls);
4. keep rows with distance > 0 and fare > 0 (null fails);
5. rename, cast to the typed schema and add the season, period and weekday labels.

The for-hire service stops after step 2 and uses its own labelling rules.

Every step is a lazy DataFrame transformation over all files at once; the file is
a grouping key, never a loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from tripstats.functions import labels as L
from tripstats.operators.cleaning import (
    SOURCE_FILE,
    conform_schema,
    dedup_counted,
    fill_with_group_mode,
    is_positive_sql,
)
from tripstats.schemas import COMBINED_LABELS_SCHEMA, COMMON_TRIP_COLUMNS
from tripstats.services import ALL_SERVICES, FHV, GREEN, METERED_SERVICES, YELLOW, ServiceSpec
from tripstats.sources.raw import read_raw_trips, read_table, select_prefix
from tripstats.sources.tables import TableStats, TripWarehouse, stats_frame

RATE_CODE = "RatecodeID"
POSITIVE_COLUMNS = ("trip_distance", "fare_amount")
LABEL_COLUMNS = ("season", "pickup_period", "dropoff_period", "day_of_week")
COPIES = "_copies"

# Every distinct row stands for at least one raw row. Conditions below are
# written against the copy count on purpose: a condition on the raw columns alone
# would be pushed under the dedup aggregate by the optimizer, so the mode branch
# and the row branch would each scan and shuffle the raw rows. Referencing the
# aggregate's output keeps both branches on one shared dedup shuffle.
_EXISTS = f"`{COPIES}` >= 1"


def dedup_selected(raw: DataFrame, spec: ServiceSpec, year: int = 2019) -> DataFrame:
    """Steps 1-2: the year's files, NaN as null, repeats within a file removed.

    Trip times delivered as text or with a zone become wall-clock times first. The result
    keeps a ``_copies`` column: how many raw rows each row stands for.
    """
    times = {c: F.col(c).cast("timestamp_ntz") for c in (spec.pickup_col, spec.dropoff_col)
             if raw.schema[c].dataType != TimestampNTZType()}
    return dedup_counted(select_prefix(raw.withColumns(times), spec.prefix(year)), COPIES)


def fill_rate_codes(dedup: DataFrame, raw: DataFrame) -> DataFrame:
    """Step 3: missing rate codes take the file's most common code."""
    return fill_with_group_mode(dedup, RATE_CODE, SOURCE_FILE, source=dedup.where(_EXISTS), groups=raw)


def positive_distance_and_fare() -> str:
    """Step 4 condition as SQL: distance > 0 and fare > 0 (null fails)."""
    valid = " AND ".join(is_positive_sql(c) for c in POSITIVE_COLUMNS)
    return f"CASE WHEN {_EXISTS} THEN {valid} ELSE false END"


def cleaned_before_filter(raw: DataFrame, spec: ServiceSpec, year: int = 2019,
                          fill_codes: bool = True) -> DataFrame:
    """Raw-named rows after dedup and (metered) rate-code fill, before the filter."""
    dedup = dedup_selected(raw, spec, year)
    return fill_rate_codes(dedup, raw) if spec.metered and fill_codes else dedup


def label_columns(spec: ServiceSpec, year: int = 2019) -> dict[str, str]:
    """Label expressions (SQL) over the service's raw pickup and dropoff columns."""
    pickup, dropoff = spec.pickup_col, spec.dropoff_col
    if spec.metered:
        return {
            "season": L.season_metered_sql(pickup, dropoff, year),
            "pickup_period": L.period_metered_sql(pickup),
            "dropoff_period": L.period_metered_sql(dropoff),
            "day_of_week": L.weekday_name_sql(pickup),
        }
    return {
        "season": L.season_fhv_sql(pickup, dropoff, year),
        "pickup_period": L.period_fhv_sql(pickup),
        "dropoff_period": L.period_fhv_sql(dropoff),
        "day_of_week": L.weekday_name_sql(pickup),
    }


def to_typed_trips(clean: DataFrame, spec: ServiceSpec, keep: Sequence[str] = (),
                   year: int = 2019) -> DataFrame:
    """Step 5: rename, cast to the typed schema and add labels, in one projection.

    Columns of ``keep`` (for example ``source_file``) are carried after the typed
    columns.
    """
    raw_name = {target: raw for raw, target in spec.renames.items()}
    labels = label_columns(spec, year)
    items = []
    for field in spec.target_schema.fields:
        if field.name in labels:
            items.append(f"{labels[field.name]} AS {L.sql_ref(field.name)}")
        else:
            source = L.sql_ref(raw_name.get(field.name, field.name))
            items.append(f"CAST({source} AS {field.dataType.simpleString()}) AS "
                         f"{L.sql_ref(field.name)}")
    return clean.selectExpr(*items, *[L.sql_ref(c) for c in keep])


def ingest_trips(
    raw: DataFrame,
    spec: ServiceSpec,
    year: int = 2019,
    keep_source_file: bool = False,
    fill_codes: bool = True,
) -> DataFrame:
    """The whole pipeline for one service: raw feed -> typed trip rows.

    The rate-code fill changes ``rate_code_id`` and nothing else (it neither adds
    nor removes rows), so callers that drop that column may pass
    ``fill_codes=False`` to skip building it.
    """
    clean = cleaned_before_filter(raw, spec, year, fill_codes)
    if spec.metered:
        clean = clean.where(positive_distance_and_fare())
    return to_typed_trips(clean, spec, keep=[SOURCE_FILE] if keep_source_file else [], year=year)


def conform_raw(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Rename, retype and trim raw rows to the typed columns, without cleaning.

    The label columns are left out and ``source_file`` is kept.
    """
    plain = StructType([f for f in spec.target_schema.fields if f.name not in LABEL_COLUMNS])
    return conform_schema(raw, plain, spec.renames, keep=[SOURCE_FILE])


def service_trips(spark: SparkSession, data_dir: str, spec: ServiceSpec,
                  fill_codes: bool = True) -> DataFrame:
    """Typed trip rows of one service, computed from its raw feed."""
    return ingest_trips(read_raw_trips(spark, data_dir, spec), spec, fill_codes=fill_codes)


def tagged_trips(
    spark: SparkSession,
    data_dir: str,
    services: Sequence[ServiceSpec] = ALL_SERVICES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Typed trips of several services in one frame with a ``service`` column.

    Without ``columns`` the frame holds the columns all listed services share
    (every metered column when only metered services are listed).
    """
    if columns is None:
        columns = (
            [f.name for f in YELLOW.target_schema.fields]
            if all(s.metered for s in services)
            else COMMON_TRIP_COLUMNS
        )
    fill_codes = "rate_code_id" in columns
    parts = [
        service_trips(spark, data_dir, spec, fill_codes).select(
            F.lit(spec.name).alias("service"), *[F.col(c) for c in columns]
        )
        for spec in services
    ]
    return reduce(DataFrame.unionByName, parts)


def metered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed yellow and green trips with a ``service`` column."""
    return tagged_trips(spark, data_dir, METERED_SERVICES)


def combine_trip_labels(trip_tables: Sequence[DataFrame]) -> DataFrame:
    """Union with repeats of (pickup_time, season, pickup_period, day_of_week)."""
    cols = [f.name for f in COMBINED_LABELS_SCHEMA.fields]
    return reduce(DataFrame.unionByName, [t.select(*cols) for t in trip_tables])


def combined_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined label rows of all three services, computed from the raw feeds."""
    return combine_trip_labels(
        [service_trips(spark, data_dir, spec, fill_codes=False) for spec in (FHV, GREEN, YELLOW)]
    )


# Jobs that load tables -------------------------------------------------------


def load_service_table(
    warehouse: TripWarehouse, raw: DataFrame, spec: ServiceSpec, year: int = 2019
) -> TableStats:
    """Create the service's typed table (failing if it exists), append every
    cleaned row of the run in one write, and report the table's size."""
    warehouse.create_table(spec.table_name, spec.target_schema)
    warehouse.append(ingest_trips(raw, spec, year), spec.table_name)
    return warehouse.stats(spec.table_name)


COMBINED_TABLE = "trip_labels"


def load_all_tables(warehouse: TripWarehouse, data_dir: str, year: int = 2019) -> list[TableStats]:
    """Load every service's typed table, then the combined label table from them.

    This is the production path: the deduplicating ingest runs once per service,
    and reports then read the stored tables (see :func:`stored_trips`).
    """
    spark = warehouse.spark
    stats = [load_service_table(warehouse, read_raw_trips(spark, data_dir, spec), spec, year)
             for spec in (YELLOW, GREEN, FHV)]
    labels = combine_trip_labels([warehouse.read(spec.table_name) for spec in (FHV, GREEN, YELLOW)])
    warehouse.create_table_as(labels, COMBINED_TABLE)
    return stats + [warehouse.stats(COMBINED_TABLE)]


def stored_trips(
    warehouse: TripWarehouse,
    services: Sequence[ServiceSpec] = ALL_SERVICES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Service-tagged trips read from loaded tables, shaped like :func:`tagged_trips`."""
    if columns is None:
        columns = (
            [f.name for f in YELLOW.target_schema.fields]
            if all(s.metered for s in services)
            else COMMON_TRIP_COLUMNS
        )
    parts = [warehouse.read(spec.table_name).select(F.lit(spec.name).alias("service"), *columns)
             for spec in services]
    return reduce(DataFrame.unionByName, parts)


def run_service_ingest(spark: SparkSession, data_dir: str, spec: ServiceSpec) -> DataFrame:
    """Load one service into a new table and return the table as stored."""
    warehouse = TripWarehouse.fresh(spark, f"ingest_{spec.name}")
    load_service_table(warehouse, read_raw_trips(spark, data_dir, spec), spec)
    return warehouse.read(spec.table_name)


def run_ingest_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, label and load the 2019 yellow-cab files into ``yellow_tripdata``."""
    return run_service_ingest(spark, data_dir, YELLOW)


def run_ingest_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, label and load the 2019 green-cab files into ``green_tripdata``."""
    return run_service_ingest(spark, data_dir, GREEN)


def run_ingest_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, label and load the 2019 for-hire files into ``fhv_tripdata``."""
    return run_service_ingest(spark, data_dir, FHV)


def run_ingest_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three services once and report each table's row and column count."""
    warehouse = TripWarehouse.fresh(spark, "ingest_all")
    stats = [
        load_service_table(warehouse, read_raw_trips(spark, data_dir, spec), spec)
        for spec in (YELLOW, GREEN, FHV)
    ]
    return stats_frame(spark, stats)


def run_combine_trip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the combined label table as a new table and return it."""
    warehouse = TripWarehouse.fresh(spark, "combined")
    warehouse.create_table_as(combined_trips(spark, data_dir), COMBINED_TABLE)
    return warehouse.read(COMBINED_TABLE)


def run_conform_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw green rows renamed, retyped and trimmed to the typed columns."""
    return conform_raw(read_raw_trips(spark, data_dir, GREEN), GREEN)
