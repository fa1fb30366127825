"""Cleaning operators: NaN handling, deduplication, rate-code fill, validity filters
and conforming a batch to a declared schema.

All operators are DataFrame -> DataFrame and use built-in expressions only.
Deduplication is the one large shuffle of the ingest; Spark combines copies
map-side before the exchange, so a row repeated many times never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from tripstats.functions.labels import sql_ref

SOURCE_FILE = "source_file"
MAX_BROADCAST_GROUPS = 500_000


def _float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def nan_to_null_sql(col: str) -> str:
    """SQL for a floating column with NaN turned into null."""
    ref = sql_ref(col)
    return f"nanvl({ref}, CAST(NULL AS DOUBLE))"


def nan_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by null in floating columns, so NaN counts as missing."""
    targets = set(_float_columns(df) if cols is None else cols)
    if not targets:
        return df
    return df.selectExpr(*[
        f"{nan_to_null_sql(c)} AS {sql_ref(c)}" if c in targets else sql_ref(c)
        for c in df.columns
    ])


def dedup_rows(df: DataFrame, scope: str | None = SOURCE_FILE) -> DataFrame:
    """Remove rows equal in every column; null equals null, NaN counts as null.

    With ``scope='source_file'`` (the default) the file name is part of the key,
    so copies in different files survive. With ``scope=None`` the file column is
    dropped first and repeats anywhere collapse.
    """
    clean = nan_to_null(df)
    if scope is None and SOURCE_FILE in clean.columns:
        clean = clean.drop(SOURCE_FILE)
    return clean.dropDuplicates()


def mode_by_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, alias: str = "mode"
) -> DataFrame:
    """Most frequent non-null value per group; the lowest value wins a tie.

    Null when a group has no non-null value. Spark's ``mode`` aggregate keeps a
    small value-to-count map per group and merges the maps map-side, so a hot
    group is combined before the shuffle.
    """
    return df.groupBy(*group_cols).agg(F.mode(F.col(value_col), deterministic=True).alias(alias))


def dedup_counted(df: DataFrame, copies_col: str = "_copies") -> DataFrame:
    """Distinct rows (NaN as null) with the number of input rows each stands for."""
    clean = nan_to_null(df)
    return clean.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias(copies_col))


def fill_with_group_mode(
    df: DataFrame,
    value_col: str,
    group_col: str = SOURCE_FILE,
    source: DataFrame | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Fill null ``value_col`` with the most frequent value of the row's group.

    Modes are taken over ``source`` (default: ``df`` itself). ``groups`` is a table that
    is cheap to scan for the group keys (default: ``df``). If it has at most
    :data:`MAX_BROADCAST_GROUPS` of them, the modes, one short row each, are broadcast and
    the rows stay where they are; with more, both sides are shuffled by the key.
    """
    source = df if source is None else source
    keys = (df if groups is None else groups).select(group_col).distinct()
    modes = mode_by_group(source, [group_col], value_col, alias="_group_mode")
    if keys.limit(MAX_BROADCAST_GROUPS + 1).count() <= MAX_BROADCAST_GROUPS:
        modes = F.broadcast(modes)
    filled = df.join(modes, on=group_col, how="left")
    value_type = df.schema[value_col].dataType.simpleString()
    return filled.selectExpr(*[
        f"coalesce({sql_ref(c)}, CAST(`_group_mode` AS {value_type})) AS {sql_ref(c)}"
        if c == value_col else sql_ref(c)
        for c in df.columns
    ])


def is_positive_sql(col: str) -> str:
    """SQL test: the value is above zero; null and NaN fail."""
    ref = sql_ref(col)
    return f"coalesce({ref} > 0 AND NOT isnan({ref}), false)"


def filter_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose every listed column is above zero (null and NaN fail)."""
    return df.where(" AND ".join(is_positive_sql(c) for c in cols))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with a value in every (listed) column; NaN counts as missing."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def conform_schema(
    df: DataFrame,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rename, cast and trim a batch to the declared columns.

    Columns not in ``schema`` (or ``keep``) are dropped; a declared column that is
    missing raises. NaN is turned into null before casting, so whole-valued
    doubles become integers without error.
    """
    renamed = df.withColumnsRenamed(dict(renames or {}))
    missing = [f.name for f in schema.fields if f.name not in renamed.columns]
    if missing:
        raise ValueError(f"missing columns for the target schema: {missing}")
    clean = nan_to_null(renamed)
    return clean.selectExpr(*cast_to_schema_sql(schema), *[sql_ref(c) for c in keep])


def cast_to_schema_sql(schema: StructType) -> list[str]:
    """SQL select items casting each declared column to its declared type."""
    return [f"CAST({sql_ref(f.name)} AS {f.dataType.simpleString()}) AS {sql_ref(f.name)}"
            for f in schema.fields]
