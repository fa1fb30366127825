"""Readers for the raw trip feeds, the zone lookup and the object listing.

Each raw trip table is the concatenation of many monthly source files; the
``source_file`` column names the file a row came from. Selecting the files an
ingest reads is a plain string-prefix filter on that column, which Spark pushes
into the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampNTZType, TimestampType

from tripstats.services import ServiceSpec

SOURCE_FILE = "source_file"


def table_path(data_dir: str, table: str) -> str:
    """Location of a Parquet table under a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def read_raw_trips(spark: SparkSession, data_dir: str, spec: ServiceSpec) -> DataFrame:
    """All raw rows of one service's feed, every file."""
    return read_table(spark, data_dir, spec.raw_table)


def name_has_prefix(col: Column, prefix: str) -> Column:
    """Plain, case-sensitive string-prefix test (no wildcard or folder logic)."""
    return col.startswith(prefix)


def select_prefix(raw: DataFrame, prefix: str, col: str = SOURCE_FILE) -> DataFrame:
    """Rows whose file (or object) name starts with ``prefix``.

    ``'yellow/2019'`` matches ``'yellow/2019/...'`` and also
    ``'yellow/2019_reprocessed/...'``, exactly as a listing by prefix does.
    """
    return raw.where(name_has_prefix(F.col(col), prefix))


def trip_files(spark: SparkSession, root: str) -> DataFrame:
    """The Parquet files under ``root``: ``path``, ``name`` (the path below ``root``) and
    ``columns``, their names and types as the file's footer states them.

    Footers are read by tasks, many at once, through pyarrow's file systems.
    """
    base = re.sub(r"^[a-z0-9]+:/*", "/", root.rstrip("/")) + "/"
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.parquet").load(root).select("path"))

    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path in batch["path"]:
                if path.startswith("file:"):
                    files, own = fs.LocalFileSystem(), unquote("/" + path.removeprefix("file:").lstrip("/"))
                else:
                    files, own = fs.FileSystem.from_uri(path)
                schema = pq.read_schema(own, filesystem=files)
                found.append(", ".join(f"{f.name} {f.type}" for f in schema))
            yield batch.assign(name=batch["path"].str.partition(base)[2], columns=found)

    return listed.mapInPandas(read_footers, "path string, name string, columns string")


def common_type(types: set[DataType]) -> str:
    """What a column becomes whose type differs between files."""
    if all(isinstance(t, NumericType) for t in types):
        return "double"
    times = any(isinstance(t, (TimestampType, TimestampNTZType)) for t in types)
    return "timestamp_ntz" if times else "string"


def wall_clock_times(df: DataFrame) -> DataFrame:
    """Instants as the wall-clock times of UTC, whatever the session's time zone is."""
    return df.withColumns({f.name: F.convert_timezone(None, F.lit("UTC"), F.col(f.name).cast("timestamp_ntz"))
                           for f in df.schema if f.dataType == TimestampType()})


def read_trip_files(spark: SparkSession, root: str, prefix: str, files: DataFrame | None = None) -> DataFrame | None:
    """Raw rows of the Parquet files under ``root`` whose path there starts with ``prefix``.

    ``source_file`` is the path below ``root``. Files may disagree on a column's type, as
    a column with missing values is written as double and one without as integer, and times
    may be text. Files of the same columns are scanned together; then numbers of different
    types become doubles, times wall-clock times and anything else text. Missing columns are
    null. ``files`` saves listing them again (see :func:`trip_files`). None if there are none.
    """
    files = trip_files(spark, root) if files is None else files
    alike = (files.where(name_has_prefix(F.col("name"), prefix)).groupBy("columns")
             .agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("columns").collect())  # one row for each set of columns
    if not alike:
        return None
    base = re.sub(r"^[a-z0-9]+:/*", "/", root.rstrip("/")) + "/"
    name = F.substring_index(F.col("_metadata.file_path"), base, -1)
    parts = [wall_clock_times(spark.read.parquet(*row.paths).select("*", name.alias(SOURCE_FILE))) for row in alike]
    kinds: dict[str, set] = {}
    for part in parts:
        for field in part.schema:
            kinds.setdefault(field.name, set()).add(field.dataType)
    common = {c: common_type(types) for c, types in kinds.items() if len(types) > 1}
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        part.withColumns({c: F.col(c).cast(t) for c, t in common.items() if c in part.columns}) for part in parts])


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension: LocationID, Borough, Zone, service_zone, verbatim."""
    zones = read_table(spark, data_dir, "zone_lookup")
    return zones.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup from a quoted CSV file with a header row.

    No text is read as null: 'NA', 'NV' and 'N/A' are zone names, not missing values.
    """
    from tripstats.schemas import ZONE_SCHEMA

    return (
        spark.read.option("header", True)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(ZONE_SCHEMA)
        .csv(path)
    )


def read_bucket_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of stored objects: name, size, last update, content type, generation."""
    return read_table(spark, data_dir, "bucket_objects")
