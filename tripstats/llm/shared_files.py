"""Binary files in a folder that all executors share.

The folder may be a path, a ``file:`` URI or a URI of any store pyarrow can open. Files
on a mounted folder are memory-mapped; those of other stores are read into memory.
"""

from __future__ import annotations

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder's full URI; one without a scheme lies in the store that Spark uses by default."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_arrays(uri: str, arrays) -> int:
    """Write arrays one after the other into a new file; returns their total length."""
    files, path = resolve(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    total = 0
    with files.open_output_stream(path) as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).tobytes())
            total += len(array)
    return total


def map_array(uri: str, dtype: str) -> np.ndarray:
    """The file as a read-only array, memory-mapped where the folder is mounted."""
    files, path = resolve(uri)
    if not files.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with files.open_input_file(path) as source:
        return np.frombuffer(source.read(), dtype)
