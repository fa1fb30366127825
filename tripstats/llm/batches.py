"""How much Python workers get at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS, BYTES = 1000, 1 << 24


def keep_batches_small(spark: SparkSession) -> None:
    """From now on, this session hands Python workers at most 1000 rows or 16 MB at once.

    Texts may be long, and Spark's usual ten thousand of them would fill a worker. Spark reads
    the setting when a query starts, so it can't be put back before results are used.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES)
