"""Spark session settings and the shared scratch folder.

Jobs that write intermediate tables or streaming checkpoints need a folder every
executor can reach. On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session and never replaced. Only a
local session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, turns joins against small runtime results into broadcasts and
# splits skewed join partitions (one pickup zone or one file may hold a large
# share of all rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Additional settings for a large cluster reading tens of terabytes. Skewed partitions
# of a join are split once they pass the thresholds.
PARTITION_BYTES = 256 * 1024 * 1024
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(
    app_name: str = "tripstats",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    cluster: bool = False,
    input_bytes: int | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``cluster=True`` adds :data:`CLUSTER_CONF` for large inputs. Adaptive execution merges
    the partitions of an aggregate but never splits them, so the shuffle must start wide
    enough: ``input_bytes``, the size of the largest input, sets one partition for each
    256 MB unless ``shuffle_partitions`` is given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if cluster:
        conf.update(CLUSTER_CONF)
    if input_bytes and not shuffle_partitions:
        shuffle_partitions = max(200, -(-input_bytes // PARTITION_BYTES))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The session's ``spark.checkpoint.dir`` wins. When it is unset and Spark runs
    in local mode, a new folder is made and registered as the checkpoint folder;
    on a cluster without the setting this raises, because a machine-local folder
    is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="tripstats-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/tripstats/{purpose}-{uuid.uuid4().hex}"


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that jobs which use it
    several times compute it once."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
