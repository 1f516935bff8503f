"""Session helpers: where shared output goes and when a side may be broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast; larger ones are
# shuffled. The account mapping holds a few hundred rows and does not grow.
BROADCAST_ROW_LIMIT = 200_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; jobs never fall back to a machine-local
    folder, so the setting must be present.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/ledgermatch/{job}/{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after proving the side holds at most ``max_rows`` rows.

    Counting stops early: at most ``max_rows + 1`` rows are read. Larger sides
    are returned unhinted and joined by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _hadoop(spark: SparkSession, path: str):
    """The Hadoop path and the file system that holds it, whatever the scheme."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as a URI that other libraries read too."""
    hadoop_path, fs = _hadoop(spark, path)
    full = fs.makeQualified(hadoop_path).toString()
    return full.replace("file:/", "file:///", 1) if not full.startswith("file://") else full


def stage(df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` as parquet under a fresh folder in the shared root and read it back.

    Used to cut lineage between dependent passes: later passes read the
    written files, so the plan stays linear and a lost executor costs only
    the current pass.
    """
    return staged(df, job, name)[0]


def staged(df: DataFrame, job: str, name: str) -> tuple[DataFrame, str]:
    """As ``stage``, also returning the folder written, for ``discard``."""
    path = f"{new_run_dir(df.sparkSession, job)}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run wrote and no longer reads."""
    hadoop_path, fs = _hadoop(spark, path)
    fs.delete(hadoop_path, True)


def cluster_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for a large run, sized from the bytes the jobs read.

    Shuffle partitions are sized so that each holds about ``partition_bytes``
    (adaptive execution coalesces them when a stage is smaller, and splits
    skewed join partitions); scans read splits of the same size; streaming
    state lives in RocksDB so de-duplication state can exceed memory.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
