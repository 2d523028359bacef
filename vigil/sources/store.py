"""The message store and other append-only tables written one micro-batch at a time.

Each micro-batch writes its rows to its own ``batch_id=N`` folder with
overwrite, so a retried or replayed batch replaces exactly what it wrote
before and nothing else: writes are idempotent without a transactional
table format. Readers resolve the current version of each key when they
read (one aggregation), and the current state can be compacted into a
keyed table at any time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _file_system(spark: SparkSession, path: str):
    """The cluster's file system for ``path``, and the path as it names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` (and parents) if missing."""
    fs, folder = _file_system(spark, path)
    fs.mkdirs(folder)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, folder = _file_system(spark, path)
    return bool(fs.exists(folder))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries in folder ``path``; none if it is missing."""
    fs, folder = _file_system(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []


def claim_folder(spark: SparkSession, path: str, checkpoint: str) -> str:
    """Create ``path`` for the stream that ``checkpoint`` belongs to.

    Batch numbers start at 0 with every new checkpoint, so a second stream
    would replace the first one's batches; it is refused instead.
    """
    mark = f"_stream-{hashlib.md5(checkpoint.rstrip('/').encode()).hexdigest()}"
    others = [name for name in subfolders(spark, path) if name.startswith(("_stream-", "batch_id=", "epoch="))]
    if others and mark not in others:
        raise ValueError(f"{path} already holds the batches of a stream with another checkpoint")
    return ensure_folder(spark, f"{path.rstrip('/')}/{mark}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run and that nobody reads any more."""
    fs, folder = _file_system(spark, path)
    fs.delete(folder, True)


def write_batch(df: DataFrame, root: str, batch_id: int, column: str = "batch_id") -> None:
    """Write one micro-batch to ``root/<column>=<batch_id>``, replacing an earlier attempt."""
    df.drop(column).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{column}={int(batch_id)}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str, column: str = "batch_id") -> DataFrame:
    """All batches under ``root`` with their batch number as ``column``; empty if none yet.

    ``schema`` describes the stored columns; the batch column is added.
    """
    stored = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
    full = T.StructType([f for f in stored.fields if f.name != column] + [T.StructField(column, T.LongType(), False)])
    return spark.read.schema(full).option("basePath", root).parquet(root)


def compact(current: DataFrame, path: str) -> DataFrame:
    """Write a resolved (one row per key) view once as a keyed table and return it as read back."""
    current.write.parquet(path)
    return current.sparkSession.read.parquet(path)
