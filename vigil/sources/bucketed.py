"""A message store bucketed by message id, so that finding current versions shuffles nothing.

Every micro-batch is dealt out by id once, when it is written. All versions
of a message then lie in the same bucket of every micro-batch, and one task
reads a bucket of all of them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from vigil.operators.current import resolve_current_messages
from vigil.sources.store import ensure_folder


def _quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def open_bucketed_store(spark: SparkSession, path: str, schema: str, buckets: int) -> str:
    """The name of the table over the store in folder ``path``, which may be new.

    ``schema`` describes the messages. A store keeps the number of ``buckets`` that it began with;
    one bucket should fit one task.
    """
    name = f"messages_{hashlib.md5(path.rstrip('/').encode()).hexdigest()}"
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} ({schema}, epoch BIGINT) USING parquet PARTITIONED BY (epoch) "
            f"CLUSTERED BY (message_id) INTO {int(buckets)} BUCKETS LOCATION {_quoted(ensure_folder(spark, path))}"
        )
        spark.catalog.recoverPartitions(name)
    return name


def upsert_batch(batch: DataFrame, name: str, epoch: int, buckets: int) -> None:
    """Write the newest row of each message of a micro-batch, replacing an earlier attempt."""
    spark = batch.sparkSession
    columns = [c for c in spark.table(name).columns if c != "epoch"]
    newest = resolve_current_messages(batch.repartition(buckets, "message_id")).select(*columns)
    spark.sql(f"INSERT OVERWRITE {name} PARTITION (epoch = {int(epoch)}) SELECT * FROM {{newest}}", newest=newest)


def current_of_bucketed(spark: SparkSession, name: str) -> DataFrame:
    """One row per message: its newest version."""
    return resolve_current_messages(spark.table(name).drop("epoch"))
