"""Shrink the appended message store, or take micro-batches out of it again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.scores import is_scored, top_entry
from vigil.operators.current import VERSION_ORDER, latest_per_key


def compact_store(store: DataFrame, keep_from: int) -> DataFrame:
    """The records from which every state after batch ``keep_from`` or a later one can still be read.

    Each message keeps its newest version up to ``keep_from`` and, of every later
    batch, the newest one there. Records written twice are kept once.
    """
    period = F.greatest("batch_id", F.lit(keep_from).cast("long"))
    return latest_per_key(store.withColumn("_period", period), ["message_id", "_period"], list(VERSION_ORDER)).drop("_period")


def in_batches(first_batch: int, last_batch: int) -> F.Column:
    """Whether a record was written by one of these batches, both included."""
    return F.coalesce(F.col("batch_id").between(first_batch, last_batch), F.lit(False))


def rollback_report(store: DataFrame, first_batch: int, last_batch: int) -> DataFrame:
    """What becomes of every message that has a record in the undone batches.

    ``removed``: no record remains. ``restored``: the current version was undone
    and an older one takes its place. ``kept``: the current version is newer
    than the batches. With the current version's top class before and after.
    """
    version = F.struct(*VERSION_ORDER)
    undone = in_batches(first_batch, last_batch)
    top = F.when(is_scored(F.col("classes")), top_entry(F.col("classes"))["class"])
    records = store.select("message_id", version.alias("version"), undone.alias("undone"), F.struct(top.alias("class"), undone.alias("undone")).alias("seen"))
    remaining = F.when(~F.col("undone"), F.col("version"))
    messages = records.groupBy("message_id").agg(
        F.max("undone").alias("touched"),
        F.max_by("seen", "version").alias("before"),
        F.max_by("seen", remaining).alias("after"),
    )
    outcome = F.when(F.col("after").isNull(), "removed").when(F.col("before.undone"), "restored").otherwise("kept")
    return messages.where("touched").select(
        "message_id", outcome.alias("outcome"), F.col("before.class").alias("class_before"), F.col("after.class").alias("class_after")
    )


# Reference SQL (DuckDB), for compaction from batch 60000 on and for undoing batches 40000 to 45000.
COMPACTED_STORE_SQL = """
SELECT * FROM scored_messages
QUALIFY row_number() OVER (
  PARTITION BY message_id, greatest(batch_id, 60000) ORDER BY batch_id DESC, "partition" DESC, "offset" DESC) = 1
"""
_TOP = "(SELECT e.key FROM (SELECT unnest(map_entries(classes)) AS e) ORDER BY e.value DESC NULLS LAST, e.key LIMIT 1)"
_NEWEST = """QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY batch_id DESC, "partition" DESC, "offset" DESC) = 1"""
ROLLED_BACK_MESSAGES_SQL = f"""
WITH touched AS (SELECT DISTINCT message_id FROM scored_messages WHERE batch_id BETWEEN 40000 AND 45000),
before AS (SELECT message_id, batch_id, {_TOP} AS class FROM scored_messages {_NEWEST}),
after AS (SELECT message_id, batch_id, {_TOP} AS class FROM scored_messages WHERE batch_id NOT BETWEEN 40000 AND 45000 {_NEWEST})
SELECT message_id,
  CASE WHEN a.batch_id IS NULL THEN 'removed' WHEN b.batch_id > 45000 THEN 'kept' ELSE 'restored' END AS outcome,
  b.class AS class_before, a.class AS class_after
FROM touched JOIN before b USING (message_id) LEFT JOIN after a USING (message_id)
"""
