"""Which records of a topic were seen before, kept as intervals of offsets.

Offsets of a partition mostly arrive without gaps, so a few intervals stand for
any number of records. Intervals end at the borders of blocks of ``BLOCK``
offsets; a block is what one task sorts, however much one partition holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16
SEEN_SCHEMA = "partition INT, block BIGINT, first BIGINT, last BIGINT"


def _block() -> Column:
    return F.floor(F.col("offset") / BLOCK)


def _reached(*then: str) -> Column:
    """The greatest offset covered by the rows before this one in its block."""
    before = Window.partitionBy("partition", "block").orderBy("first", *then).rowsBetween(Window.unboundedPreceding, -1)
    return F.max("last").over(before)


def unseen_records(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The records whose offset is in no interval of ``seen``; of repeated ones, one.

    ``records`` has ``partition`` and ``offset``, both never null. Intervals and records are sorted
    together, so the work is linear in both.
    """
    arrived = records.select(
        "partition", _block().alias("block"), F.col("offset").alias("first"), F.col("offset").alias("last"), F.struct(*records.columns).alias("record")
    )
    held = seen.select("partition", "block", "first", "last", F.lit(None).cast(arrived.schema["record"].dataType).alias("record"))
    placed = arrived.unionByName(held).withColumn("is_record", F.col("record").isNotNull())
    new = placed.withColumn("reached", _reached("is_record")).where("is_record and (reached is null or reached < first)")
    return new.select("record.*")


def with_records(seen: DataFrame, records: DataFrame) -> DataFrame:
    """The intervals of ``seen`` after ``records`` arrived; neighbours within a block are joined."""
    points = records.select("partition", _block().alias("block"), F.col("offset").alias("first"), F.col("offset").alias("last"))
    starts = F.coalesce(F.col("first") > F.col("reached") + 1, F.lit(True)).cast("int")
    upto = Window.partitionBy("partition", "block").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    numbered = seen.unionByName(points).withColumn("reached", _reached("last")).withColumn("interval", F.sum(starts).over(upto))
    return numbered.groupBy("partition", "block", "interval").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("interval")
