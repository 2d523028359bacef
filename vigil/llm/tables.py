"""Steps shared by the jobs: writing an intermediate table, and sums over earlier rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import fresh_dir

#: A word is a longest run of characters other than the space and tab to carriage return.
WORD_GAP = r"[ \t-\r]+"


def written(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a table in the shared folder.

    This cuts the lineage: a lost executor costs a reread, not a rerun.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def word_count(text: Column) -> Column:
    """The number of words in a text; 0 for null and for blank texts."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.coalesce(F.length(inner), F.lit(0)) == 0, 0).otherwise(F.size(F.split(inner, WORD_GAP))).cast("long")


def running_total(rows: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    Rows of a group are ordered by ``bucket``, then by ``order``. Each bucket is
    summed by itself and starts at the total of the buckets before it, so a
    group holding most of the rows is still spread over many tasks. ``group``
    and ``bucket`` hold no nulls.
    """
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, bucket)
        .agg(F.sum(value).alias("_sum"))
        .select(group, bucket, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, [group, bucket])
        .withColumn(name, (F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0))).cast("long"))
        .drop("_start")
    )
