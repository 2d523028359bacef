"""Reading the labelled comment corpus from CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def split_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text: ``value``, and whether it is its file's ``first``.

    A record ends at a line break outside quotes: one after an even number of
    quotes. Spark reads a large file in parts. Each part counts its own
    quotes, and the totals of the parts before it tell whether it starts within
    a field. Records of several lines are put together by a shuffle of their
    own. Empty lines between records are left out. Quotes may only stand
    around fields and, doubled, in quoted ones.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"),  # rises within a part
        "value",
        F.regexp_count("value", F.lit('"')).alias("quotes"),
    )
    upto = Window.partitionBy("file", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.rtrim(F.col("value"), F.lit("\r")) != ""
    counted = lines.withColumns({"before": F.sum("quotes").over(upto) - F.col("quotes"), "filled": filled})

    # One row a part: does it start within a field, and which record does it go on with?
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = [F.count_if(F.col("filled") & (F.col("before") % 2 == odd)) for odd in (0, 1)]
    parts = (
        counted.groupBy("file", "part").agg(F.sum("quotes").alias("quotes"), F.array(*starts).alias("starts"))
        .withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
        .withColumn("records", F.get("starts", F.col("inside").cast("int")))
        .withColumn("open", F.last(F.when(F.col("records") > 0, F.struct("part", F.col("records").alias("number"))), ignorenulls=True).over(earlier))
        .select("file", "part", "inside", "open")
    )
    outside = (F.col("before") + F.col("inside")) % 2 == 0
    placed = (
        counted.join(parts, ["file", "part"])
        .withColumn("starts", F.col("filled") & outside)
        .where(F.col("starts") | ~outside)
        .withColumn("number", F.count_if("starts").over(upto))
        .withColumn("record", F.when(F.col("number") > 0, F.struct("part", "number")).otherwise(F.col("open")))
        .withColumn("first", (F.col("number") == 1) & F.col("open").isNull())
        .withColumn("whole", F.col("starts") & (F.col("quotes") % 2 == 0))
    )
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "line", "value"))), lambda line: line["value"]), "\n")
    several = placed.where("not whole").groupBy("file", "record").agg(joined.alias("value"), F.bool_or("first").alias("first"))
    records = placed.where("whole").select("value", "first").unionByName(several.select("value", "first"))
    return records.withColumn("value", F.regexp_replace("value", "\r$", ""))


def read_comment_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a comment CSV as text columns; the first column is the comment.

    Quoted fields may hold commas, quotes and line breaks. With ``header``
    the first line names the columns; without it, it is a comment like any
    other. Columns come back as ``comment, toxic, label`` when present. Large
    files are read in parts (:func:`split_csv_records`).
    """
    # Naming the columns reads the first record only.
    columns = spark.read.csv(path, header=header, multiLine=True, escape='"', inferSchema=False).columns
    names = ["comment", "toxic", "label"][: len(columns)] + columns[3:]
    records = split_csv_records(spark, path)
    if header:
        records = records.where("not first")
    schema = ", ".join(f"`{name.replace('`', '``')}` STRING" for name in names)
    return records.select(F.from_csv("value", schema, {"escape": '"'}).alias("row")).select("row.*")
