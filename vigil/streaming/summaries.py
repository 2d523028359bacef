"""Live summaries while the message store or the topic is read as a stream.

Counts that must follow the *newest* version of each message come from a
streaming aggregation per ``message_id``, whose state holds the newest version
and how many were seen. Only messages seen before are looked up among the
counting keys that earlier micro-batches left (:class:`NewestRows`), to take
them out of their old count. A ``foreachBatch``
sink folds these changes into the totals of the previous micro-batch and writes
the result under the batch's own folder, so a replayed batch rewrites the same
totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.scores import is_scored, top_entry
from vigil.functions.times import MICROS_PER_HOUR
from vigil.operators.envelopes import conform_with_arrival, decode_envelopes, outcome, rejected_records
from vigil.operators.summaries import PARTS_SCHEMA, add_parts, summary_parts, tables_of_parts
from vigil.schemas import STORE_SCHEMA, SUMMARY_SCHEMAS
from vigil.sources.store import claim_folder, subfolders, write_batch
from vigil.sources.tables import publish_tables, read_published_tables
from vigil.streaming.newest import NewestRows
from vigil.streaming.offsets import SEEN_SCHEMA, unseen_records, with_records

VERSION = ("batch_id", "partition", "offset")


def read_store_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Store rows landed as Parquet files in ``folder``, read as a stream."""
    reader = spark.readStream.format("parquet").schema(STORE_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def latest_totals(spark: SparkSession, totals_path: str, schema: str, before: int | None = None) -> DataFrame:
    """The totals written by the last micro-batch (optionally, the last one before ``before``).

    A micro-batch that leaves no totals writes a folder without rows, which
    counts as the last one all the same.
    """
    epochs = [int(name.removeprefix("epoch=")) for name in subfolders(spark, totals_path) if name.startswith("epoch=")]
    earlier = [epoch for epoch in epochs if before is None or epoch < before]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{totals_path.rstrip('/')}/epoch={max(earlier)}")


def fold_deltas(batch: DataFrame, epoch: int, totals_path: str, keys: Sequence[str], schema: str, count: str = "cnt") -> None:
    """Add one micro-batch of ``delta`` rows to the previous totals and write them for ``epoch``."""
    spark = batch.sparkSession
    previous = latest_totals(spark, totals_path, schema, before=epoch)
    changes = batch.groupBy(*keys).agg(F.sum("delta").alias(count))
    merged = (
        previous.select(*keys, F.col(count).cast("long"))
        .unionByName(changes.select(*keys, F.col(count).cast("long")))
        .groupBy(*keys)
        .agg(F.sum(count).cast("long").alias(count))
        .where(F.col(count) > 0)
    )
    write_batch(merged, totals_path, epoch, column="epoch")


#: Takes the newest versions of a micro-batch's messages, the versions that they replace, and the micro-batch's number.
Change = Callable[[DataFrame, DataFrame, int], None]


def follow_newest_versions(
    versions: DataFrame, keys: Sequence[str], key_ddl: str, totals_path: str, checkpoint: str, change: Change, available_now: bool = True
) -> StreamingQuery:
    """Report every micro-batch's messages with the ``keys`` of their newest version and those of the one before.

    ``versions`` streams ``message_id, batch_id, partition, offset`` and the key columns.
    """
    spark = versions.sparkSession
    claim_folder(spark, totals_path, checkpoint)
    moved_path, moved_schema = f"{totals_path.rstrip('/')}/moved", f"message_id STRING, {key_ddl}, versions BIGINT"
    known = NewestRows(spark, f"{totals_path.rstrip('/')}/newest", f"message_id STRING, {key_ddl}")
    newest = versions.groupBy("message_id").agg(
        F.max_by(F.struct(*keys), F.struct(*VERSION)).alias("newest"), F.count(F.lit(1)).alias("versions")
    )

    def move(batch: DataFrame, epoch: int) -> None:
        write_batch(batch.select("message_id", "newest.*", "versions"), moved_path, epoch, column="epoch")
        moved = spark.read.schema(moved_schema).parquet(f"{moved_path}/epoch={epoch}")
        again = moved.where("versions > 1").select("message_id")  # a first version has no earlier one
        change(moved, known.before(epoch, again), epoch)
        known.add(epoch, moved.drop("versions"))

    writer = newest.writeStream.outputMode("update").foreachBatch(move).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def count_newest_versions(
    versions: DataFrame, keys: Sequence[str], key_ddl: str, totals_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain counts per ``keys`` over the newest version of every message.

    The key columns of ``versions`` are null when the version does not count.
    """

    def count(moved: DataFrame, before: DataFrame, epoch: int) -> None:
        deltas = moved.select(*keys, F.lit(1).alias("delta")).unionByName(before.select(*keys, F.lit(-1).alias("delta")))
        fold_deltas(deltas.dropna(subset=list(keys)), epoch, totals_path, keys, f"{key_ddl}, cnt BIGINT")

    return follow_newest_versions(versions, keys, key_ddl, totals_path, checkpoint, count, available_now)


def _top_class(store_rows: DataFrame) -> F.Column:
    return F.when(is_scored(F.col("classes")), top_entry(F.col("classes"))["class"])


def stream_class_stats(store_rows: DataFrame, totals_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Class totals over the newest version of every message, updated each micro-batch."""
    versions = store_rows.select("message_id", *VERSION, _top_class(store_rows).alias("class"))
    return count_newest_versions(versions, ["class"], "class STRING", totals_path, checkpoint, available_now)


def stream_hourly_class_counts(store_rows: DataFrame, totals_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Top-class counts per UTC hour of creation; late messages count in their own hour."""
    micros = F.unix_micros("created_at")
    versions = store_rows.select(
        "message_id",
        *VERSION,
        (micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))).alias("hour_micros"),
        _top_class(store_rows).alias("class"),
    )
    return count_newest_versions(
        versions, ["hour_micros", "class"], "hour_micros BIGINT, class STRING", totals_path, checkpoint, available_now
    )


def hourly_counts_table(totals: DataFrame) -> DataFrame:
    """Hourly totals with the hour as a timestamp."""
    return totals.select(F.timestamp_micros("hour_micros").alias("window_start"), "class", "cnt")


REJECT_COUNTS_SCHEMA = "outcome STRING, records BIGINT"


def _reject_batch(batch: DataFrame, epoch: int, counts_path: str, quarantine_path: str) -> None:
    seen_path = f"{counts_path.rstrip('/')}/seen"
    seen = latest_totals(batch.sparkSession, seen_path, SEEN_SCHEMA, before=epoch)
    conformed = conform_with_arrival(decode_envelopes(unseen_records(batch, seen), keep_raw=True)).persist()
    try:
        write_batch(rejected_records(conformed), quarantine_path, epoch)
        deltas = conformed.select(outcome(F.col("reject_reason")).alias("outcome"), F.lit(1).cast("long").alias("delta"))
        fold_deltas(deltas, epoch, counts_path, ["outcome"], REJECT_COUNTS_SCHEMA, count="records")
        write_batch(with_records(seen, conformed), seen_path, epoch, column="epoch")
    finally:
        conformed.unpersist()


def stream_reject_counts(
    records: DataFrame, counts_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running accepted/rejected counts per outcome; quarantined records written as they arrive.

    A record that lands twice, however late, counts once. What is remembered
    are intervals of seen offsets, so it grows with the gaps between them and
    not with the records. A replayed micro-batch starts from the intervals
    before it and writes the same results.
    """
    spark = records.sparkSession
    claim_folder(spark, counts_path, checkpoint)
    claim_folder(spark, quarantine_path, checkpoint)
    writer = records.writeStream.foreachBatch(
        lambda batch, epoch: _reject_batch(batch, epoch, counts_path, quarantine_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_refresh_summaries(
    store_rows: DataFrame, parts_path: str, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """After every micro-batch, republish the five summary tables below ``root`` in one switch.

    The sums behind the tables are kept below ``parts_path``. A micro-batch adds its messages'
    newest versions to them and takes out the ones replaced, so its work doesn't grow
    with the messages counted before.
    """
    spark, keys = store_rows.sparkSession, ["product_category", "created_at", "classes"]

    def publish(moved: DataFrame, before: DataFrame, epoch: int) -> None:
        earlier = latest_totals(spark, parts_path, PARTS_SCHEMA, before=epoch)
        changes = summary_parts(moved).unionByName(summary_parts(before, -1))
        write_batch(add_parts(earlier.unionByName(changes)), parts_path, epoch, column="epoch")
        publish_tables(tables_of_parts(spark.read.schema(PARTS_SCHEMA).parquet(f"{parts_path.rstrip('/')}/epoch={epoch}")), root)

    key_ddl = "product_category STRING, created_at TIMESTAMP, classes MAP<STRING, DOUBLE>"
    return follow_newest_versions(store_rows.select("message_id", *VERSION, *keys), keys, key_ddl, parts_path, checkpoint, publish, available_now)


def published_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows held by each published summary table."""
    counts = [(name, table.count()) for name, table in read_published_tables(spark, root, SUMMARY_SCHEMAS).items()]
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


def stream_watermarked_window_counts(
    store_rows: DataFrame, output_path: str, checkpoint: str, lateness: str = "1 day", available_now: bool = True
) -> StreamingQuery:
    """Hourly top-class counts of stored versions with a lateness limit.

    Windows are emitted once the watermark (latest creation time minus
    ``lateness``) passes their end; versions arriving later than that are
    dropped, unlike in :func:`stream_hourly_class_counts`.
    """
    scored = store_rows.where(is_scored(F.col("classes")) & F.col("created_at").isNotNull()).select(
        "created_at", top_entry(F.col("classes"))["class"].alias("class")
    )
    counts = (
        scored.withWatermark("created_at", lateness)
        .groupBy(F.window("created_at", "1 hour").alias("w"), "class")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "class", "cnt")
    )
    writer = counts.writeStream.format("parquet").outputMode("append").option("path", output_path).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

