"""Continuous ingest: topic records -> validated, scored, newest version per message.

Every micro-batch is decoded and conformed once (persisted for its two
writes), rejected records go to the quarantine and accepted ones are
reduced to the newest record per message *before* scoring, so each stored
record is scored once. Both writes go to the micro-batch's own folder, so
a retried or replayed batch leaves the tables as they were, and the work
of a micro-batch never depends on how much was written before it. The
store and the quarantine are read back by resolving their keys over all
batches.

Newest record: within one topic partition the greater offset; for a key
seen in several partitions the later arrival timestamp, then the greater
partition.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.operators.current import latest_per_key
from vigil.operators.envelopes import RECORD_KEY, accepted_records, conform_with_arrival, decode_envelopes, rejected_records
from vigil.schemas import MESSAGE_COLUMNS, TOPIC_SCHEMA
from vigil.sources.store import claim_folder, read_batches, subfolders, write_batch

Scorer = Callable[[DataFrame], DataFrame]
#: Stores the rows of a micro-batch, given its number. Storing them again must change nothing.
Sink = Callable[[DataFrame, int], None]
#: What a keyed message table holds.
KEYED_COLUMNS = tuple(c for c in MESSAGE_COLUMNS if c not in ("partition", "offset"))

INGESTED_SCHEMA = (
    "message_id STRING, user_id STRING, text STRING, product_category STRING, "
    "classes MAP<STRING, DOUBLE>, created_at TIMESTAMP, partition INT, offset BIGINT, timestamp TIMESTAMP"
)
QUARANTINE_SCHEMA = (
    "partition INT, offset BIGINT, message_key STRING, raw_value STRING, reject_reason STRING, timestamp TIMESTAMP"
)


def read_topic_stream(spark: SparkSession, landing_dir: str, file_pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files in ``landing_dir``, read as a stream."""
    reader = spark.readStream.format("parquet").schema(TOPIC_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing_dir)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, max_offsets: int | None = None) -> DataFrame:
    """The topic itself, from the earliest offset; needs the Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load()


def read_message_stream(spark: SparkSession, source: dict) -> DataFrame:
    """Subscribe to the message topic: ``{"kafka": servers, "topic": name}`` or ``{"landing": folder}``."""
    if "kafka" in source:
        return read_kafka_stream(spark, source["kafka"], source["topic"], source.get("max_offsets"))
    return read_topic_stream(spark, source["landing"], source.get("pattern", "*.parquet"), source.get("max_files"))


def newest_records(df: DataFrame) -> DataFrame:
    """The newest record per message (offset within a partition; then arrival, partition)."""
    per_partition = latest_per_key(df, ["message_id", "partition"], ["offset"])
    return latest_per_key(per_partition, "message_id", ["timestamp", "partition"])


def newest_of_distinct(records: DataFrame) -> DataFrame:
    """The newest record per message, of records that are distinct by place.

    They are found by their places alone, so texts don't take part in finding them, however often the result is used.
    """
    newest = newest_records(records.select("message_id", *RECORD_KEY, "timestamp")).select(*RECORD_KEY)
    return records.join(newest, list(RECORD_KEY), "left_semi").select(*records.columns)


class KeyedTable(NamedTuple):
    """A table with one row per ``message_id``: how to write a micro-batch to it, and how to read it."""

    write: Sink
    read: Callable[[SparkSession], DataFrame]


def keyed_sink(fmt: str, **options: str) -> Sink:
    """Write to a table that replaces rows by ``message_id``, through any Spark connector."""
    return lambda rows, batch_id: rows.select(*KEYED_COLUMNS).write.format(fmt).options(**options).mode("append").save()


def keyed_connector(fmt: str, **options: str) -> KeyedTable:
    """A keyed table of another system, such as Cassandra, through its Spark connector."""
    return KeyedTable(keyed_sink(fmt, **options), lambda spark: spark.read.format(fmt).options(**options).load().select(*KEYED_COLUMNS))


def keyed_files(path: str) -> KeyedTable:
    """A keyed table in Parquet files: every write adds a folder, and of the rows of a message the last one written counts."""

    def write(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows.select(*KEYED_COLUMNS), path, len(subfolders(rows.sparkSession, path)), column="write")

    def read(spark: SparkSession) -> DataFrame:
        return latest_per_key(read_batches(spark, path, INGESTED_SCHEMA, column="write"), "message_id", ["write"]).select(*KEYED_COLUMNS)

    return KeyedTable(write, read)


def newest_of_batch(spark: SparkSession, store_path: str, batch_id: int) -> DataFrame:
    """What a micro-batch stored, without records that are older than one stored by another.

    A keyed table that gets only these rows holds the newest record of every
    message, in whatever order micro-batches are written or replayed. Of the
    other micro-batches, only the ids and places of the same messages are read.
    """
    rows = read_batches(spark, store_path, INGESTED_SCHEMA)
    own, place = rows.where(F.col("batch_id") == batch_id), ["message_id", "partition", "offset", "timestamp"]
    rivals = rows.where(F.col("batch_id") != batch_id).select(*place).join(own.select("message_id"), "message_id", "left_semi")
    newest = newest_records(own.select(*place).unionByName(rivals)).select("partition", "offset")
    return own.join(newest, ["partition", "offset"], "left_semi")


def process_topic_batch(
    batch: DataFrame, batch_id: int, scorer: Scorer, store_path: str, quarantine_path: str, sink: Sink | None = None
) -> None:
    """Decode, validate, quarantine, resolve, score and store one micro-batch.

    ``sink`` gets the rows as they were stored, so nothing is scored twice, but
    no row that an earlier micro-batch has outdone.
    """
    conformed = conform_with_arrival(decode_envelopes(batch, keep_raw=True)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(rejected_records(conformed), quarantine_path, batch_id)
        write_batch(scorer(newest_of_distinct(accepted_records(conformed).drop("raw_value"))).select(*MESSAGE_COLUMNS, "timestamp"), store_path, batch_id)
        if sink:
            sink(newest_of_batch(batch.sparkSession, store_path, batch_id), batch_id)
    finally:
        conformed.unpersist()


def ingest_stream(
    records: DataFrame,
    scorer: Scorer,
    store_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Start the continuous ingest; the caller waits for or stops the returned query.

    With ``sink``, every micro-batch also goes there, for example to a keyed
    table of another system (:func:`keyed_sink`).
    """
    spark = records.sparkSession
    claim_folder(spark, store_path, checkpoint)
    claim_folder(spark, quarantine_path, checkpoint)
    writer = records.writeStream.foreachBatch(
        lambda batch, batch_id: process_topic_batch(batch, batch_id, scorer, store_path, quarantine_path, sink)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The store as of now: the newest accepted record of every message."""
    rows = read_batches(spark, store_path, INGESTED_SCHEMA)
    return newest_records(rows).select(*MESSAGE_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Every quarantined record once, with its reason and raw payload.

    A record landed twice may have been quarantined by two micro-batches;
    both copies are equal, and one is kept when reading, so writing stays
    proportional to the micro-batch. Records released since are left out.
    """
    records = read_batches(spark, quarantine_path, QUARANTINE_SCHEMA).drop("batch_id").dropDuplicates(["partition", "offset"])
    if not subfolders(spark, released_path(quarantine_path)):
        return records
    released = read_batches(spark, released_path(quarantine_path), "partition INT, offset BIGINT")
    return records.join(released, ["partition", "offset"], "left_anti").select(*records.columns)


def released_path(quarantine_path: str) -> str:
    """Where the places of records are listed that have left the quarantine."""
    return f"{quarantine_path.rstrip('/')}-released"


def logged_logits_scorer(latest_scores: DataFrame) -> Scorer:
    """A scorer taking each record's probabilities from its latest logged scoring.

    ``latest_scores`` holds ``partition, offset, classes`` (one row per
    record); a record without a scoring gets null classes.
    """

    def score(df: DataFrame) -> DataFrame:
        return df.join(latest_scores, ["partition", "offset"], "left")

    return score




def _ingested_sql() -> str:
    from vigil.operators.envelopes import DECODED_RECORDS_SQL

    return f"""
WITH {DECODED_RECORDS_SQL},
accepted AS (SELECT * FROM conformed WHERE reject_reason IS NULL),
per_partition AS (
  SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY message_id, "partition" ORDER BY "offset" DESC) = 1
),
newest AS (
  SELECT * FROM per_partition
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY "timestamp" DESC, "partition" DESC) = 1
),
latest_logits AS (
  SELECT * FROM message_logits
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY scored_at DESC, score_id DESC) = 1
),
parts AS (
  SELECT "partition", "offset", dl, m, valid, list_sum(list_transform(dl, lambda x: exp(x - m))) AS z
  FROM (SELECT "partition", "offset", CAST(logits AS DOUBLE[]) AS dl, list_max(CAST(logits AS DOUBLE[])) AS m,
               coalesce(logits IS NOT NULL AND len(logits) = 4
                        AND NOT list_bool_or(list_transform(logits, lambda x: x IS NULL OR isnan(x) OR isinf(x))), false) AS valid
        FROM latest_logits) l
),
scores AS (
  SELECT "partition", "offset",
    CASE WHEN valid THEN MAP {{'non-toxic': exp(dl[1] - m) / z, 'insult': exp(dl[2] - m) / z,
                              'threat': exp(dl[3] - m) / z, 'obscenity': exp(dl[4] - m) / z}} END AS classes
  FROM parts
),
ingested AS (
  SELECT n.message_id, n.user_id, n.text, n.product_category, s.classes, n.created_at, n."partition", n."offset"
  FROM newest n LEFT JOIN scores s ON n."partition" = s."partition" AND n."offset" = s."offset"
)
"""


# Reference SQL (DuckDB) for the store the logits-scored ingest ends with.
INGESTED_BY_LOGITS_SQL = _ingested_sql() + "SELECT * FROM ingested"
