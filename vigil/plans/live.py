"""Streaming and store-writing jobs over a data folder.

The topic backlog (``topic_records``) and the message store
(``scored_messages``) are landed Parquet files; the jobs read them as
streams with a checkpoint, exactly as they would read a Kafka topic or a
growing landing folder, and run until everything available is processed.
Outputs and checkpoints go to fresh folders below the session's shared
working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import lexicon, scoring
from vigil.operators.classes import with_summary_ctes
from vigil.operators.current import VERSION_ORDER, latest_per_key, resolve_current_messages
from vigil.operators.envelopes import (
    RECORD_KEY,
    REJECT_REASON_COUNTS_SQL,
    accepted_records,
    conform_with_arrival,
    decode_envelope,
    decode_envelopes,
    flatten_message,
    parse_payload,
)
from vigil.operators.summaries import time_series
from vigil.plans.summaries import current_messages, publish_current, published_root, published_summaries
from vigil.schemas import MESSAGE_COLUMNS
from vigil.session import fresh_dir
from vigil.sources.bucketed import current_of_bucketed, open_bucketed_store, upsert_batch
from vigil.sources.store import claim_folder, compact
from vigil.sources.tables import read_table, scan_messages, table_path
from vigil.streaming import ingest, summaries as live


_WORD_LISTS: dict[tuple[str, str], str] = {}


def word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lists learnt from the folder's labelled comments, written once per application."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _WORD_LISTS:
        labels = scoring.label_order(read_table(spark, data_dir, "label_set"))
        corpus = lexicon.labelled_comments(read_table(spark, data_dir, "labeled_comments"), labels)
        path = fresh_dir(spark, "word-lists")
        lexicon.fit_word_lists(corpus, labels).write.parquet(path)
        _WORD_LISTS[key] = path
    return spark.read.parquet(_WORD_LISTS[key])


def default_scorer(spark: SparkSession, data_dir: str) -> lexicon.Scorer:
    labels = scoring.label_order(read_table(spark, data_dir, "label_set"))
    return lexicon.word_list_scorer(word_lists(spark, data_dir), labels)


def word_list_scorer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current message with the word-list scorer, reading the whole text."""
    current = resolve_current_messages(scan_messages(spark, data_dir).select("message_id", "text", *("batch_id", "partition", "offset")))
    return default_scorer(spark, data_dir)(current.select("message_id", "text")).select("message_id", "classes")


def landed_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The folder to stream a table from and the pattern of its files.

    A table may be a folder of part files or a single file.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(data_dir, name), "*.parquet"
    return data_dir, f"{name}.parquet"


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.read_topic_stream(spark, *landed_files(spark, data_dir, "topic_records"))


def store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.read_store_stream(spark, *landed_files(spark, data_dir, "scored_messages"))


def run_ingest(spark: SparkSession, records: DataFrame, scorer, name: str, sink: ingest.Sink | None = None) -> tuple[str, str]:
    """Run the ingest until the available records are processed; return store and quarantine paths."""
    root = fresh_dir(spark, name)
    store_path, quarantine_path = f"{root}/store", f"{root}/quarantine"
    query = ingest.ingest_stream(records, scorer, store_path, quarantine_path, f"{root}/checkpoint", sink=sink)
    query.awaitTermination()
    return store_path, quarantine_path


def ingest_message_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store_path, _ = run_ingest(spark, topic_stream(spark, data_dir), default_scorer(spark, data_dir), "ingest")
    return ingest.read_ingested_store(spark, store_path)


def latest_logit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic record's latest logged scoring, written once so every micro-batch joins a table."""
    labels = scoring.label_order(read_table(spark, data_dir, "label_set"))
    latest = scoring.latest_scoring(read_table(spark, data_dir, "message_logits"), labels)
    path = fresh_dir(spark, "latest-scores")
    latest.write.parquet(path)
    return spark.read.parquet(path)


def ingest_scored_by_logits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = ingest.logged_logits_scorer(latest_logit_scores(spark, data_dir))
    store_path, _ = run_ingest(spark, topic_stream(spark, data_dir), scorer, "ingest-logits")
    return ingest.read_ingested_store(spark, store_path)


def backlog_rows(records: DataFrame, scorer) -> DataFrame:
    """Store rows the ingest makes from a whole backlog at once (batch form of the stream).

    The newest records are found by their places alone, so texts are shuffled once, by the key that logged scores have too.
    """
    # A record landed twice has one place, so its copies need not be dropped to find the newest.
    places = accepted_records(conform_with_arrival(flatten_message(parse_payload(decode_envelope(records)))))
    newest = ingest.newest_records(places.select("message_id", *RECORD_KEY, "timestamp")).select(*RECORD_KEY)
    accepted = accepted_records(conform_with_arrival(decode_envelopes(records)))
    return scorer(accepted.join(newest, list(RECORD_KEY), "left_semi")).select(*MESSAGE_COLUMNS)


def merge_backlog(store: DataFrame, backlog: DataFrame) -> DataFrame:
    """Upsert backlog rows into the newest versions of a store: for an id in both, the backlog row wins whole.

    ``store`` may hold many versions of a message; they are resolved in the same aggregation.
    """
    versions = store.select(*MESSAGE_COLUMNS, "batch_id", F.lit(0).alias("_source")).unionByName(
        backlog.select(*MESSAGE_COLUMNS, F.lit(None).cast("long").alias("batch_id"), F.lit(1).alias("_source"))
    )
    return latest_per_key(versions, "message_id", ["_source", *VERSION_ORDER]).select(*MESSAGE_COLUMNS)


def merge_backlog_into_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = scoring.label_order(read_table(spark, data_dir, "label_set"))
    scorer = ingest.logged_logits_scorer(scoring.latest_scoring(read_table(spark, data_dir, "message_logits"), labels))
    backlog = backlog_rows(read_table(spark, data_dir, "topic_records"), scorer)
    return compact(merge_backlog(scan_messages(spark, data_dir), backlog), fresh_dir(spark, "merged-store"))


def merge_backlog_and_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog, republish the summaries, and return the points of the daily trend that moved."""
    before = time_series(current_messages(spark, data_dir, ("created_at", "classes")))
    publish_current(spark, merge_backlog_into_store_job(spark, data_dir), published_root(spark, data_dir), in_own_files=True)
    after = published_summaries(spark, published_root(spark, data_dir))["time_series"]
    none = F.lit(0).cast("long")
    sides = before.select("created_at", "class", F.col("cnt").alias("cnt_before"), none.alias("cnt_after")).unionByName(
        after.select("created_at", "class", none.alias("cnt_before"), F.col("cnt").alias("cnt_after"))
    )
    points = sides.groupBy("created_at", "class").agg(F.sum("cnt_before").alias("cnt_before"), F.sum("cnt_after").alias("cnt_after"))
    return points.where("cnt_before != cnt_after")


def upsert_batches(store_rows: DataFrame, path: str, checkpoint: str, buckets: int = 16) -> str:
    """Apply streamed store rows batch by batch to the bucketed store in ``path``; return its table's name."""
    spark = store_rows.sparkSession
    claim_folder(spark, path, checkpoint)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in store_rows.schema)
    name = open_bucketed_store(spark, path, schema, buckets)
    query = (
        store_rows.writeStream.foreachBatch(lambda batch, epoch: upsert_batch(batch, name, epoch, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return name


def upsert_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the store's batches into a keyed table: one row per message id."""
    root = fresh_dir(spark, "upsert")
    name = upsert_batches(store_stream(spark, data_dir), f"{root}/store", f"{root}/checkpoint")
    return compact(current_of_bucketed(spark, name).select(*MESSAGE_COLUMNS), f"{root}/table")


def stream_class_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "live-class-stats")
    live.stream_class_stats(store_stream(spark, data_dir), f"{root}/totals", f"{root}/checkpoint").awaitTermination()
    return live.latest_totals(spark, f"{root}/totals", "class STRING, cnt BIGINT")


def stream_hourly_class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "live-hourly")
    live.stream_hourly_class_counts(store_stream(spark, data_dir), f"{root}/totals", f"{root}/checkpoint").awaitTermination()
    return live.hourly_counts_table(live.latest_totals(spark, f"{root}/totals", "hour_micros BIGINT, class STRING, cnt BIGINT"))


def stream_reject_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "live-rejects")
    live.stream_reject_counts(
        topic_stream(spark, data_dir), f"{root}/counts", f"{root}/quarantine", f"{root}/checkpoint"
    ).awaitTermination()
    return live.latest_totals(spark, f"{root}/counts", live.REJECT_COUNTS_SCHEMA)


def stream_refresh_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "live-refresh")
    live.stream_refresh_summaries(store_stream(spark, data_dir), f"{root}/seen", f"{root}/tables", f"{root}/checkpoint").awaitTermination()
    return live.published_counts(spark, f"{root}/tables")


def stream_watermarked_window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "live-watermark")
    live.stream_watermarked_window_counts(store_stream(spark, data_dir), f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema("window_start TIMESTAMP, window_end TIMESTAMP, class STRING, cnt BIGINT").parquet(f"{root}/counts")




# Reference SQL (DuckDB) for the store-writing jobs.
MERGED_STORE_SQL = ingest.INGESTED_BY_LOGITS_SQL.replace(
    "SELECT * FROM ingested",
    """, current_messages AS (
  SELECT * FROM scored_messages
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY batch_id DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT * FROM ingested
UNION ALL
SELECT message_id, user_id, text, product_category, classes, created_at, "partition", "offset"
FROM current_messages WHERE message_id NOT IN (SELECT message_id FROM ingested)""",
)
UPSERTED_MESSAGES_SQL = """
SELECT message_id, user_id, text, product_category, classes, created_at, "partition", "offset"
FROM scored_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY batch_id DESC, "partition" DESC, "offset" DESC) = 1
"""
HOURLY_CLASS_COUNTS_SQL = with_summary_ctes(
    "SELECT date_trunc('hour', created_at) AS window_start, class, count(*) AS cnt FROM top_class "
    "WHERE created_at IS NOT NULL GROUP BY 1, 2"
)
STREAM_REJECT_COUNTS_SQL = REJECT_REASON_COUNTS_SQL.replace(
    'SELECT "partition", coalesce(reject_reason, \'accepted\') AS outcome, count(*) AS records FROM conformed GROUP BY 1, 2',
    "SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*) AS records FROM conformed GROUP BY 1",
)
SUMMARY_ROW_COUNTS_SQL = with_summary_ctes(
    """SELECT 'time_series' AS table_name, count(*) AS row_count
   FROM (SELECT DISTINCT CAST(timezone('UTC', created_at) AS DATE), class FROM top_class) t
UNION ALL SELECT 'class_stats', count(DISTINCT class) FROM top_class
UNION ALL SELECT 'avg_probs', count(DISTINCT class) FROM exploded WHERE pred IS NOT NULL
UNION ALL SELECT 'day_stats', count(*) FROM (SELECT DISTINCT strftime(timezone('UTC', created_at), '%H:%M') FROM top_class) d
UNION ALL SELECT 'product_category_stats', count(*)
   FROM (SELECT DISTINCT product_category, class FROM top_class WHERE class <> 'non-toxic') p"""
)
