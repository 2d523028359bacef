"""Jobs that repair, resend, export and erase messages, and that shrink the store or undo batches of it.

The data folder is only read; changed tables go to new folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import access, batches, erasure, remote, revisions, scoring
from vigil.operators.envelopes import decode_envelopes, encode_envelopes, quarantine_rejects
from vigil.operators.users import top_toxic_users, user_toxicity_summary
from vigil.plans.live import default_scorer, run_ingest, topic_stream
from vigil.plans.summaries import current_messages, published_root, refresh_summaries
from vigil.session import data_run_dir, fresh_dir
from vigil.sources.store import remove_own_folder
from vigil.sources.tables import publish_table, publish_without, read_table, scan_messages, table_path
from vigil.streaming.ingest import KEYED_COLUMNS, KeyedTable, keyed_files
from vigil.streaming.replay import replay_quarantined_records


def ingest_scored_by_endpoint_job(spark: SparkSession, data_dir: str, table: KeyedTable | None = None) -> DataFrame:
    """Ingest the topic into a keyed message table and return what that holds.

    Scores are the endpoint's logged answers; failed calls are tried again.
    ``table`` may be in any system that has a Spark connector; by default it is a new folder.
    """
    table = table or keyed_files(fresh_dir(spark, "keyed-messages"))
    scorer = remote.endpoint_scorer(read_table(spark, data_dir, "score_responses"))
    run_ingest(spark, topic_stream(spark, data_dir), scorer, "ingest-endpoint", table.write)
    return table.read(spark)


def repair_keyed_table(spark: SparkSession, damaged: DataFrame, data_dir: str, path: str) -> DataFrame:
    """Write a sound copy of a keyed message table to the new folder ``path``; return the messages that were wrong.

    The copy holds the newest stored version of every message.
    """
    current_messages(spark, data_dir).select(*KEYED_COLUMNS).write.parquet(path)
    return revisions.changed_values(damaged, spark.read.parquet(path))


def replay_quarantined_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, then repair what it rejected; one row per quarantined record."""
    scorer = default_scorer(spark, data_dir)
    store_path, quarantine_path = run_ingest(spark, topic_stream(spark, data_dir), scorer, "ingest-replay")
    return replay_quarantined_records(spark, store_path, quarantine_path, scorer)


def republish_unscored_messages_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Send messages without a usable score to a topic sink, by default a new folder of landed records."""
    current = current_messages(spark, data_dir)
    records = encode_envelopes(current.where(revisions.rescore_reason(F.col("classes")).isNotNull()))
    options = options or {"path": fresh_dir(spark, "republished")}
    records.write.format(fmt).options(**options).save()
    return spark.read.format(fmt).schema(records.schema).options(**options).load() if fmt == "parquet" else records


def erase_users(spark: SparkSession, data_dir: str, users: DataFrame, target_dir: str) -> DataFrame:
    """Write the store, the topic and the quarantine without ``users``, and republish the summaries.

    ``target_dir`` becomes a data folder of its own. A quarantine published for ``data_dir``
    loses the erased payloads too, and the lists of what to erase are removed
    at the end. Returns what went per user.
    """
    store, topic = scan_messages(spark, data_dir), read_table(spark, data_dir, "topic_records")
    columns = ("message_id", "user_id", "partition", "offset")
    records = store.select(F.lit("store").alias("source"), *columns).unionByName(
        decode_envelopes(topic).select(F.lit("topic").alias("source"), *columns)
    )
    work = fresh_dir(spark, "erasure")
    # Both tables are read and the topic is parsed once to find the records; the given users' own ones lie apart.
    records = erasure.with_given(records, users)
    records.write.partitionBy("given").parquet(f"{work}/records")
    records = spark.read.schema(records.schema).parquet(f"{work}/records")
    erasure.owned_messages(records).write.parquet(f"{work}/owned")
    owned = spark.read.parquet(f"{work}/owned")
    erasure.records_to_erase(records, owned).write.parquet(f"{work}/erased")
    erased = spark.read.parquet(f"{work}/erased")
    for source, name, table in (("store", "scored_messages", store), ("topic", "topic_records", topic)):
        gone = erased.where(F.col("source") == source)
        table.join(gone, ["partition", "offset"], "left_anti").select(*table.columns).write.parquet(table_path(target_dir, name))
    publish_table(quarantine_rejects(read_table(spark, target_dir, "topic_records")), data_run_dir(spark, target_dir, "quarantine"))
    publish_without(spark, data_run_dir(spark, data_dir, "quarantine"), erased.where("source = 'topic'"), ["partition", "offset"])
    refresh_summaries(spark, scan_messages(spark, target_dir), published_root(spark, target_dir))
    report = fresh_dir(spark, "erasure-report")
    erasure.erasure_report(users, owned, erased).write.parquet(report)
    remove_own_folder(spark, work)
    return spark.read.parquet(report)


def erase_user_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the accounts with the most toxic messages."""
    path = fresh_dir(spark, "erased-users")
    toxic_accounts(spark, data_dir).write.parquet(path)
    return erase_users(spark, data_dir, spark.read.parquet(path), fresh_dir(spark, "without-erased"))


def toxic_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts with the most toxic messages."""
    return top_toxic_users(user_toxicity_summary(current_messages(spark, data_dir, ("user_id", "created_at", "classes")))).select("user_id")


def export_accounts(spark: SparkSession, data_dir: str, users: DataFrame, path: str) -> DataFrame:
    """Write all that the service holds on ``users`` to the new folder ``path``, each account in a folder of its own."""
    work = fresh_dir(spark, "export")
    users.select("user_id").where("user_id is not null").distinct().write.parquet(f"{work}/users")
    users = spark.read.parquet(f"{work}/users")
    access.account_records(users, read_table(spark, data_dir, "topic_records")).write.parquet(f"{work}/records")
    logits, responses, labels = (read_table(spark, data_dir, name) for name in ("message_logits", "score_responses", "label_set"))
    landed = spark.read.parquet(f"{work}/records")
    items = access.account_items(users, scan_messages(spark, data_dir), landed, logits, responses, scoring.label_order(labels))
    # Rebalancing gathers an account's rows in few files, and splits an account that is too large for one task.
    items.withColumn("account", F.col("user_id")).hint("rebalance", "account").write.partitionBy("account").parquet(path)
    remove_own_folder(spark, work)
    return spark.read.schema(items.schema).parquet(path).select(*items.columns)


def export_user_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand over everything held on the accounts with the most toxic messages."""
    return export_accounts(spark, data_dir, toxic_accounts(spark, data_dir), fresh_dir(spark, "exported-accounts"))


def compact_message_store_job(spark: SparkSession, data_dir: str, keep_from: int = 60000, path: str | None = None) -> DataFrame:
    """Publish the store without repeated and outdated records; states from batch ``keep_from`` on stay readable.

    It replaces the store published at ``path`` in one switch. By default that is the run's folder for the data in ``data_dir``.
    """
    return publish_table(batches.compact_store(scan_messages(spark, data_dir), keep_from), path or data_run_dir(spark, data_dir, "store"))


def roll_back_batches(spark: SparkSession, data_dir: str, first_batch: int, last_batch: int, target_dir: str) -> DataFrame:
    """Write the store as if the batches from ``first_batch`` to ``last_batch`` had never been written.

    ``target_dir`` becomes a data folder of its own, with the undone records beside
    the store as ``undone_messages``; its summaries are published. Returns what became of every message concerned.
    """
    store, undone = scan_messages(spark, data_dir), batches.in_batches(first_batch, last_batch)
    store.where(~undone).write.parquet(table_path(target_dir, "scored_messages"))
    store.where(undone).write.parquet(table_path(target_dir, "undone_messages"))
    refresh_summaries(spark, scan_messages(spark, target_dir), published_root(spark, target_dir))
    return batches.rollback_report(store.select("message_id", "classes", "batch_id", "partition", "offset"), first_batch, last_batch)


def roll_back_batches_job(spark: SparkSession, data_dir: str, first_batch: int = 40000, last_batch: int = 45000) -> DataFrame:
    """Undo a range of batches, such as those of a faulty scorer release."""
    return roll_back_batches(spark, data_dir, first_batch, last_batch, fresh_dir(spark, "rolled-back"))
