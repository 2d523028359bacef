"""Jobs over the message store's version history and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import known_scores, revisions
from vigil.plans.summaries import current_messages
from vigil.sources.tables import scan_messages

# Incremental exports start after this micro-batch unless told otherwise.
DEFAULT_SINCE_BATCH = 60000


def changed_messages_since_job(spark: SparkSession, data_dir: str, since_batch: int = DEFAULT_SINCE_BATCH) -> DataFrame:
    return revisions.changed_messages_since(scan_messages(spark, data_dir), since_batch)


def rescore_queue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.rescore_queue(current_messages(spark, data_dir, ("text", "created_at", "classes")))


def score_map_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.score_map_audit(current_messages(spark, data_dir, ("classes",)))


def message_revision_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.message_revision_history(scan_messages(spark, data_dir))


def class_transition_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.class_transition_matrix(revisions.message_revision_history(scan_messages(spark, data_dir)))


def kpi_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.kpi_history(scan_messages(spark, data_dir).select("message_id", "classes", "batch_id", "partition", "offset"))


def inconsistent_text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return known_scores.inconsistent_text_scores(
        scan_messages(spark, data_dir).select("message_id", "text", "classes", "partition", "offset")
    )
