"""Batch jobs over the landed topic backlog: decode, validate, quarantine and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import envelopes
from vigil.session import data_run_dir
from vigil.sources.tables import publish_table, read_table, scan_messages


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def decode_envelopes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.decode_envelopes(topic_records(spark, data_dir))


def conform_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.conform_messages(envelopes.decode_envelopes(topic_records(spark, data_dir)))


def quarantine_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the backlog's rejected records; accepted ones are not written here."""
    rejects = envelopes.quarantine_rejects(topic_records(spark, data_dir))
    return publish_table(rejects, data_run_dir(spark, data_dir, "quarantine"))


def reject_reason_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.reject_reason_counts(conform_messages_job(spark, data_dir))


def partition_offset_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.partition_offset_audit(topic_records(spark, data_dir))


def replay_duplicate_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.replay_duplicate_audit(topic_records(spark, data_dir), scan_messages(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = envelopes.decode_envelopes(topic_records(spark, data_dir))
    return envelopes.late_arrival_report(envelopes.conform_with_arrival(decoded))


def arrival_rate_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.arrival_rate_by_hour(topic_records(spark, data_dir))
