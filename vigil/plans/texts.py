"""Jobs over message texts: copy campaigns, coordinated accounts, near copies, category names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import duplicates, markers, precedents, trends
from vigil.plans.summaries import current_messages
from vigil.session import fresh_dir


def duplicate_text_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.duplicate_text_campaigns(current_messages(spark, data_dir, ("user_id", "text", "created_at", "classes")))


def coordinated_posting_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.coordinated_posting_groups(current_messages(spark, data_dir, ("user_id", "text")))


def near_duplicate_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.near_duplicate_texts(current_messages(spark, data_dir, ("text",)))


def category_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.category_name_variants(current_messages(spark, data_dir, ("product_category",)))


def merged_category_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.merged_category_stats(current_messages(spark, data_dir, ("product_category", "classes")))


def class_marker_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return markers.class_marker_words(current_messages(spark, data_dir, ("text", "classes")))


def review_precedents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every message in the review queue, the five most similar texts and how they were judged."""
    queue = trends.review_queue_top_k(current_messages(spark, data_dir, ("product_category", "created_at", "classes")))
    return precedents.review_precedents(current_messages(spark, data_dir, ("text", "classes")), queue, fresh_dir(spark, "precedents"))
