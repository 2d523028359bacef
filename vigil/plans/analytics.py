"""Trend, distribution and account jobs over the current messages of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import trends, users
from vigil.plans.summaries import current_messages, summary_input

USER_COLUMNS = ("user_id", "created_at", "classes")


def category_daily_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_daily_trend(summary_input(spark, data_dir))


def category_toxicity_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_toxicity_rate(current_messages(spark, data_dir, ("product_category", "classes")))


def monthly_class_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_class_trend(current_messages(spark, data_dir, ("created_at", "classes")))


def monthly_avg_probs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_avg_probs(current_messages(spark, data_dir, ("created_at", "classes")))


def weekday_hour_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekday_hour_profile(current_messages(spark, data_dir, ("created_at", "classes")))


def rolling_toxic_share_7d_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_toxic_share_7d(current_messages(spark, data_dir, ("created_at", "classes")))


def text_length_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.text_length_toxicity(current_messages(spark, data_dir, ("text", "classes")))


def script_mix_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.script_mix_by_class(current_messages(spark, data_dir, ("text", "classes")))


def confidence_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.confidence_histogram(current_messages(spark, data_dir, ("classes",)))


def runner_up_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.runner_up_classes(current_messages(spark, data_dir, ("classes",)))


def review_queue_top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.review_queue_top_k(current_messages(spark, data_dir, ("product_category", "classes")))


def approx_toxicity_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_toxicity_quantiles(current_messages(spark, data_dir, ("product_category", "classes")))


def user_toxicity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_toxicity_summary(current_messages(spark, data_dir, USER_COLUMNS))


def top_toxic_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.top_toxic_users(users.user_toxicity_summary(current_messages(spark, data_dir, USER_COLUMNS)))


def repeat_offenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.repeat_offenders(current_messages(spark, data_dir, USER_COLUMNS))


def user_posting_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_posting_sessions(current_messages(spark, data_dir, USER_COLUMNS))


def approx_daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.approx_daily_active_users(current_messages(spark, data_dir, ("user_id", "created_at")))


def approx_heavy_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.approx_heavy_users(current_messages(spark, data_dir, ("user_id",)))




def category_spike_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_spike_alerts(summary_input(spark, data_dir))
