"""Jobs over scoring logs: logged logits and the remote endpoint's responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import scoring
from vigil.sources.tables import read_table


def labels(spark: SparkSession, data_dir: str) -> list[str]:
    return scoring.label_order(read_table(spark, data_dir, "label_set"))


def class_probabilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.class_probabilities(read_table(spark, data_dir, "message_logits"), labels(spark, data_dir))


def predict_from_logits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.predict_from_logits(read_table(spark, data_dir, "message_logits"), labels(spark, data_dir))


def parse_score_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.parse_score_responses(read_table(spark, data_dir, "score_responses"))


def scoring_error_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scoring_error_summary(read_table(spark, data_dir, "score_responses"))


def score_latency_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_latency_profile(read_table(spark, data_dir, "score_responses"))


def scorer_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scorer_agreement(
        read_table(spark, data_dir, "message_logits"), read_table(spark, data_dir, "score_responses"), labels(spark, data_dir)
    )
