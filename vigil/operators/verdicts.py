"""Per-message moderation verdicts under the two pass rules.

The summaries pass a message when its top class is non-toxic. Users are
told instead that a message passes when its toxicity is at most 30%, that
is when its non-toxic probability is at least 0.70. Both are computed here
so that the cases where they differ can be reviewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.scores import clean_probability, passes_threshold
from vigil.functions.times import utc_minute_of_day
from vigil.operators.classes import with_summary_ctes, with_top_class
from vigil.operators.current import CURRENT_MESSAGES_SQL
from vigil.operators.summaries import is_clean

PASS_THRESHOLD = 0.7


def toxic_messages(top: DataFrame) -> DataFrame:
    """Messages whose top class is not non-toxic; rank first, then filter."""
    return top.where(~is_clean(F.col("class")))


def moderation_flag(top: DataFrame) -> DataFrame:
    """Add ``is_ok``: 1 when the top class is non-toxic, else 0."""
    return top.withColumn("is_ok", is_clean(F.col("class")).cast("int"))


def minute_of_day(df: DataFrame) -> DataFrame:
    """Add ``time``: the UTC ``HH:mm`` of ``created_at``, seconds dropped."""
    return df.withColumn("time", utc_minute_of_day(F.col("created_at")))


def threshold_verdict(current: DataFrame, min_clean: float = PASS_THRESHOLD) -> DataFrame:
    """Every current message, scored or not, with the stated pass rule's verdict."""
    return current.select("message_id", passes_threshold(F.col("classes"), min_clean).alias("passed"))


def message_verdicts(current: DataFrame, min_clean: float = PASS_THRESHOLD) -> DataFrame:
    """Top class, top-class flag, minute of day and threshold verdict per scored message."""
    return with_top_class(current).select(
        "message_id",
        "class",
        "pred",
        is_clean(F.col("class")).cast("int").alias("is_ok"),
        utc_minute_of_day(F.col("created_at")).alias("time"),
        passes_threshold(F.col("classes"), min_clean).alias("passed_threshold"),
    )


def pass_rule_disagreements(current: DataFrame, min_clean: float = PASS_THRESHOLD) -> DataFrame:
    """Messages whose top-class verdict and threshold verdict differ."""
    scored = with_top_class(current).select(
        "message_id",
        "class",
        clean_probability(F.col("classes")).alias("p_non_toxic"),
        is_clean(F.col("class")).alias("passed_top"),
        passes_threshold(F.col("classes"), min_clean).alias("passed_threshold"),
    )
    return scored.where(F.col("passed_threshold").isNotNull() & (F.col("passed_threshold") != F.col("passed_top")))


_THRESHOLD = "CASE WHEN classes['non-toxic'] IS NULL THEN NULL WHEN isnan(classes['non-toxic']) THEN false ELSE classes['non-toxic'] >= CAST(0.7 AS DOUBLE) END"

# Reference SQL (DuckDB) for the verdicts.
THRESHOLD_VERDICT_SQL = f"""
WITH current_messages AS ({CURRENT_MESSAGES_SQL})
SELECT message_id, {_THRESHOLD} AS passed FROM current_messages
"""
MESSAGE_VERDICTS_SQL = with_summary_ctes(
    f"SELECT message_id, class, pred, CAST(CASE WHEN class = 'non-toxic' THEN 1 ELSE 0 END AS INTEGER) AS is_ok, "
    f"strftime(timezone('UTC', created_at), '%H:%M') AS time, {_THRESHOLD} AS passed_threshold FROM top_class"
)
PASS_RULE_DISAGREEMENTS_SQL = with_summary_ctes(
    f"SELECT * FROM (SELECT message_id, class, classes['non-toxic'] AS p_non_toxic, "
    f"class = 'non-toxic' AS passed_top, {_THRESHOLD} AS passed_threshold FROM top_class) v "
    f"WHERE passed_threshold IS NOT NULL AND passed_threshold <> passed_top"
)
