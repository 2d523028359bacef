"""Long form, ranking and top class of the probability maps.

Every step works within one row: a message's classes are one map, so the
ranking is an array sort, not a window over a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.scores import is_scored, ranked_entries, top_entry
from vigil.operators.current import CURRENT_MESSAGES_SQL

DEFAULT_KEEP = ("message_id", "product_category", "created_at")


def explode_scores(current: DataFrame, keep=DEFAULT_KEEP) -> DataFrame:
    """One row per map entry: ``*keep, class, pred``; null or empty maps give none."""
    return current.select(*keep, F.explode("classes").alias("class", "pred"))


def rank_classes(current: DataFrame) -> DataFrame:
    """Number every message's classes from 1 by falling probability."""
    ranked = current.select("message_id", F.posexplode(ranked_entries(F.col("classes"))).alias("pos", "entry"))
    return ranked.select(
        "message_id",
        F.col("entry.class").alias("class"),
        F.col("entry.pred").alias("pred"),
        (F.col("pos") + 1).cast("int").alias("class_rating"),
    )


def with_top_class(current: DataFrame) -> DataFrame:
    """Scored messages only, with their top ``class`` and its ``pred`` added."""
    best = top_entry(F.col("classes"))
    return (
        current.where(is_scored(F.col("classes")))
        .withColumn("_top", best)
        .withColumn("class", F.col("_top.class"))
        .withColumn("pred", F.col("_top.pred"))
        .drop("_top")
    )


def top_class(current: DataFrame) -> DataFrame:
    """The winning class of every scored message, with its probability."""
    return with_top_class(current).select("message_id", "product_category", "created_at", "class", "pred")


def with_summary_ctes(body: str) -> str:
    """Prefix reference SQL with the shared current, exploded and top-class views."""
    return f"""
WITH current_messages AS ({CURRENT_MESSAGES_SQL}),
entries AS (
  SELECT message_id, user_id, product_category, created_at, classes, unnest(map_entries(classes)) AS e
  FROM current_messages
),
exploded AS (
  SELECT message_id, user_id, product_category, created_at, classes, e.key AS class, e.value AS pred FROM entries
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY pred DESC NULLS LAST, class) AS class_rating
  FROM exploded
),
top_class AS (
  SELECT message_id, user_id, product_category, created_at, classes, class, pred FROM ranked WHERE class_rating = 1
)
{body}
"""


# Reference SQL (DuckDB) for each operator of this module.
EXPLODE_SCORES_SQL = with_summary_ctes(
    "SELECT message_id, product_category, created_at, class, pred FROM exploded"
)
RANK_CLASSES_SQL = with_summary_ctes(
    "SELECT message_id, class, pred, CAST(class_rating AS INTEGER) AS class_rating FROM ranked"
)
TOP_CLASS_SQL = with_summary_ctes(
    "SELECT message_id, product_category, created_at, class, pred FROM top_class"
)
