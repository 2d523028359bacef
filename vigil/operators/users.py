"""Account-level moderation: per-user totals, watch lists, bursts, sessions, heavy posters.

One account (a bot, a spammer) may hold a large share of all messages.
Per-user totals are two-phase aggregates, so such an account is collapsed
map-side; sessions are built per user and hour before a user's partial
sessions are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.times import utc_date
from vigil.operators.classes import with_summary_ctes, with_top_class
from vigil.operators.summaries import is_clean


def _toxic() -> F.Column:
    return ~is_clean(F.col("class"))


def user_toxicity_summary(current: DataFrame) -> DataFrame:
    """Per user: messages, toxic messages, activity span and most frequent toxic class."""
    per_class = (
        with_top_class(current)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "class")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    toxic_class = ~is_clean(F.col("class"))
    # Most frequent toxic class: smallest (-count, class) among toxic classes.
    rank_key = F.when(toxic_class, F.struct((-F.col("n")).alias("neg"), F.col("class").alias("name")))
    return per_class.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("messages"),
        F.coalesce(F.sum(F.when(toxic_class, F.col("n"))), F.lit(0)).cast("long").alias("toxic"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min(rank_key)["name"].alias("main_toxic_class"),
    )


def top_toxic_users(summary: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most toxic messages, ties by user id; ranked 1..k.

    ``orderBy`` + ``limit`` plans as a per-partition top-k and a final merge.
    """
    top = summary.where(F.col("toxic") > 0).orderBy(F.col("toxic").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("toxic").desc(), F.col("user_id").asc())).cast("int")
    )
    return ranked.select("rank", "user_id", "toxic", "messages")


def repeat_offenders(current: DataFrame, min_toxic: int = 3) -> DataFrame:
    """Users with at least ``min_toxic`` toxic messages on one UTC day."""
    daily = (
        with_top_class(current)
        .where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("user_id", utc_date(F.col("created_at")).alias("date"))
        .agg(F.count_if(_toxic()).alias("toxic"), F.count(F.lit(1)).alias("messages"))
    )
    return daily.where(F.col("toxic") >= min_toxic)


def user_posting_sessions(current: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Posting sessions: a new one starts where the silence exceeds ``gap_minutes``.

    Sessions are first built within each hour of a user, then joined where the
    silence across the hour's border is short enough. So one account's messages
    are spread over many tasks, and only its partial sessions meet in one.
    """
    gap = f"{gap_minutes} minutes"  # windows that touch are merged, so a silence of exactly the gap doesn't split
    timed = with_top_class(current).where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    hour = F.floor(F.unix_micros("created_at") / 3_600_000_000)
    partial = timed.groupBy("user_id", hour.alias("hour"), F.session_window("created_at", gap).alias("session")).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(_toxic()).alias("toxic"),
    )
    order = Window.partitionBy("user_id").orderBy("session_start")
    silence = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(order))
    numbered = partial.withColumn("_new", F.coalesce(silence > gap_minutes * 60_000_000, F.lit(True)).cast("int")).withColumn(
        "_session", F.sum("_new").over(order)
    )
    sessions = numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.sum("toxic").alias("toxic"),
    )
    return sessions.drop("_session")


def approx_daily_active_users(current: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact messages and HLL-sketch distinct users per UTC day (scored or not).

    The DataSketches HLL sketch keeps exact coupons while a day is small and
    switches to registers as it grows; ``lg_config_k`` 14 gives about 0.8%
    standard error. Sketches are merged across partitions, never the ids.
    """
    return (
        current.where(F.col("created_at").isNotNull())
        .groupBy(utc_date(F.col("created_at")).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id")), lg_config_k)).alias("users"),
        )
    )


def approx_heavy_users(current: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all current messages.

    Counts are exact two-phase aggregates, which meets any error bound; the
    total is one scalar brought to the driver to form the threshold.
    """
    total = current.count()
    per_user = current.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    return per_user.where(F.col("messages") >= F.lit(share * total))


# Reference SQL (DuckDB) for the account reports.
_USER_SUMMARY = """
user_summary AS (
  SELECT user_id, count(*) AS messages, count(*) FILTER (WHERE class <> 'non-toxic') AS toxic,
         min(created_at) AS first_at, max(created_at) AS last_at,
         (SELECT c.class FROM top_class c WHERE c.user_id = t.user_id AND c.class <> 'non-toxic'
          GROUP BY c.class ORDER BY count(*) DESC, c.class LIMIT 1) AS main_toxic_class
  FROM top_class t WHERE user_id IS NOT NULL GROUP BY user_id
)
"""
USER_TOXICITY_SUMMARY_SQL = with_summary_ctes(f", {_USER_SUMMARY} SELECT * FROM user_summary")
TOP_TOXIC_USERS_SQL = with_summary_ctes(
    f", {_USER_SUMMARY} SELECT CAST(row_number() OVER (ORDER BY toxic DESC, user_id) AS INTEGER) AS rank, "
    "user_id, toxic, messages FROM user_summary WHERE toxic > 0 ORDER BY toxic DESC, user_id LIMIT 100"
)
REPEAT_OFFENDERS_SQL = with_summary_ctes(
    "SELECT * FROM (SELECT user_id, CAST(timezone('UTC', created_at) AS DATE) AS date, "
    "count(*) FILTER (WHERE class <> 'non-toxic') AS toxic, count(*) AS messages FROM top_class "
    "WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2) d WHERE toxic >= 3"
)
USER_POSTING_SESSIONS_SQL = with_summary_ctes(
    """SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS messages,
       count(*) FILTER (WHERE class <> 'non-toxic') AS toxic
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(created_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session_no
      FROM (SELECT *, lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS prev
            FROM top_class WHERE user_id IS NOT NULL AND created_at IS NOT NULL) p) s
GROUP BY user_id, session_no"""
)
