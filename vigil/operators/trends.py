"""Trend and distribution reports over the current scored messages.

All of them group by small keys (dates, months, buckets, classes) after the
row-local top-class step, so each is one two-phase aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.scores import ranked_entries
from vigil.functions.text import length_bucket, script_of
from vigil.functions.times import iso_weekday, utc_date, utc_hour_of_day, utc_month
from vigil.operators.classes import explode_scores, with_summary_ctes, with_top_class
from vigil.operators.summaries import is_clean


def _toxic() -> F.Column:
    return ~is_clean(F.col("class"))


def category_daily_trend(current: DataFrame) -> DataFrame:
    """Messages per UTC date, product category (as stored) and top class."""
    return (
        with_top_class(current)
        .groupBy(utc_date(F.col("created_at")).alias("date"), "product_category", "class")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def category_toxicity_rate(current: DataFrame) -> DataFrame:
    """Scored and toxic messages per product category, with the toxic share."""
    counts = with_top_class(current).groupBy("product_category").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(_toxic()).alias("toxic")
    )
    return counts.withColumn("toxic_rate", F.col("toxic") / F.col("messages"))


def monthly_class_trend(current: DataFrame) -> DataFrame:
    """Messages per UTC month (its first day) and top class."""
    return (
        with_top_class(current)
        .groupBy(utc_month(F.col("created_at")).alias("month"), "class")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def monthly_avg_probs(current: DataFrame) -> DataFrame:
    """Mean probability of every class per UTC month, over all scored messages."""
    return (
        explode_scores(current, keep=("message_id", "created_at"))
        .where(F.col("pred").isNotNull())
        .groupBy(utc_month(F.col("created_at")).alias("month"), "class")
        .agg(F.avg("pred").alias("avg_prob"))
    )


def weekday_hour_profile(current: DataFrame) -> DataFrame:
    """Passed and failed messages per UTC weekday (1 = Monday) and hour."""
    timed = with_top_class(current).where(F.col("created_at").isNotNull())
    return timed.groupBy(
        iso_weekday(utc_date(F.col("created_at"))).alias("weekday"),
        utc_hour_of_day(F.col("created_at")).alias("hour"),
    ).agg(F.count_if(~_toxic()).alias("normal"), F.count_if(_toxic()).alias("toxic"))


def rolling_toxic_share_7d(current: DataFrame) -> DataFrame:
    """Seven-calendar-day rolling counts and toxic share, one row per day with messages.

    The window runs over the daily totals (one row per day), ordered by the
    day number, so missing days are still counted as calendar days.
    """
    daily = (
        with_top_class(current)
        .where(F.col("created_at").isNotNull())
        .groupBy(utc_date(F.col("created_at")).alias("date"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(_toxic()).alias("toxic"))
    )
    week = Window.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    rolled = daily.select(
        "date",
        F.sum("messages").over(week).cast("long").alias("messages_7d"),
        F.sum("toxic").over(week).cast("long").alias("toxic_7d"),
    )
    return rolled.withColumn("share", F.col("toxic_7d") / F.col("messages_7d"))


def text_length_toxicity(current: DataFrame) -> DataFrame:
    """Messages per text-length bucket and top class."""
    return (
        with_top_class(current)
        .groupBy(length_bucket(F.col("text")).alias("bucket"), "class")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def script_mix_by_class(current: DataFrame) -> DataFrame:
    """Messages per top class and script (cyrillic, latin, mixed, none)."""
    return (
        with_top_class(current)
        .groupBy("class", script_of(F.col("text")).alias("script"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def confidence_bin(pred: F.Column) -> F.Column:
    """Tenth of the winning probability; 1.0 falls in bin 9; NaN or null gives null."""
    return (
        F.when(pred.isNull() | F.isnan(pred), F.lit(None).cast("int"))
        .when(pred == 1.0, F.lit(9))
        .otherwise((pred * 10).cast("int"))
    )


def confidence_histogram(current: DataFrame) -> DataFrame:
    """Messages per top class and tenth of its probability."""
    return (
        with_top_class(current)
        .groupBy("class", confidence_bin(F.col("pred")).alias("bin"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def runner_up_classes(current: DataFrame) -> DataFrame:
    """Messages per (top class, second class), for maps with at least two entries."""
    ranked = current.where(F.size("classes") >= 2).select(ranked_entries(F.col("classes")).alias("r"))
    return ranked.groupBy(
        F.col("r")[0]["class"].alias("top_class"), F.col("r")[1]["class"].alias("runner_up")
    ).agg(F.count(F.lit(1)).alias("messages"))


def toxicity(classes: F.Column) -> F.Column:
    """1 minus the non-toxic probability; null when that value is missing or NaN."""
    clean = classes.getItem("non-toxic")
    return F.when(clean.isNotNull() & ~F.isnan(clean), F.lit(1.0) - clean)


def review_queue_top_k(current: DataFrame, k: int = 50) -> DataFrame:
    """Per product category, the ``k`` most toxic messages whose top class is not clean.

    ``row_number() <= k`` plans as a window group limit: each input
    partition keeps its own top ``k`` per category before the shuffle, so a
    huge category never moves whole.
    """
    candidates = (
        with_top_class(current)
        .where(_toxic())
        .withColumn("toxicity", toxicity(F.col("classes")))
        .where(F.col("toxicity").isNotNull())
    )
    order = Window.partitionBy("product_category").orderBy(F.col("toxicity").desc(), F.col("message_id").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("product_category", F.col("rank").cast("int"), "message_id", "class", "toxicity")


def approx_toxicity_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact counts and approximate p50, p90, p99 of toxicity per product category.

    ``percentile_approx`` merges per-partition sketches; with ``accuracy``
    10,000 the rank error is at most 0.01% of a category's messages.
    """
    scored = current.where(F.col("classes").isNotNull() & (F.size("classes") > 0)).withColumn(
        "toxicity", toxicity(F.col("classes"))
    )
    q = F.percentile_approx("toxicity", [0.5, 0.9, 0.99], accuracy)
    per_category = scored.where(F.col("toxicity").isNotNull()).groupBy("product_category").agg(
        F.count(F.lit(1)).alias("messages"), q.alias("q")
    )
    return per_category.select(
        "product_category", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def category_spike_alerts(current: DataFrame, days: int = 28, sigmas: int = 3, min_toxic: int = 5) -> DataFrame:
    """Days on which a category's toxic messages jump far above its trailing baseline.

    The baseline is the ``days`` calendar days before the day (days without
    toxic messages count as zero). A day alerts when it has at least
    ``min_toxic`` toxic messages and exceeds the baseline mean by more than
    ``sigmas`` population standard deviations. The test runs on integer sums
    (n*t - S)^2 > sigmas^2 * (n*Q - S^2), so it has no rounding. The window
    runs over one row per category and day.
    """
    daily = (
        with_top_class(current)
        .where(F.col("created_at").isNotNull() & _toxic())
        .groupBy("product_category", utc_date(F.col("created_at")).alias("date"))
        .agg(F.count(F.lit(1)).alias("toxic"))
    )
    trailing = Window.partitionBy("product_category").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    with_base = daily.select(
        "product_category",
        "date",
        "toxic",
        F.coalesce(F.sum("toxic").over(trailing), F.lit(0)).cast("long").alias("s"),
        F.coalesce(F.sum(F.col("toxic").cast("double") * F.col("toxic")).over(trailing), F.lit(0.0)).alias("q"),
    )
    # Squares of counts leave the range of a long, so they are doubles.
    excess = (F.lit(days) * F.col("toxic") - F.col("s")).cast("double")
    spread = F.lit(days) * F.col("q") - F.col("s").cast("double") * F.col("s")
    alerts = with_base.where(
        (F.col("toxic") >= min_toxic) & (excess > 0) & (excess * excess > F.lit(sigmas * sigmas) * spread)
    )
    return alerts.select(
        "product_category",
        "date",
        "toxic",
        (F.col("s") / F.lit(float(days))).alias("baseline_mean"),
        (F.sqrt(F.greatest(spread, F.lit(0)).cast("double")) / F.lit(float(days))).alias("baseline_std"),
    )


_UTC = "timezone('UTC', created_at)"

# Reference SQL (DuckDB) for the trend reports.
CATEGORY_DAILY_TREND_SQL = with_summary_ctes(
    f"SELECT CAST({_UTC} AS DATE) AS date, product_category, class, count(*) AS cnt FROM top_class GROUP BY 1, 2, 3"
)
CATEGORY_TOXICITY_RATE_SQL = with_summary_ctes(
    "SELECT product_category, count(*) AS messages, count(*) FILTER (WHERE class <> 'non-toxic') AS toxic, "
    "CAST(count(*) FILTER (WHERE class <> 'non-toxic') AS DOUBLE) / count(*) AS toxic_rate FROM top_class GROUP BY 1"
)
MONTHLY_CLASS_TREND_SQL = with_summary_ctes(
    f"SELECT CAST(date_trunc('month', CAST({_UTC} AS DATE)) AS DATE) AS month, class, count(*) AS cnt FROM top_class GROUP BY 1, 2"
)
MONTHLY_AVG_PROBS_SQL = with_summary_ctes(
    f"SELECT CAST(date_trunc('month', CAST({_UTC} AS DATE)) AS DATE) AS month, class, avg(pred) AS avg_prob "
    "FROM exploded WHERE pred IS NOT NULL GROUP BY 1, 2"
)
WEEKDAY_HOUR_PROFILE_SQL = with_summary_ctes(
    f"SELECT CAST(isodow({_UTC}) AS INTEGER) AS weekday, CAST(hour({_UTC}) AS INTEGER) AS hour, "
    "count(*) FILTER (WHERE class = 'non-toxic') AS normal, count(*) FILTER (WHERE class <> 'non-toxic') AS toxic "
    "FROM top_class WHERE created_at IS NOT NULL GROUP BY 1, 2"
)
ROLLING_TOXIC_SHARE_7D_SQL = with_summary_ctes(
    f"""SELECT d.date, CAST(sum(w.messages) AS BIGINT) AS messages_7d, CAST(sum(w.toxic) AS BIGINT) AS toxic_7d,
       CAST(sum(w.toxic) AS DOUBLE) / sum(w.messages) AS share
FROM (SELECT CAST({_UTC} AS DATE) AS date FROM top_class WHERE created_at IS NOT NULL GROUP BY 1) d
JOIN (SELECT CAST({_UTC} AS DATE) AS date, count(*) AS messages, count(*) FILTER (WHERE class <> 'non-toxic') AS toxic
      FROM top_class WHERE created_at IS NOT NULL GROUP BY 1) w
  ON w.date BETWEEN d.date - 6 AND d.date
GROUP BY d.date"""
)
TEXT_LENGTH_TOXICITY_SQL = with_summary_ctes(
    """SELECT CASE WHEN t.text IS NULL THEN NULL WHEN length(t.text) = 0 THEN 'empty' WHEN length(t.text) <= 20 THEN '1_20'
            WHEN length(t.text) <= 100 THEN '21_100' WHEN length(t.text) <= 500 THEN '101_500'
            WHEN length(t.text) <= 2000 THEN '501_2000' ELSE 'over_2000' END AS bucket,
       class, count(*) AS messages
FROM top_class JOIN (SELECT message_id, text FROM current_messages) t USING (message_id) GROUP BY 1, 2"""
)
SCRIPT_MIX_BY_CLASS_SQL = with_summary_ctes(
    r"""SELECT class,
       CASE WHEN t.text IS NULL THEN NULL
            WHEN regexp_matches(t.text, '\p{Cyrillic}') AND regexp_matches(t.text, '\p{Latin}') THEN 'mixed'
            WHEN regexp_matches(t.text, '\p{Cyrillic}') THEN 'cyrillic'
            WHEN regexp_matches(t.text, '\p{Latin}') THEN 'latin' ELSE 'none' END AS script,
       count(*) AS messages
FROM top_class JOIN (SELECT message_id, text FROM current_messages) t USING (message_id) GROUP BY 1, 2"""
)
CONFIDENCE_HISTOGRAM_SQL = with_summary_ctes(
    "SELECT class, CASE WHEN pred IS NULL OR isnan(pred) THEN NULL WHEN pred = 1.0 THEN 9 "
    "ELSE CAST(trunc(pred * 10) AS INTEGER) END AS bin, count(*) AS messages FROM top_class GROUP BY 1, 2"
)
RUNNER_UP_CLASSES_SQL = with_summary_ctes(
    "SELECT t.class AS top_class, r.class AS runner_up, count(*) AS messages "
    "FROM ranked t JOIN ranked r ON t.message_id = r.message_id AND t.class_rating = 1 AND r.class_rating = 2 GROUP BY 1, 2"
)
REVIEW_QUEUE_TOP_K_SQL = with_summary_ctes(
    """SELECT product_category, CAST(rank AS INTEGER) AS rank, message_id, class, toxicity
FROM (SELECT product_category, message_id, class, 1 - classes['non-toxic'] AS toxicity,
             row_number() OVER (PARTITION BY product_category ORDER BY 1 - classes['non-toxic'] DESC, message_id) AS rank
      FROM top_class WHERE class <> 'non-toxic' AND classes['non-toxic'] IS NOT NULL AND NOT isnan(classes['non-toxic'])) r
WHERE rank <= 50"""
)
CATEGORY_SPIKE_ALERTS_SQL = with_summary_ctes(
    f"""SELECT product_category, date, toxic, s / 28.0 AS baseline_mean,
       sqrt(CAST(greatest(28 * q - s * s, 0) AS DOUBLE)) / 28.0 AS baseline_std
FROM (
  SELECT product_category, date, toxic,
    CAST(coalesce(sum(toxic) OVER w, 0) AS BIGINT) AS s,
    CAST(coalesce(sum(toxic * toxic) OVER w, 0) AS BIGINT) AS q
  FROM (SELECT product_category, CAST({_UTC} AS DATE) AS date, count(*) AS toxic FROM top_class
        WHERE created_at IS NOT NULL AND class <> 'non-toxic' GROUP BY 1, 2) d
  WINDOW w AS (PARTITION BY product_category ORDER BY date_diff('day', DATE '1970-01-01', date)
               RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
) b
WHERE toxic >= 5 AND 28 * toxic - s > 0 AND (28 * toxic - s) * (28 * toxic - s) > 9 * (28 * q - s * s)"""
)
