"""The five published summary tables and the dashboard's derived figures.

Each summary groups the current scored messages by a small key (class,
date, minute, category). Aggregation is two-phase: map-side partial counts
collapse even a very hot key before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.times import utc_date, utc_minute_of_day
from vigil.operators.classes import explode_scores, with_summary_ctes, with_top_class
from vigil.schemas import CLEAN


def class_stats(current: DataFrame) -> DataFrame:
    """Messages per top class; a class that never wins has no row."""
    return with_top_class(current).groupBy("class").agg(F.count("message_id").alias("cnt"))


def avg_probs(current: DataFrame) -> DataFrame:
    """Mean probability of every class over all scored messages, not only those it wins."""
    return (
        explode_scores(current, keep=("message_id",))
        .where(F.col("pred").isNotNull())
        .groupBy("class")
        .agg(F.avg("pred").alias("avg_prob"))
    )


def time_series_exact(current: DataFrame) -> DataFrame:
    """Messages per exact creation instant and top class."""
    return with_top_class(current).groupBy("created_at", "class").agg(F.count("message_id").alias("cnt"))


def time_series(current: DataFrame) -> DataFrame:
    """Messages per UTC day and top class; one day's messages add up."""
    return (
        with_top_class(current)
        .groupBy(utc_date(F.col("created_at")).alias("created_at"), "class")
        .agg(F.count("message_id").alias("cnt"))
    )


def is_clean(cls) -> F.Column:
    """The top-class pass flag: true when the top class is non-toxic."""
    return F.coalesce(cls == F.lit(CLEAN), F.lit(False))


def day_stats(current: DataFrame) -> DataFrame:
    """Passed (``normal``) and failed (``toxic``) messages per UTC minute of the day."""
    clean = is_clean(F.col("class"))
    return (
        with_top_class(current)
        .groupBy(utc_minute_of_day(F.col("created_at")).alias("time"))
        .agg(F.count_if(clean).alias("normal"), F.count_if(~clean).alias("toxic"))
    )


def product_category_stats(current: DataFrame) -> DataFrame:
    """Toxic messages per product category (as stored) and top class.

    The top class is taken first and the clean ones dropped after: filtering
    entries before ranking would flag every message.
    """
    return (
        with_top_class(current)
        .where(~is_clean(F.col("class")))
        .groupBy("product_category", "class")
        .agg(F.count(F.lit(1)).alias("amount"))
    )


#: Sums from which all summary tables follow: ``key`` is the date, minute or category of a table that has one.
PARTS_SCHEMA = "part STRING, key STRING, class STRING, cnt BIGINT, total DECIMAL(38,18)"


def summary_parts(current: DataFrame, sign: int = 1) -> DataFrame:
    """The contributions of some messages to the summary tables, as sums that can be added up.

    With ``sign`` -1 they take these messages out again. Probabilities are summed as decimals, so
    nothing is left of a message that was added and taken out; those that are no finite
    numbers are counted by their name in ``key``.
    """

    def entry(part: str, key: Column | None = None) -> Column:
        return F.struct(F.lit(part).alias("part"), (F.lit(None) if key is None else key).cast("string").alias("key"))

    counts = with_top_class(current).select(
        F.explode(F.array(
            entry("class_stats"), entry("time_series", utc_date(F.col("created_at"))), entry("day_stats", utc_minute_of_day(F.col("created_at"))),
            entry("product_category_stats", F.col("product_category")),
        )).alias("entry"), "class", F.lit(None).cast("decimal(38,18)").alias("total"),
    )
    odd = F.isnan("pred") | (F.abs("pred") == float("inf"))
    means = explode_scores(current, keep=()).where(F.col("pred").isNotNull()).select(
        entry("avg_probs", F.when(odd, F.col("pred"))).alias("entry"), "class", F.when(~odd, F.col("pred")).cast("decimal(38,18)").alias("total")
    )
    return (
        counts.unionByName(means).groupBy("entry.part", "entry.key", "class")
        .agg((F.count(F.lit(1)) * sign).alias("cnt"), (F.sum("total") * sign).cast("decimal(38,18)").alias("total"))
    )


def add_parts(parts: DataFrame) -> DataFrame:
    """Add up parts of several sets of messages; what no message is left in goes."""
    sums = parts.groupBy("part", "key", "class").agg(F.sum("cnt").alias("cnt"), F.sum("total").cast("decimal(38,18)").alias("total"))
    return sums.where("cnt != 0")


def tables_of_parts(parts: DataFrame) -> dict[str, DataFrame]:
    """The five summary tables that :func:`summary_parts` of all current messages stand for."""
    of = lambda part: parts.where(F.col("part") == part)
    clean = is_clean(F.col("class"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("cnt"))), F.lit(0))
    mean = F.sum("total").cast("double") / F.sum(F.when(F.col("key").isNull(), F.col("cnt")))
    return {
        "time_series": of("time_series").select(F.col("key").cast("date").alias("created_at"), "class", "cnt"),
        "class_stats": of("class_stats").select("class", "cnt"),
        # A single NaN or infinity decides the mean, as it does when all values are summed.
        "avg_probs": of("avg_probs").groupBy("class").agg(F.coalesce(F.sum(F.col("key").cast("double")), mean).alias("avg_prob")),
        "day_stats": of("day_stats").groupBy(F.col("key").alias("time")).agg(total(clean).alias("normal"), total(~clean).alias("toxic")),
        "product_category_stats": of("product_category_stats").where(~clean).select(F.col("key").alias("product_category"), "class", F.col("cnt").alias("amount")),
    }


def moderation_kpis(class_counts: DataFrame) -> DataFrame:
    """One row: total scored messages, those passed and those failed; zeros when empty."""
    totals = class_counts.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(F.col("class") == CLEAN, F.col("cnt"))), F.lit(0)).cast("long").alias("passed"),
    )
    return totals.withColumn("failed", F.col("total") - F.col("passed"))


def class_share(daily: DataFrame) -> DataFrame:
    """Each class's total over all dates and its share of all scored messages.

    The window runs over the per-class totals, one row per class.
    """
    per_class = daily.groupBy(F.col("class").alias("category")).agg(F.sum("cnt").cast("long").alias("cnt"))
    return per_class.withColumn("share", F.col("cnt").cast("double") / F.sum("cnt").over(Window.partitionBy()))


# Reference SQL (DuckDB) for each summary.
CLASS_STATS_SQL = with_summary_ctes("SELECT class, count(message_id) AS cnt FROM top_class GROUP BY class")
AVG_PROBS_SQL = with_summary_ctes(
    "SELECT class, avg(pred) AS avg_prob FROM exploded WHERE pred IS NOT NULL GROUP BY class"
)
TIME_SERIES_EXACT_SQL = with_summary_ctes(
    "SELECT created_at, class, count(message_id) AS cnt FROM top_class GROUP BY created_at, class"
)
TIME_SERIES_SQL = with_summary_ctes(
    "SELECT CAST(timezone('UTC', created_at) AS DATE) AS created_at, class, count(message_id) AS cnt "
    "FROM top_class GROUP BY 1, 2"
)
DAY_STATS_SQL = with_summary_ctes(
    "SELECT strftime(timezone('UTC', created_at), '%H:%M') AS time, "
    "count(*) FILTER (WHERE class = 'non-toxic') AS normal, "
    "count(*) FILTER (WHERE class <> 'non-toxic') AS toxic FROM top_class GROUP BY 1"
)
PRODUCT_CATEGORY_STATS_SQL = with_summary_ctes(
    "SELECT product_category, class, count(*) AS amount FROM top_class "
    "WHERE class <> 'non-toxic' GROUP BY product_category, class"
)
MODERATION_KPIS_SQL = with_summary_ctes(
    "SELECT count(*) AS total, count(*) FILTER (WHERE class = 'non-toxic') AS passed, "
    "count(*) FILTER (WHERE class <> 'non-toxic') AS failed FROM top_class"
)
CLASS_SHARE_SQL = with_summary_ctes(
    "SELECT class AS category, count(*) AS cnt, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share "
    "FROM top_class GROUP BY class"
)
