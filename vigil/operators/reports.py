"""Dashboard datasets: the published summaries, renamed and sorted as the charts read them.

The summaries are small (days x classes, minutes, categories x classes),
so the global sort is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.classes import with_summary_ctes


def trend_report(daily: DataFrame) -> DataFrame:
    """Daily counts per toxicity class for the trend line; ``category`` is the class."""
    return daily.select("created_at", F.col("class").alias("category"), "cnt").orderBy(
        F.col("created_at").asc_nulls_last(), F.col("category").asc_nulls_last()
    )


def day_report(minutes: DataFrame) -> DataFrame:
    """Passed and failed lines over the minutes of the day, in clock order."""
    return minutes.select("time", "normal", "toxic").orderBy(F.col("time").asc_nulls_last())


def category_report(categories: DataFrame) -> DataFrame:
    """Stacked bars: toxic messages per product category; ``pred`` holds the class name."""
    return categories.select("product_category", "amount", F.col("class").alias("pred")).orderBy(
        F.col("product_category").asc_nulls_last(), F.col("pred").asc_nulls_last()
    )


def dashboard_page(
    time_series: DataFrame, class_stats: DataFrame, day_stats: DataFrame, product_category_stats: DataFrame, avg_probs: DataFrame | None = None
) -> DataFrame:
    """Every figure and point on the dashboard: ``panel``, ``x``, ``series`` and ``value``.

    The tables must come from one published state; then the panels add up.
    ``avg_probs`` isn't shown.
    """
    none = F.lit(None).cast("string")

    def panel(name: str, rows: DataFrame, x: Column, series: Column, value: Column) -> DataFrame:
        return rows.select(F.lit(name).alias("panel"), x.cast("string").alias("x"), series.alias("series"), value.cast("long").alias("value"))

    total = F.coalesce(F.sum("cnt"), F.lit(0))
    passed = F.coalesce(F.sum(F.when(F.col("class") == "non-toxic", F.col("cnt"))), F.lit(0))
    figures = class_stats.agg(F.map_from_arrays(F.array(*map(F.lit, ("total", "passed", "failed"))), F.array(total, passed, total - passed)).alias("kpi"))
    lines = day_stats.select("time", F.explode(F.create_map(F.lit("normal"), F.col("normal"), F.lit("toxic"), F.col("toxic"))).alias("series", "value"))
    return (
        panel("kpi", figures.select(F.explode("kpi").alias("series", "value")), none, F.col("series"), F.col("value"))
        .unionByName(panel("trend", time_series, F.col("created_at"), F.col("class"), F.col("cnt")))
        .unionByName(panel("classes", class_stats, none, F.col("class"), F.col("cnt")))
        .unionByName(panel("day", lines, F.col("time"), F.col("series"), F.col("value")))
        .unionByName(panel("categories", product_category_stats, F.col("product_category"), F.col("class"), F.col("amount")))
    )


# Reference SQL (DuckDB) for the reports.
TREND_REPORT_SQL = with_summary_ctes(
    "SELECT CAST(timezone('UTC', created_at) AS DATE) AS created_at, class AS category, count(*) AS cnt "
    "FROM top_class GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2"
)
DAY_REPORT_SQL = with_summary_ctes(
    "SELECT strftime(timezone('UTC', created_at), '%H:%M') AS time, "
    "count(*) FILTER (WHERE class = 'non-toxic') AS normal, "
    "count(*) FILTER (WHERE class <> 'non-toxic') AS toxic FROM top_class GROUP BY 1 ORDER BY 1 NULLS LAST"
)
CATEGORY_REPORT_SQL = with_summary_ctes(
    "SELECT product_category, count(*) AS amount, class AS pred FROM top_class "
    "WHERE class <> 'non-toxic' GROUP BY product_category, class ORDER BY 1 NULLS LAST, 3"
)
DASHBOARD_PAGE_SQL = with_summary_ctes(
    """SELECT 'kpi' AS panel, NULL AS x, 'total' AS series, count(*) AS value FROM top_class
UNION ALL SELECT 'kpi', NULL, 'passed', count(*) FILTER (WHERE class = 'non-toxic') FROM top_class
UNION ALL SELECT 'kpi', NULL, 'failed', count(*) FILTER (WHERE class <> 'non-toxic') FROM top_class
UNION ALL SELECT 'trend', strftime(timezone('UTC', created_at), '%Y-%m-%d'), class, count(*) FROM top_class GROUP BY 2, 3
UNION ALL SELECT 'classes', NULL, class, count(*) FROM top_class GROUP BY class
UNION ALL SELECT 'day', strftime(timezone('UTC', created_at), '%H:%M'), 'normal', count(*) FILTER (WHERE class = 'non-toxic') FROM top_class GROUP BY 2
UNION ALL SELECT 'day', strftime(timezone('UTC', created_at), '%H:%M'), 'toxic', count(*) FILTER (WHERE class <> 'non-toxic') FROM top_class GROUP BY 2
UNION ALL SELECT 'categories', product_category, class, count(*) FROM top_class WHERE class <> 'non-toxic' GROUP BY 2, 3"""
)
