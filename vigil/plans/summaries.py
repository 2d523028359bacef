"""Summary and report jobs over the message store in a data folder.

Each job takes ``(spark, data_dir)``: it reads ``scored_messages`` from the
folder, resolves the current version of every message and computes one
result. Jobs for the five dashboard tables also publish them, replacing
the table whole, below the session's shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import classes, reports, summaries, verdicts
from vigil.operators.current import resolve_current_messages
from vigil.schemas import SUMMARY_SCHEMAS
from vigil.session import data_run_dir, fresh_dir
from vigil.sources.store import remove_own_folder
from vigil.sources.tables import publish_tables, read_published_tables, scan_messages

SUMMARY_TABLES = ("time_series", "class_stats", "avg_probs", "day_stats", "product_category_stats")

_SUMMARY_BUILDERS = {
    "time_series": summaries.time_series,
    "class_stats": summaries.class_stats,
    "avg_probs": summaries.avg_probs,
    "day_stats": summaries.day_stats,
    "product_category_stats": summaries.product_category_stats,
}


SUMMARY_COLUMNS = ("product_category", "created_at", "classes")


def current_messages(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The current version of every message in the folder's store.

    ``columns`` limits the payload carried through resolution; the version
    columns are always kept.
    """
    store = scan_messages(spark, data_dir)
    if columns is not None:
        store = store.select("message_id", *columns, "batch_id", "partition", "offset")
    return resolve_current_messages(store)


def summary_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current messages with only the columns the summaries read."""
    return current_messages(spark, data_dir, SUMMARY_COLUMNS)


def published_root(spark: SparkSession, data_dir: str) -> str:
    """Where this application publishes the summary tables of a data folder."""
    return data_run_dir(spark, data_dir, "tables")


def publish_summary(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as summary table ``name``, replacing it whole."""
    return publish_tables({name: df}, published_root(spark, data_dir))[name]


def resolve_current_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_messages(spark, data_dir)  # every column


def explode_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classes.explode_scores(summary_input(spark, data_dir))


def rank_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classes.rank_classes(current_messages(spark, data_dir, ("classes",)))


def top_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classes.top_class(summary_input(spark, data_dir))


def class_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_summary(spark, data_dir, summaries.class_stats(summary_input(spark, data_dir)), "class_stats")


def avg_probs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_summary(spark, data_dir, summaries.avg_probs(summary_input(spark, data_dir)), "avg_probs")


def time_series_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.time_series_exact(summary_input(spark, data_dir))


def time_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_summary(spark, data_dir, summaries.time_series(summary_input(spark, data_dir)), "time_series")


def day_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_summary(spark, data_dir, summaries.day_stats(summary_input(spark, data_dir)), "day_stats")


def product_category_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = summaries.product_category_stats(summary_input(spark, data_dir))
    return publish_summary(spark, data_dir, result, "product_category_stats")


def moderation_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.moderation_kpis(summaries.class_stats(summary_input(spark, data_dir)))


def class_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.class_share(summaries.time_series(summary_input(spark, data_dir)))


def threshold_verdict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.threshold_verdict(current_messages(spark, data_dir, ("classes",)))


def message_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.message_verdicts(summary_input(spark, data_dir))


def pass_rule_disagreements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.pass_rule_disagreements(summary_input(spark, data_dir))


def trend_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trend_report(summaries.time_series(summary_input(spark, data_dir)))


def day_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_report(summaries.day_stats(summary_input(spark, data_dir)))


def category_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_report(summaries.product_category_stats(summary_input(spark, data_dir)))


def publish_current(spark: SparkSession, current: DataFrame, root: str, in_own_files: bool = False) -> DataFrame:
    """Recompute the five summary tables from ``current``, one row per message, and publish them below ``root`` in one switch.

    The columns that the summaries need are written once. This snapshot is
    what keeps all five tables consistent: each is computed from these files
    even if the store changes meanwhile, and a lost executor re-reads them
    instead of re-resolving a newer store. It goes once all tables are published.
    With ``in_own_files``, ``current`` is read from files that nobody changes, and they serve as the snapshot.
    Returns one row per table: ``table_name`` and the ``row_count`` written.
    """
    snapshot = current.select("message_id", *SUMMARY_COLUMNS)
    if not in_own_files:
        snapshot_path = fresh_dir(spark, "snapshot")
        snapshot.write.parquet(snapshot_path)
        snapshot = spark.read.parquet(snapshot_path)
    published = publish_tables({name: _SUMMARY_BUILDERS[name](snapshot) for name in SUMMARY_TABLES}, root)
    counts = [(name, table.count()) for name, table in published.items()]
    if not in_own_files:
        remove_own_folder(spark, snapshot_path)
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


def refresh_summaries(spark: SparkSession, store: DataFrame, root: str) -> DataFrame:
    """Publish the five summary tables of a store's current messages, as :func:`publish_current` does."""
    narrow = store.select("message_id", *SUMMARY_COLUMNS, "batch_id", "partition", "offset")
    return publish_current(spark, resolve_current_messages(narrow), root)


def refresh_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_summaries(spark, scan_messages(spark, data_dir), published_root(spark, data_dir))


def published_summaries(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five summary tables of one published state."""
    return read_published_tables(spark, root, {name: SUMMARY_SCHEMAS[name] for name in SUMMARY_TABLES})


def query_stats(spark: SparkSession, sql: str, root: str) -> DataFrame:
    """Run a caller's SQL over the published summary tables, registered under their names.

    All come from one published state, also while a refresh is running.
    """
    for name, table in published_summaries(spark, root).items():
        table.createOrReplaceTempView(name)
    return spark.sql(sql)


# The dashboard's headline query: passed and failed totals from class_stats.
DASHBOARD_KPI_SQL = """
SELECT coalesce(sum(cnt), 0) AS total,
       coalesce(sum(CASE WHEN class = 'non-toxic' THEN cnt END), 0) AS passed,
       coalesce(sum(cnt), 0) - coalesce(sum(CASE WHEN class = 'non-toxic' THEN cnt END), 0) AS failed
FROM class_stats
"""


def query_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the summaries from the folder's store, then run the dashboard's KPI query on them."""
    refresh_summaries_job(spark, data_dir)
    return query_stats(spark, DASHBOARD_KPI_SQL, published_root(spark, data_dir)).select(
        F.col("total").cast("long"), F.col("passed").cast("long"), F.col("failed").cast("long")
    )


def dashboard_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the summaries, then read everything that the dashboard shows from one published state."""
    refresh_summaries_job(spark, data_dir)
    return reports.dashboard_page(**published_summaries(spark, published_root(spark, data_dir)))
