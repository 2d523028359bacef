"""Streaming and store-writing jobs against reference SQL, and stream-equals-batch checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sf_dir
from vigil.operators.reports import DASHBOARD_PAGE_SQL
from vigil.operators.summaries import CLASS_STATS_SQL
from vigil.plans import live as jobs
from vigil.plans import summaries as summary_jobs
from vigil.streaming import ingest

CASES = [
    (jobs.ingest_scored_by_logits_job, ingest.INGESTED_BY_LOGITS_SQL),
    (jobs.merge_backlog_into_store_job, jobs.MERGED_STORE_SQL),
    (jobs.upsert_messages_job, jobs.UPSERTED_MESSAGES_SQL),
    (jobs.stream_class_stats_job, CLASS_STATS_SQL),
    (jobs.stream_hourly_class_counts_job, jobs.HOURLY_CLASS_COUNTS_SQL),
    (jobs.stream_reject_counts_job, jobs.STREAM_REJECT_COUNTS_SQL),
    (jobs.stream_refresh_summaries_job, jobs.SUMMARY_ROW_COUNTS_SQL),
    (summary_jobs.dashboard_page_job, DASHBOARD_PAGE_SQL),
    (summary_jobs.refresh_summaries_job, jobs.SUMMARY_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = sf_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_word_list_ingest_fixed_columns(spark, scale):
    """The live scorer's maps are open; every other column is fixed, and maps are valid."""
    folder = sf_dir(scale)
    store = jobs.ingest_message_stream_job(spark, folder)
    fixed = [c for c in store.columns if c != "classes"]
    expected_sql = ingest.INGESTED_BY_LOGITS_SQL.replace("SELECT * FROM ingested", f"SELECT {', '.join(chr(34) + c + chr(34) for c in fixed)} FROM ingested")
    assert_same_rows(rows_of_spark(store.select(*fixed)), rows_of_duck(duck(folder), expected_sql))
    for row in store.select("classes").collect():
        classes = row["classes"]
        assert sorted(classes) == sorted(["non-toxic", "insult", "threat", "obscenity"])
        assert all(0.0 <= v <= 1.0 for v in classes.values())
        assert abs(sum(classes.values()) - 1.0) <= 1e-6


def test_merge_resolves_and_upserts_in_one_shuffle(spark):
    schema = "message_id string, user_id string, text string, product_category string, classes map<string,double>, created_at timestamp, partition int, offset long"
    store = spark.createDataFrame(
        [("a", "u", "old", "c", None, None, 0, 9, 1), ("a", "u", "new", "c", None, None, 0, 2, 2), ("b", "u", "stored", "c", None, None, 0, 3, 5)],
        f"{schema}, batch_id long",
    )
    backlog = spark.createDataFrame([("b", "u", "backlog", "c", None, None, 0, 1), ("d", "u", "added", "c", None, None, 0, 4)], schema)
    merged = jobs.merge_backlog(store, backlog)
    assert {r.message_id: r.text for r in merged.collect()} == {"a": "new", "b": "backlog", "d": "added"}
    assert str(merged._jdf.queryExecution().executedPlan()).split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


def test_backlog_finds_newest_records_without_texts(spark):
    records = spark.read.parquet(f"{sf_dir('sf0.001')}/topic_records.parquet")
    plan = jobs.backlog_rows(records, lambda df: df.withColumn("classes", F.lit(None)))._jdf.queryExecution().optimizedPlan().toString()
    found = [line for line in plan.splitlines() if "max_by" in line]
    assert found and not any("text" in line for line in found)


def test_summaries_of_finished_files_need_no_snapshot(spark, tmp_path, monkeypatch):
    rows = [("a", "c", None, {"insult": 0.9}), ("b", None, None, {"non-toxic": 1.0}), ("d", "c", None, None), ("e", "c", None, {})]
    current = spark.createDataFrame(rows, "message_id string, product_category string, created_at timestamp, classes map<string,double>")
    current.write.parquet(str(tmp_path / "store"))
    summary_jobs.publish_current(spark, current, str(tmp_path / "copied"))
    monkeypatch.setattr(summary_jobs, "fresh_dir", None)
    summary_jobs.publish_current(spark, spark.read.parquet(str(tmp_path / "store")), str(tmp_path / "direct"), in_own_files=True)
    copied, direct = (summary_jobs.published_summaries(spark, str(tmp_path / name)) for name in ("copied", "direct"))
    for name, table in direct.items():
        assert_same_rows(rows_of_spark(table), rows_of_spark(copied[name]))


def test_summaries_of_current_messages_need_no_versions(spark, tmp_path):
    rows = [("a", "c", None, {"insult": 0.9, "non-toxic": 0.1}), ("b", "c", None, {"non-toxic": 1.0})]
    current = spark.createDataFrame(rows, "message_id string, product_category string, created_at timestamp, classes map<string,double>")
    counts = {r.table_name: r.row_count for r in summary_jobs.publish_current(spark, current, str(tmp_path / "tables")).collect()}
    assert counts["class_stats"] == 2 and counts["product_category_stats"] == 1
