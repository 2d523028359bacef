"""Physical plans: pruned scans, no Python in summaries, each Python UDF evaluated once."""

from __future__ import annotations

import contextlib
import io

from conftest import sf_dir
from vigil.operators import envelopes
from vigil.plans import analytics, ingest, live, summaries, texts
from vigil.sources.bucketed import current_of_bucketed, open_bucketed_store, upsert_batch

VERSIONS = "message_id STRING, text STRING, batch_id BIGINT, partition INT, offset BIGINT"


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_summaries_stay_in_the_jvm_and_skip_text(spark):
    folder = sf_dir("sf0.001")
    for job in (summaries.top_class_job, summaries.moderation_kpis_job, summaries.day_report_job, analytics.category_daily_trend_job):
        plan = plan_of(job(spark, folder))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        read_schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
        assert read_schemas and all("text:" not in line for line in read_schemas)


def test_class_counts_shuffle_twice(spark):
    # One exchange resolves versions by message id, one groups by class.
    from vigil.operators.summaries import class_stats

    plan = plan_of(class_stats(summaries.summary_input(spark, sf_dir("sf0.001"))))
    assert plan.count("Arguments: hashpartitioning") == 2


def test_review_queue_limits_before_the_shuffle(spark):
    plan = plan_of(analytics.review_queue_top_k_job(spark, sf_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_python_udfs_run_once(spark):
    folder = sf_dir("sf0.001")
    campaigns = plan_of(texts.duplicate_text_campaigns_job(spark, folder))
    assert campaigns.count("ArrowEvalPython (") == 1
    scored = plan_of(live.word_list_scorer_job(spark, folder))
    assert scored.count("ArrowEvalPython (") == 1


def test_topic_records_are_parsed_once(spark):
    folder = sf_dir("sf0.001")
    accepted = envelopes.accepted_records(envelopes.conform_with_arrival(envelopes.decode_envelopes(ingest.topic_records(spark, folder))))
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    # Twice for the fields and their exact numbers, twice to tell whether the text is valid.
    assert plan.count("from_json(") == 4


def test_copies_of_topic_records_shuffle_only_what_is_used(spark):
    records = ingest.topic_records(spark, sf_dir("sf0.001"))
    for rows in (envelopes.decode_envelopes(records).select("message_id", "user_id"), envelopes.quarantine_rejects(records)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert 0 <= plan.index("Aggregate [partition") < plan.index("Generate inline")


def test_current_messages_of_a_bucketed_store_need_no_shuffle(spark, tmp_path):
    # Made-up versions of three messages; the last micro-batch runs twice.
    rows = lambda *own: spark.createDataFrame([(m, text, batch, 0, i) for i, (m, text, batch) in enumerate(own)], VERSIONS)
    name = open_bucketed_store(spark, f"{tmp_path}/it's a store", VERSIONS, 4)
    upsert_batch(rows(("a", "new", 5), ("b", "only", 1), ("a", "older", 4)), name, 0, 4)
    for text in ("lost", "kept"):
        upsert_batch(rows(("a", "oldest", 2), ("c", text, 2)), name, 1, 4)
    current = current_of_bucketed(spark, name)
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
    expected = [("a", "new"), ("b", "only"), ("c", "kept")]
    assert sorted((r.message_id, r.text) for r in current.collect()) == expected
    spark.sql(f"DROP TABLE {name}")  # another session doesn't know the table, but finds its files
    again = open_bucketed_store(spark, f"{tmp_path}/it's a store", VERSIONS, 4)
    assert sorted((r.message_id, r.text) for r in current_of_bucketed(spark, again).collect()) == expected
