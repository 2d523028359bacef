"""Trend and account jobs against reference SQL; approximate ones within their error bounds."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sf_dir
from vigil.operators import trends, users
from vigil.operators.current import CURRENT_MESSAGES_SQL
from vigil.plans import analytics as jobs

CASES = [
    (jobs.category_daily_trend_job, trends.CATEGORY_DAILY_TREND_SQL),
    (jobs.category_toxicity_rate_job, trends.CATEGORY_TOXICITY_RATE_SQL),
    (jobs.monthly_class_trend_job, trends.MONTHLY_CLASS_TREND_SQL),
    (jobs.monthly_avg_probs_job, trends.MONTHLY_AVG_PROBS_SQL),
    (jobs.weekday_hour_profile_job, trends.WEEKDAY_HOUR_PROFILE_SQL),
    (jobs.rolling_toxic_share_7d_job, trends.ROLLING_TOXIC_SHARE_7D_SQL),
    (jobs.text_length_toxicity_job, trends.TEXT_LENGTH_TOXICITY_SQL),
    (jobs.script_mix_by_class_job, trends.SCRIPT_MIX_BY_CLASS_SQL),
    (jobs.confidence_histogram_job, trends.CONFIDENCE_HISTOGRAM_SQL),
    (jobs.runner_up_classes_job, trends.RUNNER_UP_CLASSES_SQL),
    (jobs.review_queue_top_k_job, trends.REVIEW_QUEUE_TOP_K_SQL),
    (jobs.category_spike_alerts_job, trends.CATEGORY_SPIKE_ALERTS_SQL),
    (jobs.user_toxicity_summary_job, users.USER_TOXICITY_SUMMARY_SQL),
    (jobs.top_toxic_users_job, users.TOP_TOXIC_USERS_SQL),
    (jobs.repeat_offenders_job, users.REPEAT_OFFENDERS_SQL),
    (jobs.user_posting_sessions_job, users.USER_POSTING_SESSIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = sf_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_active_users_within_five_percent(spark, scale):
    folder = sf_dir(scale)
    got = {r["date"]: r for r in jobs.approx_daily_active_users_job(spark, folder).collect()}
    exact = duck(folder).sql(
        f"WITH c AS ({CURRENT_MESSAGES_SQL}) SELECT CAST(timezone('UTC', created_at) AS DATE), count(*), "
        "count(DISTINCT user_id) FROM c WHERE created_at IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for date, messages, distinct_users in exact:
        assert got[date]["messages"] == messages
        assert abs(got[date]["users"] - distinct_users) <= 0.05 * distinct_users


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_users_bounds(spark, scale):
    folder = sf_dir(scale)
    got = {r["user_id"]: r["messages"] for r in jobs.approx_heavy_users_job(spark, folder).collect()}
    con = duck(folder)
    n = con.sql(f"WITH c AS ({CURRENT_MESSAGES_SQL}) SELECT count(*) FROM c").fetchall()[0][0]
    counts = dict(con.sql(f"WITH c AS ({CURRENT_MESSAGES_SQL}) SELECT user_id, count(*) FROM c WHERE user_id IS NOT NULL GROUP BY 1").fetchall())
    heavy = {u for u, c in counts.items() if c >= 0.01 * n}
    assert heavy <= set(got)
    for user, estimate in got.items():
        assert counts[user] >= 0.009 * n
        assert abs(estimate - counts[user]) <= 0.001 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_toxicity_quantiles_within_rank_tolerance(spark, scale):
    folder = sf_dir(scale)
    got = {r["product_category"]: r for r in jobs.approx_toxicity_quantiles_job(spark, folder).collect()}
    rows = duck(folder).sql(
        f"WITH c AS ({CURRENT_MESSAGES_SQL}) SELECT product_category, 1 - classes['non-toxic'] FROM c "
        "WHERE classes IS NOT NULL AND cardinality(classes) > 0 AND classes['non-toxic'] IS NOT NULL AND NOT isnan(classes['non-toxic'])"
    ).fetchall()
    groups = {}
    for category, value in rows:
        groups.setdefault(category, []).append(value)
    assert set(got) == set(groups)
    for category, values in groups.items():
        values.sort()
        n = len(values)
        assert got[category]["messages"] == n
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got[category][column]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_spike_alerts_on_larger_tables(spark):
    folder = sf_dir("sf0.1")
    got = rows_of_spark(jobs.category_spike_alerts_job(spark, folder))
    assert len(got) > 0
    assert_same_rows(got, rows_of_duck(duck(folder), trends.CATEGORY_SPIKE_ALERTS_SQL))
