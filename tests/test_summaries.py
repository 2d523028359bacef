"""Summary jobs against their reference SQL, on the sample tables and the odd ones."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sf_dir
from vigil.operators import classes, reports, summaries, verdicts
from vigil.operators.current import CURRENT_MESSAGES_SQL
from vigil.plans import summaries as jobs

CASES = [
    (jobs.resolve_current_messages_job, CURRENT_MESSAGES_SQL, False),
    (jobs.explode_scores_job, classes.EXPLODE_SCORES_SQL, False),
    (jobs.rank_classes_job, classes.RANK_CLASSES_SQL, False),
    (jobs.top_class_job, classes.TOP_CLASS_SQL, False),
    (jobs.class_stats_job, summaries.CLASS_STATS_SQL, False),
    (jobs.avg_probs_job, summaries.AVG_PROBS_SQL, False),
    (jobs.time_series_exact_job, summaries.TIME_SERIES_EXACT_SQL, False),
    (jobs.time_series_job, summaries.TIME_SERIES_SQL, False),
    (jobs.day_stats_job, summaries.DAY_STATS_SQL, False),
    (jobs.product_category_stats_job, summaries.PRODUCT_CATEGORY_STATS_SQL, False),
    (jobs.moderation_kpis_job, summaries.MODERATION_KPIS_SQL, False),
    (jobs.class_share_job, summaries.CLASS_SHARE_SQL, False),
    (jobs.threshold_verdict_job, verdicts.THRESHOLD_VERDICT_SQL, False),
    (jobs.message_verdicts_job, verdicts.MESSAGE_VERDICTS_SQL, False),
    (jobs.pass_rule_disagreements_job, verdicts.PASS_RULE_DISAGREEMENTS_SQL, False),
    (jobs.trend_report_job, reports.TREND_REPORT_SQL, True),
    (jobs.day_report_job, reports.DAY_REPORT_SQL, True),
    (jobs.category_report_job, reports.CATEGORY_REPORT_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql, ordered):
    folder = sf_dir(scale)
    actual = rows_of_spark(job(spark, folder))
    expected = rows_of_duck(duck(folder), sql)
    assert_same_rows(actual, expected, ordered=ordered)
