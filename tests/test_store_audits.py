"""Store history and map audits against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sf_dir
from vigil.operators import revisions
from vigil.plans import store as jobs

CASES = [
    (jobs.changed_messages_since_job, revisions.CHANGED_MESSAGES_SINCE_SQL),
    (jobs.rescore_queue_job, revisions.RESCORE_QUEUE_SQL),
    (jobs.score_map_audit_job, revisions.SCORE_MAP_AUDIT_SQL),
    (jobs.message_revision_history_job, revisions.MESSAGE_REVISION_HISTORY_SQL),
    (jobs.class_transition_matrix_job, revisions.CLASS_TRANSITION_MATRIX_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = sf_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))
