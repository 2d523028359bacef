"""Scoring logs against reference SQL; softmax and argmax against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sf_dir
from vigil.functions.scores import probability_map
from vigil.operators import scoring
from vigil.plans import scoring as jobs

CASES = [
    (jobs.class_probabilities_job, scoring.CLASS_PROBABILITIES_SQL),
    (jobs.predict_from_logits_job, scoring.PREDICT_FROM_LOGITS_SQL),
    (jobs.parse_score_responses_job, scoring.PARSE_SCORE_RESPONSES_SQL),
    (jobs.scoring_error_summary_job, scoring.SCORING_ERROR_SUMMARY_SQL),
    (jobs.scorer_agreement_job, scoring.SCORER_AGREEMENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = sf_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def test_softmax_matches_numpy_for_large_logits(spark):
    rows = [([1000.0, 999.0, -1000.0, 0.5],), ([0.1, 0.2, 0.3, 0.4],), ([-2000.0, -1999.5, -2001.0, -2000.0],)]
    df = spark.createDataFrame(rows, "logits array<float>")
    got = [r[0] for r in df.select(probability_map(F.col("logits"))).collect()]
    for (logits,), probs in zip(rows, got):
        x = np.array(logits, dtype=np.float32).astype(np.float64)
        e = np.exp(x - x.max())
        expected = e / e.sum()
        assert [probs[k] for k in ("non-toxic", "insult", "threat", "obscenity")] == pytest.approx(expected, rel=1e-12)


def test_invalid_logits_give_null(spark):
    rows = [([1.0, 2.0, 3.0],), ([1.0, float("nan"), 0.0, 0.0],), (None,), ([1.0, 2.0, 3.0, 4.0, 5.0],), ([float("inf"), 0.0, 0.0, 0.0],)]
    df = spark.createDataFrame(rows, "logits array<float>")
    assert [r[0] for r in df.select(probability_map(F.col("logits"))).collect()] == [None] * 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_tolerance(spark, scale):
    folder = sf_dir(scale)
    got = {r["family"]: r for r in jobs.score_latency_profile_job(spark, folder).collect()}
    con = duck(folder)
    data = con.sql("SELECT CAST(status / 100 AS INTEGER) || 'xx' AS family, latency_ms FROM score_responses").fetchall()
    families = {}
    for family, latency in data:
        families.setdefault(family, []).append(latency)
    assert set(got) == set(families)
    for family, values in families.items():
        values.sort()
        n = len(values)
        assert got[family]["attempts"] == n
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = max(1, math.ceil(q * n))
            reported = got[family][column]
            ranks = [i + 1 for i, v in enumerate(values) if v == reported]
            assert ranks, f"{reported} is not a latency of {family}"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9
