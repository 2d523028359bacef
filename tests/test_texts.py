"""Copy campaigns and name variants against reference SQL; groups and near copies by brute force."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sf_dir
from vigil.functions.text import normalize_message
from vigil.operators import duplicates
from vigil.operators.current import CURRENT_MESSAGES_SQL
from vigil.plans import texts as jobs

CASES = [
    (jobs.duplicate_text_campaigns_job, duplicates.DUPLICATE_TEXT_CAMPAIGNS_SQL),
    (jobs.category_name_variants_job, duplicates.CATEGORY_NAME_VARIANTS_SQL),
    (jobs.merged_category_stats_job, duplicates.MERGED_CATEGORY_STATS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = sf_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def _current_texts(folder):
    return duck(folder).sql(f"WITH c AS ({CURRENT_MESSAGES_SQL}) SELECT user_id, text FROM c").fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_groups_match_union_find(spark, scale):
    folder = sf_dir(scale)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_text = {}
    for user, text in _current_texts(folder):
        norm = normalize_message(text)
        if user is None or norm is None or len(norm) < 20:
            continue
        by_text.setdefault(norm, set()).add(user)
    for users in by_text.values():
        if len(users) < 2:
            continue
        for u in users:
            parent.setdefault(u, u)
        first = sorted(users)[0]
        for u in users:
            a, b = find(u), find(first)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    expected = []
    for members in groups.values():
        for u in members:
            expected.append((u, min(members), len(members)))
    got = rows_of_spark(jobs.coordinated_posting_groups_job(spark, folder))
    assert_same_rows(got, expected)


def _shingles(text):
    words = text.split(" ")
    return {" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_near_duplicates_against_all_pairs(spark, scale):
    folder = sf_dir(scale)
    texts = sorted({n for _, t in _current_texts(folder) if (n := normalize_message(t)) is not None and len(n.split(" ")) >= 5})
    sets = {t: _shingles(t) for t in texts}
    expected = {}
    for i, a in enumerate(texts):
        for b in texts[i + 1 :]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                expected[(a, b)] = j
    got = {(r["text_a"], r["text_b"]): r["jaccard"] for r in jobs.near_duplicate_texts_job(spark, folder).collect()}
    for pair, j in got.items():
        assert pair in expected and abs(expected[pair] - j) <= 1e-9
    assert len(got) >= 0.9 * len(expected)


def test_groups_follow_long_chains(spark):
    # Made-up chain: user i and user i+1 share text i, so all 120 users form one group.
    from vigil.operators.duplicates import coordinated_posting_groups

    rows = []
    for i in range(119):
        text = f"repeated campaign message number {i:04d}"
        rows.append((f"u{i:03d}", text))
        rows.append((f"u{i + 1:03d}", text))
    rows.append(("loner", "a text nobody else ever posted at all"))
    df = spark.createDataFrame(rows, "user_id string, text string")
    got = {r["user_id"]: (r["group_id"], r["group_size"]) for r in coordinated_posting_groups(df).collect()}
    assert len(got) == 120 and set(got.values()) == {("u000", 120)}
