"""Compacting the store, undoing batches, reusing scores, exporting accounts and finding precedents."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sf_dir
from vigil.functions.text import normalize_message
from vigil.operators import batches, classifier, known_scores, revisions
from vigil.operators.current import resolve_current_messages
from vigil.operators.envelopes import conform_messages, decode_envelopes
from vigil.operators.scoring import class_probabilities
from vigil.operators.trends import review_queue_top_k
from vigil.plans import corpus, store, texts, upkeep
from vigil.plans.summaries import current_messages, published_root, published_summaries
from vigil.schemas import STORE_SCHEMA
from vigil.sources.store import subfolders
from vigil.sources.tables import publish_table, read_published, read_table, scan_messages

CASES = [
    (upkeep.compact_message_store_job, batches.COMPACTED_STORE_SQL),
    (upkeep.roll_back_batches_job, batches.ROLLED_BACK_MESSAGES_SQL),
    (store.inconsistent_text_scores_job, known_scores.INCONSISTENT_TEXT_SCORES_SQL),
    (corpus.reuse_known_scores_job, known_scores.REUSED_SCORES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = sf_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def stored(spark, rows):
    """Made-up store rows from (message, text, non-toxic probability, batch, offset)."""
    maps = [None if p is None else {"non-toxic": p, "insult": 1 - p, "threat": 0.0, "obscenity": 0.0} for _, _, p, _, _ in rows]
    return spark.createDataFrame([(m, None, t, None, c, None, b, 0, o) for (m, t, _, b, o), c in zip(rows, maps)], STORE_SCHEMA)


def test_compaction_in_place_keeps_every_later_state(spark, tmp_path):
    path = str(tmp_path / "published")
    original = scan_messages(spark, sf_dir("sf0.001"))
    newest = original.agg(F.max("batch_id")).first()[0]
    keep_from = original.approxQuantile("batch_id", [0.5], 0.0)[0]
    publish_table(original, path)
    publish_table(batches.compact_store(read_published(spark, path), int(keep_from)), path)
    compacted = read_published(spark, path)
    assert compacted.count() < original.dropDuplicates(["partition", "offset"]).count()
    for last in (keep_from, (keep_from + newest) // 2, newest):
        states = [rows_of_spark(resolve_current_messages(df.where(F.col("batch_id") <= last))) for df in (original, compacted)]
        assert_same_rows(*states)
    again = batches.compact_store(compacted, int(keep_from))
    assert_same_rows(rows_of_spark(again), rows_of_spark(compacted))


def test_undone_batches_leave_the_older_version(spark, tmp_path):
    rows = [
        ("restored", "a", 0.9, 1, 1), ("restored", "b", 0.1, 5, 2), ("removed", "c", None, 5, 3), ("removed", "c", None, 5, 3),
        ("kept", "d", 0.2, 4, 4), ("kept", "e", None, 7, 5), ("untouched", "f", 0.3, 7, 6),
    ]
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    stored(spark, rows).write.parquet(f"{source}/scored_messages.parquet")
    report = upkeep.roll_back_batches(spark, source, 4, 6, target)
    assert sorted(map(tuple, report.collect()), key=str) == [
        ("kept", "kept", None, None), ("removed", "removed", None, None), ("restored", "restored", "insult", "non-toxic")
    ]
    assert {r.message_id: r.text for r in current_messages(spark, target).collect()} == {"restored": "a", "kept": "e", "untouched": "f"}
    assert read_table(spark, target, "undone_messages").count() == 4
    counts = published_summaries(spark, published_root(spark, target))["class_stats"]
    assert {r["class"]: r.cnt for r in counts.collect()} == {"non-toxic": 1, "insult": 1}
    assert upkeep.roll_back_batches(spark, target, 4, 6, str(tmp_path / "again")).count() == 0


def test_only_unknown_texts_reach_the_scorer_and_all_are_stored(spark, tmp_path):
    rows = [
        ("old", "same", 0.9, 1, 1), ("new", "same", 0.2, 2, 2), ("waits", "same", None, 3, 3), ("case", "Same", None, 3, 4),
        ("twice", "unseen", None, 3, 5), ("copy", "unseen", None, 3, 6), ("silent", None, None, 3, 7), ("empty", "", None, 3, 8),
    ]
    stored(spark, rows).write.parquet(f"{tmp_path}/data/scored_messages.parquet")
    asked = []

    def scorer(df):
        asked.extend(r.text for r in df.select("text").collect())
        return df.withColumn("classes", F.create_map(*[v for name in ("non-toxic", "insult", "threat", "obscenity") for v in (F.lit(name), F.lit(0.25))]))

    found = corpus.score_waiting_messages(spark, f"{tmp_path}/data", scorer, f"{tmp_path}/additions").collect()
    assert sorted(asked) == ["", "Same", "unseen"]
    assert {r.message_id: r.source_message_id for r in found} == {"waits": "new", "case": None, "twice": None, "copy": None, "silent": None, "empty": None}
    now = resolve_current_messages(corpus.message_store(spark, f"{tmp_path}/data", f"{tmp_path}/additions"))
    assert {r.message_id for r in revisions.rescore_queue(now).collect()} == {"silent"}
    assert {r.message_id: r.classes["non-toxic"] for r in now.where("classes is not null").collect()}["waits"] == 0.2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exported_accounts_hold_all_their_items(spark, scale, tmp_path):
    folder = sf_dir(scale)
    records = conform_messages(decode_envelopes(read_table(spark, folder, "topic_records"))).collect()
    versions = {(r.partition, r.offset): r for r in scan_messages(spark, folder).collect()}.values()
    users = [u for u, _ in Counter(r.user_id for r in [*records, *versions] if r.user_id).most_common(5)] + ["unknown", "7"]
    got = upkeep.export_accounts(spark, folder, spark.createDataFrame([(u,) for u in users * 2], "user_id string"), str(tmp_path / "out"))
    owner = {(r.partition, r.offset): r for r in records if r.user_id in users}
    expected = [(r.user_id, "scored_messages", r.partition, r.offset, None, r.message_id, r.text) for r in versions if r.user_id in users]
    expected += [(r.user_id, "topic_records", r.partition, r.offset, None, r.message_id, r.text) for r in owner.values()]
    for source, key in (("message_logits", "score_id"), ("score_responses", "response_id")):
        items = {r[key]: (r.partition, r.offset) for r in read_table(spark, folder, source).collect()}
        expected += [(owner[p].user_id, source, *p, i, owner[p].message_id, None) for i, p in items.items() if p in owner]
    assert_same_rows(rows_of_spark(got.select("user_id", "source", "partition", "offset", "item_id", "message_id", "text")), expected)
    scores = {r.score_id: r.classes for r in class_probabilities(read_table(spark, folder, "message_logits")).collect()}
    assert all(r.classes == scores[r.item_id] for r in got.where("source = 'message_logits'").collect())
    held = {row[0] for row in expected}
    assert {name for name in subfolders(spark, str(tmp_path / "out")) if "=" in name} == {f"account={user}" for user in held}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_precedents_match_a_comparison_of_all_texts(spark, scale, monkeypatch):
    from vigil.operators import precedents

    monkeypatch.setattr(precedents, "ASKED_AT_ONCE", 40)
    current = current_messages(spark, sf_dir(scale))
    judged = defaultdict(Counter)
    own = {}
    for r in current.where("classes is not null and size(classes) > 0 and text is not null").collect():
        own[r.message_id] = normalize_message(r.text)
    for r in precedents.judged_texts(current).collect():
        judged[r.text] = (r.passed, r.failed)
    assert sum(map(sum, judged.values())) == len(own) and set(judged) == set(own.values())
    words = {text: {w for w in re.findall(r"[^\W\d_]+", text)} for text in judged}
    holders = Counter(w for found in words.values() for w in found)
    weight = {w: math.log(len(judged) / n) ** 2 for w, n in holders.items()}
    norm = {text: math.sqrt(sum(weight[w] for w in found)) for text, found in words.items()}
    got = defaultdict(list)
    for r in texts.review_precedents_job(spark, sf_dir(scale)).orderBy("message_id", "rank").collect():
        assert (r.passed, r.failed) == judged[r.text] and r.text != own[r.message_id]
        mine = own[r.message_id]
        common = sum(weight[w] for w in words[mine] & words[r.text])
        assert math.isclose(r.similarity, common / norm[mine] / norm[r.text], rel_tol=1e-9)
        got[r.message_id].append((r["rank"], r.similarity))
    for row in review_queue_top_k(current).collect():
        mine = own.get(row.message_id)
        others = [sum(weight[w] for w in words[mine] & words[t]) / norm[mine] / norm[t] for t in words if t != mine and norm[t] and norm[mine]] if mine else []
        best = sorted((s for s in others if s > 0), reverse=True)[:5]
        found = got.get(row.message_id, [])
        assert [rank for rank, _ in found] == list(range(1, len(best) + 1))
        assert all(math.isclose(a, b, abs_tol=1e-9) for (_, a), b in zip(found, best))


def test_every_limit_counts_every_comment(spark):
    rows = corpus.pass_threshold_tradeoff_job(spark, sf_dir("sf0.01")).orderBy("max_toxicity").collect()
    assert [r.max_toxicity for r in rows] == list(range(101))
    assert len({(r.clean_passed + r.clean_blocked, r.toxic_passed + r.toxic_blocked) for r in rows}) == 1
    assert all(a.clean_passed <= b.clean_passed and a.toxic_passed <= b.toxic_passed for a, b in zip(rows, rows[1:]))
    assert rows[100].clean_blocked == rows[100].toxic_blocked == 0
    assert max(r.clean_passed + r.toxic_blocked for r in rows) >= 0.7 * (rows[0].clean_passed + rows[0].clean_blocked + rows[0].toxic_passed + rows[0].toxic_blocked)


def test_a_comment_passes_up_to_its_limit(spark):
    scored = spark.createDataFrame([("non-toxic", 0.0), ("non-toxic", 0.301), ("insult", 0.3), ("threat", 1.0)], "label string, toxicity double")
    rows = {r.max_toxicity: tuple(r)[1:] for r in classifier.pass_threshold_tradeoff(scored).collect()}
    assert (rows[0], rows[30], rows[31], rows[100]) == ((1, 1, 0, 2), (1, 1, 1, 1), (2, 0, 1, 1), (2, 0, 2, 0))
