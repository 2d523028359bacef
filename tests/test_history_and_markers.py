"""Past figures, marker words and the scheduled merge against plain Python over the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from conftest import sf_dir
from vigil.functions.text import normalize_message
from vigil.operators.markers import class_marker_words
from vigil.plans import live, store, summaries, texts
from vigil.sources.tables import scan_messages


def top(classes):
    """The most probable class: null values last, NaN first, ties by name."""
    def rank(item):
        value = item[1]
        return (2, 0, item[0]) if value is None else (0, 0, item[0]) if math.isnan(value) else (1, -value, item[0])

    return min(classes.items(), key=rank)[0] if classes else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_replaying_the_store(spark, scale):
    rows = scan_messages(spark, sf_dir(scale)).select("message_id", "classes", "batch_id", "partition", "offset").collect()
    newest, expected = {}, {}
    for row in sorted(rows, key=lambda r: (r["batch_id"], r["partition"], r["offset"])):
        newest[row["message_id"]] = top(row["classes"])
        scored = [c for c in newest.values() if c is not None]
        expected[row["batch_id"]] = (len(scored), scored.count("non-toxic"), len(scored) - scored.count("non-toxic"))
    got = store.kpi_history_job(spark, sf_dir(scale)).collect()
    assert {r["batch_id"]: (r["total"], r["passed"], r["failed"]) for r in got} == expected and len(got) == len(expected)


def expected_markers(messages):
    seen = {(normalize_message(text), top(classes)) for text, classes in messages if text is not None and classes}
    sizes, counts = Counter(c for _, c in seen), defaultdict(Counter)
    for text, c in seen:
        for word in set(re.findall(r"[^\W\d_]+", text)):
            counts[word][c] += 1
    total, found = len(seen), {}
    for word, by_class in counts.items():
        for c, a in by_class.items():
            b, size = sum(by_class.values()) - a, sizes[c]
            cells = [(a, a + b, size), (b, a + b, total - size), (size - a, total - a - b, size), (total - size - b, total - a - b, total - size)]
            score = 2 * sum(o * math.log(o * total / (r * k)) for o, r, k in cells if o)
            if c != "non-toxic" and score >= 10.83 and a * (total - size) > b * size:
                found[c, word] = (a, b, round(score, 6))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_marker_words_equal_plain_counts(spark, scale):
    current = summaries.current_messages(spark, sf_dir(scale), ("text", "classes")).collect()
    expected = expected_markers([(r["text"], r["classes"]) for r in current])
    got = texts.class_marker_words_job(spark, sf_dir(scale)).collect()
    assert {(r["class"], r["word"]): (r["texts"], r["other_texts"], round(r["score"], 6)) for r in got} == expected


def test_marker_words_of_one_class_only(spark):
    # Made-up messages of one class: nothing stands outside it to compare with.
    rows = spark.createDataFrame([("a b", {"insult": 1.0}), ("a", {"insult": 1.0}), (None, {"insult": 1.0})], "text string, classes map<string,double>")
    assert class_marker_words(rows).collect() == [] == class_marker_words(rows.limit(0)).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_reports_moved_points(spark, scale):
    def trend(classes_and_times):
        return Counter((t and t.date(), top(c)) for t, c in classes_and_times if c)

    folder = sf_dir(scale)
    moved = live.merge_backlog_and_publish_job(spark, folder).collect()
    columns = ("created_at", "classes")
    before = trend(summaries.current_messages(spark, folder, columns).select(*columns).collect())
    after = trend(live.merge_backlog_into_store_job(spark, folder).select(*columns).collect())
    expected = {point: (before[point], after[point]) for point in before | after if before[point] != after[point]}
    assert {(r["created_at"], r["class"]): (r["cnt_before"], r["cnt_after"]) for r in moved} == expected and expected
