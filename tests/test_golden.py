"""Hand-made messages with known summaries, map edge cases and properties over generated stores."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vigil.operators import classes, summaries, verdicts
from vigil.operators.current import resolve_current_messages
from vigil.schemas import STORE_SCHEMA


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# Nine made-up messages: ties, midnight, same minute, same instant and one unscored.
GOLDEN = [
    ("m1", "Книги", "2024-01-01 09:00:05", (0.875, 0.0625, 0.03125, 0.03125)),
    ("m2", "Книги", "2024-01-01 09:00:50", (0.125, 0.75, 0.0625, 0.0625)),
    ("m3", "Книги", "2024-01-01 23:59:59", (0.25, 0.5, 0.125, 0.125)),
    ("m4", "Игры", "2024-01-02 00:00:00", (0.125, 0.125, 0.625, 0.125)),
    ("m5", "Игры", "2024-01-02 09:00:00", (0.5, 0.25, 0.125, 0.125)),
    ("m6", "Игры", "2024-01-02 12:30:00", (0.125, 0.125, 0.375, 0.375)),
    ("m7", "Мебель", "2024-01-02 12:30:10", (0.75, 0.125, 0.0625, 0.0625)),
    ("m8", "Мебель", "2024-01-02 12:30:10", (1.0, 0.0, 0.0, 0.0)),
    ("m9", "Мебель", "2024-01-03 08:00:00", None),
]
KEYS = ("non-toxic", "insult", "threat", "obscenity")


def golden_store(spark):
    rows = [
        (mid, "u", "text", cat, dict(zip(KEYS, probs)) if probs else None, ts(when), 1, 0, i)
        for i, (mid, cat, when, probs) in enumerate(GOLDEN)
    ]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_golden_summaries(spark):
    current = resolve_current_messages(golden_store(spark))
    assert as_dict(summaries.class_stats(current), "class", "cnt") == {"non-toxic": 4, "insult": 2, "threat": 1, "obscenity": 1}
    assert as_dict(summaries.avg_probs(current), "class", "avg_prob") == {
        "non-toxic": 0.46875, "insult": 0.2421875, "threat": 0.17578125, "obscenity": 0.11328125
    }
    exact = summaries.time_series_exact(current).collect()
    assert len(exact) == 7 and sorted(r["cnt"] for r in exact) == [1, 1, 1, 1, 1, 1, 2]
    daily = {(str(r["created_at"]), r["class"]): r["cnt"] for r in summaries.time_series(current).collect()}
    assert daily == {
        ("2024-01-01", "non-toxic"): 1, ("2024-01-01", "insult"): 2,
        ("2024-01-02", "non-toxic"): 3, ("2024-01-02", "threat"): 1, ("2024-01-02", "obscenity"): 1,
    }
    minutes = {r["time"]: (r["normal"], r["toxic"]) for r in summaries.day_stats(current).collect()}
    assert minutes == {"00:00": (0, 1), "09:00": (2, 1), "12:30": (2, 1), "23:59": (0, 1)}
    cats = {(r["product_category"], r["class"]): r["amount"] for r in summaries.product_category_stats(current).collect()}
    assert cats == {("Книги", "insult"): 2, ("Игры", "threat"): 1, ("Игры", "obscenity"): 1}
    kpis = summaries.moderation_kpis(summaries.class_stats(current)).collect()[0]
    assert (kpis["total"], kpis["passed"], kpis["failed"]) == (8, 4, 4)
    share = as_dict(summaries.class_share(summaries.time_series(current)), "category", "share")
    assert share == {"non-toxic": 0.5, "insult": 0.25, "threat": 0.125, "obscenity": 0.125}
    verdict = as_dict(verdicts.threshold_verdict(current), "message_id", "passed")
    assert {k for k, v in verdict.items() if v} == {"m1", "m7", "m8"} and verdict["m9"] is None


def test_empty_store_gives_zero_kpis(spark):
    current = resolve_current_messages(spark.createDataFrame([], STORE_SCHEMA))
    kpis = summaries.moderation_kpis(summaries.class_stats(current)).collect()
    assert [(r["total"], r["passed"], r["failed"]) for r in kpis] == [(0, 0, 0)]


def test_top_class_edge_cases(spark):
    maps = [
        ("a", {"threat": 0.5, "non-toxic": 0.5}),
        ("b", {"non-toxic": 0.5, "insult": 0.5}),
        ("c", {"insult": None, "threat": 0.1}),
        ("d", {"threat": None, "insult": None}),
        ("e", {"insult": 0.9, "threat": float("nan")}),
        ("f", {}),
        ("g", None),
    ]
    df = spark.createDataFrame(maps, "message_id string, classes map<string,double>").selectExpr(
        "message_id", "cast(null as string) product_category", "cast(null as timestamp) created_at", "classes"
    )
    got = as_dict(classes.top_class(df), "message_id", "class")
    assert got == {"a": "non-toxic", "b": "insult", "c": "threat", "d": "insult", "e": "threat"}


def test_newest_version_wins_and_copies_count_once(spark):
    rows = [
        ("a", None, "old", "c", {"insult": 1.0}, ts("2024-01-01 00:00:00"), 1, 0, 1),
        ("a", None, "new", "c", {"threat": 1.0}, ts("2024-01-01 00:00:00"), 2, 0, 5),
        ("a", None, "new", "c", {"threat": 1.0}, ts("2024-01-01 00:00:00"), 2, 0, 5),
        ("b", None, "x", "c", None, None, 1, 1, 2),
    ]
    current = resolve_current_messages(spark.createDataFrame(rows, STORE_SCHEMA))
    got = {r["message_id"]: (r["text"], r["offset"]) for r in current.collect()}
    assert got == {"a": ("new", 5), "b": ("x", 2)}


values = st.one_of(
    st.sampled_from([0.0, 0.125, 0.25, 0.5, 1.0]),
    st.floats(min_value=0, max_value=1, allow_nan=False),
    st.just(float("nan")),
    st.none(),
)
maps = st.one_of(st.none(), st.dictionaries(st.sampled_from(KEYS), values, max_size=4))
versions = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", "e", "f"]), maps, st.integers(0, 3), st.integers(0, 50), st.sampled_from(["X", "Y", None]),
              st.integers(0, 2 * 86400 - 1)),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(versions)
def test_properties_over_generated_stores(spark, rows):
    store = spark.createDataFrame(
        [
            (mid, None, "t", cat, m, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=sec), batch, 0, offset * 10 + i)
            for i, (mid, m, batch, offset, cat, sec) in enumerate(rows)
        ],
        STORE_SCHEMA,
    )
    current = resolve_current_messages(store)
    scored = current.where("classes is not null and size(classes) > 0").count()
    top = {r["message_id"]: r["class"] for r in classes.top_class(current).collect()}
    ranked = {r["message_id"]: r["class"] for r in classes.rank_classes(current).collect() if r["class_rating"] == 1}
    assert top == ranked and len(top) == scored
    totals = [
        sum(r["cnt"] for r in summaries.class_stats(current).collect()),
        sum(r["cnt"] for r in summaries.time_series(current).collect()),
        sum(r["cnt"] for r in summaries.time_series_exact(current).collect()),
        sum(r["normal"] + r["toxic"] for r in summaries.day_stats(current).collect()),
    ]
    assert totals == [scored] * 4
    kpis = summaries.moderation_kpis(summaries.class_stats(current)).collect()[0]
    assert sum(r["amount"] for r in summaries.product_category_stats(current).collect()) == kpis["failed"]
    moved = resolve_current_messages(store.repartition(3))
    a = sorted((r["class"], r["cnt"]) for r in summaries.class_stats(moved).collect())
    b = sorted((r["class"], r["cnt"]) for r in summaries.class_stats(current).collect())
    assert a == b
    for r in summaries.avg_probs(current).collect():
        assert r["avg_prob"] is not None and (math.isnan(r["avg_prob"]) or 0 <= r["avg_prob"] <= 1)


def test_refresh_replaces_tables_and_drops_stale_keys(spark, tmp_path):
    from vigil.plans.summaries import published_summaries, query_stats, refresh_summaries

    paths = str(tmp_path)
    store = golden_store(spark)
    first = {r["table_name"]: r["row_count"] for r in refresh_summaries(spark, store, paths).collect()}
    assert first == {"time_series": 5, "class_stats": 4, "avg_probs": 4, "day_stats": 4, "product_category_stats": 3}
    only_clean = store.where("message_id in ('m1', 'm7', 'm8')")
    second = {r["table_name"]: r["row_count"] for r in refresh_summaries(spark, only_clean, paths).collect()}
    assert second["product_category_stats"] == 0 and second["class_stats"] == 1
    assert published_summaries(spark, paths)["product_category_stats"].count() == 0
    kpis = query_stats(spark, "SELECT sum(cnt) AS total FROM class_stats", paths).collect()[0]
    assert kpis["total"] == 3


def test_compacted_store_plus_later_batches(spark, tmp_path):
    from vigil.operators.current import resolve_on_compacted
    from vigil.sources.store import compact

    store = golden_store(spark)
    compacted = compact(resolve_current_messages(store), str(tmp_path / "compacted"))
    # A made-up later version of m5 that turns it toxic, plus a repeat of an old row.
    later = spark.createDataFrame(
        [("m5", "u", "text", "Игры", {"non-toxic": 0.1, "insult": 0.9}, ts("2024-01-02 09:00:00"), 2, 0, 20)], STORE_SCHEMA
    ).unionByName(store.where("message_id = 'm1'"))
    current = resolve_on_compacted(compacted, later)
    assert current.count() == 9
    assert as_dict(summaries.class_stats(current), "class", "cnt") == {"non-toxic": 3, "insult": 3, "threat": 1, "obscenity": 1}
