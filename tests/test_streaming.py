"""Streams in several micro-batches equal the batch results, also after a replay."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of_spark, sf_dir
from vigil.operators import revisions, summaries
from vigil.operators.current import resolve_current_messages
from vigil.plans import live
from vigil.plans.summaries import published_summaries
from vigil.schemas import STORE_SCHEMA, TOPIC_SCHEMA
from vigil.streaming import ingest, replay
from vigil.streaming import summaries as stream
from vigil.streaming.newest import NewestRows, runs_before
from vigil.streaming.offsets import BLOCK, SEEN_SCHEMA


def land(spark, frames):
    """Write each frame as its own file, oldest first, into a new landing folder."""
    folder = tempfile.mkdtemp(prefix="landing-")
    for i, df in enumerate(frames):
        part = tempfile.mkdtemp(prefix="part-")
        df.coalesce(1).write.mode("overwrite").parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        shutil.move(os.path.join(part, name), os.path.join(folder, f"batch-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"batch-{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def t(hour):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


# Made-up store rows: an update moving a message to another class, a version
# older than one already seen arriving later, a repeated row and an unscored update.
ROWS = [
    [("a", None, "x", "c", {"insult": 0.9, "non-toxic": 0.1}, t(1), 1, 0, 1), ("b", None, "y", "c", {"non-toxic": 1.0}, t(2), 1, 0, 2)],
    [("a", None, "x", "c", {"threat": 0.9, "non-toxic": 0.1}, t(30), 5, 0, 9), ("c", None, "z", "c", {"obscenity": 0.6, "insult": 0.4}, t(3), 5, 0, 10)],
    [("a", None, "x", "c", {"non-toxic": 0.9, "insult": 0.1}, t(1), 3, 0, 5), ("c", None, "z", "c", {"obscenity": 0.6, "insult": 0.4}, t(3), 5, 0, 10),
     ("b", None, "y", "c", None, t(2), 6, 0, 11)],
]


def test_live_class_totals_follow_newest_versions(spark):
    frames = [spark.createDataFrame(rows, STORE_SCHEMA) for rows in ROWS]
    folder = land(spark, frames)
    root = tempfile.mkdtemp(prefix="live-")
    rows = stream.read_store_stream(spark, folder, max_files=1)
    query = stream.stream_class_stats(rows, f"{root}/totals", f"{root}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    got = {r["class"]: r["cnt"] for r in stream.latest_totals(spark, f"{root}/totals", "class STRING, cnt BIGINT").collect()}
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    expected = {r["class"]: r["cnt"] for r in summaries.class_stats(resolve_current_messages(everything)).collect()}
    assert got == expected == {"threat": 1, "obscenity": 1}

    query.stop()
    for name in ("2", ".2.crc"):
        if os.path.exists(f"{root}/checkpoint/commits/{name}"):
            os.remove(f"{root}/checkpoint/commits/{name}")
    again = stream.stream_class_stats(stream.read_store_stream(spark, folder, max_files=1), f"{root}/totals", f"{root}/checkpoint")
    again.awaitTermination()
    replayed = {r["class"]: r["cnt"] for r in stream.latest_totals(spark, f"{root}/totals", "class STRING, cnt BIGINT").collect()}
    assert replayed == expected

    hourly_root = tempfile.mkdtemp(prefix="live-")
    stream.stream_hourly_class_counts(stream.read_store_stream(spark, folder, max_files=1), f"{hourly_root}/totals", f"{hourly_root}/checkpoint").awaitTermination()
    hourly = stream.hourly_counts_table(stream.latest_totals(spark, f"{hourly_root}/totals", "hour_micros BIGINT, class STRING, cnt BIGINT"))
    assert {(r["window_start"], r["class"]): r["cnt"] for r in hourly.collect()} == {(t(30), "threat"): 1, (t(3), "obscenity"): 1}


def test_ingest_in_batches_equals_backlog(spark):
    records = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "topic_records.parquet"))
    with_bucket = records.withColumn("_b", F.ntile(3).over(__import__("pyspark.sql").sql.Window.orderBy("timestamp", "partition", "offset")))
    frames = [with_bucket.where(F.col("_b") == i).drop("_b") for i in (1, 2, 3)]
    folder = land(spark, frames + [frames[1]])
    scorer = live.default_scorer(spark, sf_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="ingest-")
    query = ingest.ingest_stream(ingest.read_topic_stream(spark, folder, max_files=1), scorer, f"{root}/store", f"{root}/q", f"{root}/cp")
    query.awaitTermination()
    streamed = ingest.read_ingested_store(spark, f"{root}/store")
    batch = live.backlog_rows(records, scorer)
    fixed = [c for c in streamed.columns if c != "classes"]
    assert streamed.count() == batch.count()
    assert streamed.select(*fixed).exceptAll(batch.select(*fixed)).count() == 0
    quarantine = ingest.read_quarantine(spark, f"{root}/q")
    assert quarantine.count() == quarantine.select("partition", "offset").distinct().count()


def test_summaries_kept_by_changes_equal_a_full_refresh(spark):
    # Made-up scores: no number, infinite, and a message whose later version is unscored.
    more = [("d", None, "x", None, {"insult": float("nan"), "threat": 0.2}, None, 1, 0, 3), ("e", None, "x", "k", {"threat": float("inf"), "insult": 0.1}, t(5), 1, 0, 4),
            ("f", None, "x", "k", {"insult": None, "non-toxic": 0.7}, t(6), 1, 0, 6)]
    frames = [spark.createDataFrame(rows, STORE_SCHEMA) for rows in (ROWS[0] + more, ROWS[1], ROWS[2] + [("d", None, "x", None, {"insult": 0.3}, None, 7, 0, 13)])]
    root = tempfile.mkdtemp(prefix="live-")
    query = stream.stream_refresh_summaries(stream.read_store_stream(spark, land(spark, frames), max_files=1), f"{root}/parts", f"{root}/tables", f"{root}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    current = resolve_current_messages(frames[0].unionByName(frames[1]).unionByName(frames[2]))
    published = published_summaries(spark, f"{root}/tables")
    for name, table in published.items():
        assert_same_rows(rows_of_spark(table), rows_of_spark(getattr(summaries, name)(current).select(*table.columns)))


def test_keyed_table_keeps_the_newest_record(spark):
    # Made-up topic records of two messages, each time one of them older than one already stored.
    def record(key, offset, text, hour=1):
        value = f'{{"text": {text}, "user_id": "u", "created_at": "2024-01-01T00:00:00Z", "product_category": "c"}}'
        return key.encode(), value.encode(), "topic", 0, offset, t(hour), 0

    batches = [[record("a", 5, '"new"'), record("b", 1, '"old"')], [record("a", 2, '"old"'), record("b", 7, '"new"')], [record("b", 9, "null"), record("a", 3, '"older"')]]
    frames = [spark.createDataFrame(rows, TOPIC_SCHEMA) for rows in batches]
    scorer = lambda df: df.withColumn("classes", F.create_map(F.lit("insult"), F.lit(1.0)))
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 1, 2, 0]):  # also replayed
        root = tempfile.mkdtemp(prefix="keyed-")
        table = ingest.keyed_files(f"{root}/keyed")
        for i in order:
            ingest.process_topic_batch(frames[i], i, scorer, f"{root}/store", f"{root}/quarantine", table.write)
        kept = {r.message_id: r.text for r in table.read(spark).collect()}
        assert kept == {r.message_id: r.text for r in ingest.read_ingested_store(spark, f"{root}/store").collect()} == {"a": "new", "b": "new"}
    assert newest_texts(spark, root, table, scorer) == {"a": "new", "b": "repaired"}


def newest_texts(spark, root, table, scorer):
    """Restore a quarantined record that is newer than the stored one."""
    # Made up: the field's name is in capitals, which a repair accepts.
    value = b'{"TEXT": "repaired", "created_at": "2024-01-01T00:00:00Z"}'
    late = spark.createDataFrame([(b"b", value, "topic", 0, 11, t(2), 0), (b"a", value, "topic", 0, 4, t(2), 0)], TOPIC_SCHEMA)
    ingest.process_topic_batch(late, 3, scorer, f"{root}/store", f"{root}/quarantine", table.write)
    replay.replay_quarantined_records(spark, f"{root}/store", f"{root}/quarantine", scorer, table.write)
    return {r.message_id: r.text for r in table.read(spark).collect()}


def test_values_that_differ_between_keyed_tables(spark):
    schema = "message_id string, text string, classes map<string,double>"
    nan = float("nan")
    before = [("a", "x", {"i": 1.0, "j": nan}), ("b", None, None), ("c", "x ", {"i": 1.0}), ("gone", "x", None)]
    after = [("a", "x", {"j": nan, "i": 1.0}), ("b", "", None), ("c", "x", {"i": 0.5}), ("new", None, None)]
    found = revisions.changed_values(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert {r.message_id: r.changed for r in found} == {"b": ["text"], "c": ["classes", "text"], "new": ["classes", "text"]}


def test_seen_records_are_remembered_as_intervals(spark, tmp_path):
    # Made-up records; offsets come out of order, with a gap, again later, and on both sides of a block's border.
    border = BLOCK
    batches = [[0, 1, 2, 2, 7], [5, 1, border - 1], [3, 4, 7, 0], [border, border + 1, border - 1, 9]]
    frames = [spark.createDataFrame([(b"k", b"{}", "t", p, o, t(o % 9), 0) for o in own for p in (0, 1)], TOPIC_SCHEMA) for own in batches]
    records = ingest.read_topic_stream(spark, land(spark, frames), max_files=1)
    stream.stream_reject_counts(records, f"{tmp_path}/counts", f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint").awaitTermination()
    distinct = {o for own in batches for o in own}
    totals = stream.latest_totals(spark, f"{tmp_path}/counts", stream.REJECT_COUNTS_SCHEMA).collect()
    assert [(r.outcome, r.records) for r in totals] == [("no_text", 2 * len(distinct))]
    assert sorted(r["offset"] for r in ingest.read_quarantine(spark, f"{tmp_path}/quarantine").where("partition = 1").collect()) == sorted(distinct)
    seen = stream.latest_totals(spark, f"{tmp_path}/counts/seen", SEEN_SCHEMA).where("partition = 0").collect()
    assert sorted((r["first"], r["last"]) for r in seen) == [(0, 5), (7, 7), (9, 9), (border - 1, border - 1), (border, border + 1)]
    stream._reject_batch(frames[3], 3, f"{tmp_path}/counts", f"{tmp_path}/quarantine")  # the last micro-batch runs again
    assert stream.latest_totals(spark, f"{tmp_path}/counts", stream.REJECT_COUNTS_SCHEMA).collect() == totals


def test_newest_rows_are_found_in_few_runs(spark, tmp_path):
    assert [runs_before(n) for n in (0, 1, 2, 3, 4, 7, 8)] == [[], [0], [1], [2, 1], [3], [6, 5, 3], [7]]
    known, expected = NewestRows(spark, str(tmp_path), "message_id STRING, class STRING"), {}
    ids = [f"m{i}" for i in range(12)]
    asked = spark.createDataFrame([(m,) for m in ids[:6]], "message_id STRING")
    for epoch in range(6):
        own = {m: f"{epoch}" for i, m in enumerate(ids) if (i + epoch) % 4 == 0 and epoch != 2}  # one micro-batch is empty
        for _ in range(2 if epoch == 3 else 1):  # one runs twice
            found = {r.message_id: r["class"] for r in known.before(epoch, asked).collect()}
            assert found == {m: c for m, c in expected.items() if m in ids[:6]}
            known.add(epoch, spark.createDataFrame(list(own.items()), "message_id STRING, class STRING"))
        expected |= own
    plan = known.before(6, asked.limit(1))._jdf.queryExecution().executedPlan().toString()
    assert "split#" in plan.split("PartitionFilters: [")[1].split("]")[0]
