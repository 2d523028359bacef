"""Repairing, resending and erasing messages, and the ingest scored by the endpoint's log."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of_spark, sf_dir
from vigil.operators import erasure
from vigil.operators.envelopes import conform_messages, decode_envelopes
from vigil.operators.revisions import rescore_queue
from vigil.operators.scoring import response_classes
from vigil.plans import live, upkeep
from vigil.plans.ingest import quarantine_rejects_job
from vigil.plans.summaries import current_messages
from vigil.schemas import TOPIC_SCHEMA
from vigil.session import data_run_dir
from vigil.sources.store import subfolders
from vigil.sources.tables import read_published, read_table, scan_messages
from vigil.streaming import ingest
from vigil.streaming.replay import replay_quarantined_records

DAY = datetime(2024, 5, 1)


def test_repaired_records_are_restored_unless_newer_ones_exist(spark, tmp_path):
    # Made-up topic records; the last field says what becomes of a rejected one.
    good = '"created_at":"2024-01-02T03:04:05Z"'
    rows = [
        ("a", '{"Text":"first",%s}' % good, "superseded"), ("a", '{"text":"second",%s}' % good, None),
        ("b", '{"text":"old",%s}' % good, None), ("b", '{"TEXT":2.50,"tExt":"small","created_at":"soon"}', "restored"),
        ("c", '{"text":null,"Text":"x",%s}' % good, "rejected"), ("d", '{"text":"no time"}', "restored"),
        (None, '{"Text":"nobody"}', "rejected"), ("e", '{"Text":"cut', "rejected"), ("f", "", "rejected"),
        ("g", '{"Text":"1"}', "superseded"), ("g", '{"Text":"2"}', "restored"), ("h", '{"teKt":"x"}', "rejected"),
    ]
    table = [(key and key.encode(), value.encode(), "t", 0, i, DAY, 0) for i, (key, value, _) in enumerate(rows)]
    spark.createDataFrame(table, TOPIC_SCHEMA).write.parquet(f"{tmp_path}/topic")
    scorer = lambda df: df.withColumn("classes", F.create_map(F.lit("insult"), F.lit(1.0)))
    store, quarantine = live.run_ingest(spark, ingest.read_topic_stream(spark, f"{tmp_path}/topic"), scorer, "replay-test")
    got = {r["offset"]: r for r in replay_quarantined_records(spark, store, quarantine, scorer).collect()}
    assert {i: r.outcome for i, r in got.items()} == {i: outcome for i, (_, _, outcome) in enumerate(rows) if outcome}
    assert (got[3].text, got[3].created_at, got[5].created_at, got[4].text, got[4].created_at) == ("2.50", DAY, DAY, None, None)
    stored = {r.message_id: r.text for r in ingest.read_ingested_store(spark, store).collect()}
    assert stored == {"a": "second", "b": "2.50", "d": "no time", "g": "2"}
    assert {r["offset"] for r in ingest.read_quarantine(spark, quarantine).collect()} == {i for i, r in got.items() if r.outcome == "rejected"}
    again = replay_quarantined_records(spark, store, quarantine, scorer)
    assert {r.outcome for r in again.collect()} == {"rejected"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resent_messages_read_back_unchanged(spark, scale):
    sent = upkeep.republish_unscored_messages_job(spark, sf_dir(scale))
    place = Window.orderBy("key")
    landed = sent.withColumns({"partition": F.lit(0), "offset": F.row_number().over(place).cast("long"), "timestamp": F.lit(DAY)})
    columns = ["message_id", "text", "user_id", "product_category", "created_at"]
    read = conform_messages(decode_envelopes(landed))
    assert read.where("reject_reason is not null").count() == 0
    current = current_messages(spark, sf_dir(scale))
    expected = current.join(rescore_queue(current).select("message_id"), "message_id").where("text is not null and created_at is not null and message_id != ''")
    assert_same_rows(rows_of_spark(read.select(*columns)), rows_of_spark(expected.select(*columns)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erased_users_leave_nothing_behind(spark, scale, tmp_path):
    folder = sf_dir(scale)
    given = [r.user_id for r in scan_messages(spark, folder).where("user_id is not null").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(5).collect()] + ["unknown"]
    rejected = {(r.partition, r.offset) for r in quarantine_rejects_job(spark, folder).select("partition", "offset").collect()}
    report = upkeep.erase_users(spark, folder, spark.createDataFrame([(u,) for u in given], "user_id string"), str(tmp_path)).collect()
    tables = {"store": scan_messages(spark, folder), "topic": decode_envelopes(read_table(spark, folder, "topic_records"))}
    records = {(s, r.partition, r.offset): (r.message_id, r.user_id) for s, t in tables.items() for r in t.select("partition", "offset", "message_id", "user_id").collect()}
    gone = set()
    for row in report:
        own = {m for m, u in records.values() if u == row.user_id and m}
        erased = {place for place, (m, u) in records.items() if u == row.user_id or m in own}
        gone |= erased
        assert (row.messages, row.store_records, row.topic_records) == (len(own), *(sum(p[0] == s for p in erased) for s in tables))
    assert len(report) == len(given) and gone
    for source, name in (("store", "scored_messages"), ("topic", "topic_records")):
        left = {(source, r.partition, r.offset) for r in read_table(spark, str(tmp_path), name).select("partition", "offset").collect()}
        assert left == {place for place in records if place[0] == source} - gone
    kept = {place for place in rejected if ("topic", *place) not in gone}
    for path in (data_run_dir(spark, folder, "quarantine"), data_run_dir(spark, str(tmp_path), "quarantine")):
        assert {(r.partition, r.offset) for r in read_published(spark, path).select("partition", "offset").collect()} == kept
    assert len([name for name in subfolders(spark, data_run_dir(spark, folder, "quarantine")) if name.startswith("version-")]) == 1


def test_records_to_erase_need_one_join(spark):
    # Made-up records; the last field says whether erasing "u" takes them.
    rows = [
        ("store", "a", "u", 1, True), ("topic", "a", None, 2, True), ("topic", "a", "x", 3, True), ("topic", None, "u", 4, True), ("topic", "", "u", 5, True),
        ("topic", "", "x", 6, False), ("topic", None, None, 7, False), ("store", "b", "x", 8, False), ("store", "a", "u", 1, True),
    ]
    table = spark.createDataFrame([(*row, 0) for row in rows], "source string, message_id string, user_id string, offset long, goes boolean, partition int")
    records = erasure.with_given(table.drop("goes"), spark.createDataFrame([("u",), ("u",), (None,)], "user_id string"))
    assert records.count() == len(rows)
    owned = erasure.owned_messages(records).collect()
    assert [(r.user_id, r.message_id) for r in owned] == [("u", "a")]
    found = erasure.records_to_erase(records.localCheckpoint(), spark.createDataFrame(owned))
    assert sorted((r.user_id, r.offset) for r in found.collect()) == [("u", offset) for offset in range(1, 6)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_endpoint_scores_follow_the_log(spark, scale):
    folder = sf_dir(scale)
    stored = {r.message_id: r for r in live.backlog_rows(read_table(spark, folder, "topic_records"), lambda df: df.withColumn("classes", F.lit(None))).collect()}
    answers = defaultdict(list)
    for r in read_table(spark, folder, "score_responses").withColumn("classes", response_classes()).orderBy("attempt", "response_id").collect():
        answers[r.partition, r.offset].append(r)
    got = upkeep.ingest_scored_by_endpoint_job(spark, folder).collect()
    assert sorted(r.message_id for r in got) == sorted(stored)
    for r in got:
        tried = answers[stored[r.message_id].partition, stored[r.message_id].offset][:3]
        final = [a for a in tried if not (400 <= a.status <= 599 or a.status == 200 and a.classes is None)]
        assert r.classes == (final[0].classes if final and final[0].status == 200 else None)
        assert (r.text, r.created_at) == (stored[r.message_id].text, stored[r.message_id].created_at)
    assert any(r.classes for r in got)


def test_micro_batches_go_to_any_connector(spark, tmp_path):
    records = live.topic_stream(spark, sf_dir("sf0.001"))
    scorer = lambda df: df.withColumn("classes", F.create_map(F.lit("insult"), F.lit(1.0)))
    query = ingest.ingest_stream(records, scorer, f"{tmp_path}/store", f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint", sink=ingest.keyed_sink("json", path=f"{tmp_path}/keyed"))
    query.awaitTermination()
    sent = spark.read.json(f"{tmp_path}/keyed")
    assert sent.count() == ingest.read_ingested_store(spark, f"{tmp_path}/store").count() > 0
    assert set(sent.columns) <= set(ingest.KEYED_COLUMNS)
