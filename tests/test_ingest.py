"""Topic decoding, validation and audits against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sf_dir
from vigil.functions.times import parse_created_at
from vigil.operators import envelopes
from vigil.plans import ingest as jobs
from vigil.streaming.ingest import newest_of_distinct

CASES = [
    (jobs.decode_envelopes_job, envelopes.DECODE_ENVELOPES_SQL),
    (jobs.conform_messages_job, envelopes.CONFORM_MESSAGES_SQL),
    (jobs.quarantine_rejects_job, envelopes.QUARANTINE_REJECTS_SQL),
    (jobs.reject_reason_counts_job, envelopes.REJECT_REASON_COUNTS_SQL),
    (jobs.partition_offset_audit_job, envelopes.PARTITION_OFFSET_AUDIT_SQL),
    (jobs.replay_duplicate_audit_job, envelopes.REPLAY_DUPLICATE_AUDIT_SQL),
    (jobs.late_arrival_report_job, envelopes.LATE_ARRIVAL_REPORT_SQL),
    (jobs.arrival_rate_by_hour_job, envelopes.ARRIVAL_RATE_BY_HOUR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = sf_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def test_time_forms(spark):
    # Made-up creation times in every accepted form and several invalid ones.
    cases = [
        ("2024-04-20T01:15:30+03:00", dt.datetime(2024, 4, 19, 22, 15, 30)),
        ("2024-12-16T08:17:38Z", dt.datetime(2024, 12, 16, 8, 17, 38)),
        ("2024-12-16 08:17:38", dt.datetime(2024, 12, 16, 8, 17, 38)),
        ("2024-12-16 08:17:38.25", dt.datetime(2024, 12, 16, 8, 17, 38, 250000)),
        ("2024-12-16T08:17:38-04:00", dt.datetime(2024, 12, 16, 12, 17, 38)),
        ("20-04-2024 10:15:30", dt.datetime(2024, 4, 20, 10, 15, 30)),
        ("31-02-2024 10:15:30", None),
        ("soon", None),
        ("10:15:30", None),
        ("2024", None),
        ("", None),
        ("2024-12-16T24:00:00Z", None),
        ("2024-12-16T08:17:38.1234567Z", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_created_at(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_payload_edge_cases(spark):
    # Made-up topic records with broken, partial and odd JSON payloads.
    rows = [
        (b"k1", b'{"text":"a","user_id":7,"x":1}', 0, 1),
        (b"k2", b'{"text":""}', 0, 2),
        (b"k3", b'{"text":{"k": 1}}', 0, 3),
        (b"k4", b'{"Text":"a"}', 0, 4),
        (b"k5", b"{broken", 0, 5),
        (b"k6", b'[{"text":"a"}]', 0, 6),
        (b"k7", b"null", 0, 7),
        (b"k8", b"", 0, 8),
        (b"k9", None, 0, 9),
        (None, b'{"text":"a"}', 0, 10),
    ]
    df = spark.createDataFrame(rows, "key binary, value binary, partition int, offset long").withColumn(
        "timestamp", F.current_timestamp()
    )
    decoded = {r["offset"]: r for r in envelopes.decode_envelopes(df).collect()}
    assert decoded[1]["user_id"] == "7" and decoded[1]["text"] == "a"
    assert decoded[2]["text"] == "" and not decoded[2]["corrupt"]
    assert decoded[3]["text"] == '{"k":1}'
    assert decoded[4]["text"] is None and not decoded[4]["corrupt"]
    assert [decoded[i]["corrupt"] for i in (5, 6, 7, 8, 9)] == [True, True, True, False, False]
    reasons = {r["offset"]: r["reject_reason"] for r in envelopes.conform_messages(envelopes.decode_envelopes(df)).collect()}
    assert reasons[4] == "no_text" and reasons[5] == "bad_json" and reasons[8] == "no_text" and reasons[10] == "no_id"
    assert reasons[1] == "bad_time"


def test_newest_records_are_found_without_their_texts(spark):
    # Made-up records: by offset within a partition, then by arrival, then by partition.
    rows = [("a", 0, 1, 9, "older"), ("a", 0, 2, 1, "newest there"), ("a", 1, 1, 5, "newest"), ("b", 0, 3, 4, None), ("b", 1, 2, 4, ""), ("c", 0, 4, 1, None)]
    records = spark.createDataFrame(rows, "message_id string, partition int, offset long, timestamp long, text string")
    newest = newest_of_distinct(records)
    assert newest.columns == records.columns
    assert sorted((r.message_id, r.text) for r in newest.collect()) == [("a", "newest"), ("b", ""), ("c", None)]
    found = [line for line in newest._jdf.queryExecution().optimizedPlan().toString().splitlines() if "max_by" in line]
    assert found and not any("text" in line for line in found)
