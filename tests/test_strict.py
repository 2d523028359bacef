"""Borderline inputs with hand-written results; all JSON and times here are made up for the test."""

from datetime import datetime, timedelta

import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from vigil.functions.json import is_json_object
from vigil.functions.times import ISO_TIME
from vigil.operators.envelopes import decode_envelopes
from vigil.operators.users import approx_daily_active_users, user_posting_sessions
from vigil.plans import live


def test_only_whole_json_objects_count(spark):
    good = ['{"text":"a"}', '\n {"text":"a"} ', "{}", '{"a":{"b":[1,2]}}', '{"a":"}{"}']
    bad = ['{"text":"a"} x', "{'text':'a'}", '{"text":NaN}', '{"a":1},"z":{"b":2}', '{"a":1},{"b":2}', '{"a":1}}', '{"a":', "[1]", "null", "3", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string").select("i", is_json_object(F.col("t")).alias("ok")).collect()
    assert [r.ok for r in sorted(rows)] == [True] * len(good) + [False] * len(bad)


def test_numbers_keep_their_text(spark):
    values = [
        '{"text":1.50,"user_id":1e3,"product_category":-0.10}',
        '{"text":{"a" : 1.50, "b": [12345678901234567890.0, "x: 2.0"]},"user_id":"7.0","product_category":true}',
        '{"text":"1.50 \\" , 2.0","user_id":null}',
    ]
    rows = spark.createDataFrame([(bytearray(b"k"), bytearray(v.encode()), 0, i, None) for i, v in enumerate(values)], "key binary, value binary, partition int, offset long, timestamp timestamp")
    got = [(r.text, r.user_id, r.product_category, r.corrupt) for r in decode_envelopes(rows).orderBy("offset").collect()]
    assert got == [
        ("1.50", "1e3", "-0.10", False),
        ('{"a":1.50,"b":[12345678901234567890.0,"x: 2.0"]}', "7.0", "true", False),
        ('1.50 " , 2.0', None, None, False),
    ]


def test_a_time_ends_where_its_text_does(spark):
    rows = spark.createDataFrame([("2024-12-16T08:17:38Z",), ("2024-12-16T08:17:38Z\n",)], "t string")
    assert [r[0] for r in rows.select(F.rlike("t", F.lit(ISO_TIME))).collect()] == [True, False]


def test_sessions_split_only_after_more_than_the_gap(spark):
    start = datetime(2024, 5, 1, 10, 45)
    half = timedelta(minutes=30)
    times = {"exact": [start, start + half, start + 2 * half], "over": [start, start + half + timedelta(microseconds=1)], "hours": [start + k * timedelta(minutes=20) for k in range(9)]}
    rows = [(f"{u}{k}", u, "a", None, {"insult": 1.0}, t, 0, 0, k) for u, own in times.items() for k, t in enumerate(own)]
    table = spark.createDataFrame(rows, "message_id string, user_id string, text string, product_category string, classes map<string,double>, created_at timestamp, batch_id long, partition int, offset long")
    got = sorted((r.user_id, r.session_start, r.session_end, r.messages, r.toxic) for r in user_posting_sessions(table).collect())
    assert got == [
        ("exact", start, start + 2 * half, 3, 3), ("hours", start, start + timedelta(minutes=160), 9, 9),
        ("over", start, start, 1, 1), ("over", times["over"][1], times["over"][1], 1, 1),
    ]
    users = spark.createDataFrame([("", start), (None, start), ("u", start), ("u", start)], "user_id string, created_at timestamp")
    assert [(r.messages, r.users) for r in approx_daily_active_users(users).collect()] == [(4, 2)]


@pytest.mark.parametrize("job", [live.stream_reject_counts_job, live.ingest_scored_by_logits_job])
def test_streams_read_tables_of_several_files(spark, tmp_path, job):
    for name in ("topic_records", "scored_messages", "message_logits", "label_set"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    one, several = job(spark, sf_dir("sf0.001")), job(spark, str(tmp_path))
    assert one.count() == several.count() > 0
    assert one.exceptAll(several).count() == 0 if "classes" not in one.columns else one.select("message_id").exceptAll(several.select("message_id")).count() == 0
