"""Remote scoring through an injected transport (no server) and CSV comment import."""

from __future__ import annotations

import os
import tempfile
import threading
import time

import numpy as np
import pytest

from vigil.operators import encoding
from vigil.operators.remote import Pace, ScoringError, ask, endpoint_scorer, in_order, parse_scores, score_remote, score_text
from vigil.schemas import LABELS
from vigil.sources.comments import read_comment_csv

GOOD = '{"non-toxic": 0.7, "insult": 0.1, "threat": 0.1, "obscenity": "0.1"}'


def fake(responses):
    """A made-up transport replaying fixed (status, body) answers."""
    answers = list(responses)

    def post(text):
        return answers.pop(0)

    return post


def test_parse_scores_rules():
    assert parse_scores(GOOD)["obscenity"] == 0.1
    assert parse_scores('{"non-toxic": 0.7, "insult": 0.1, "threat": 0.1}') is None
    assert parse_scores('{"non-toxic": 0.7, "insult": 0.1, "threat": 0.1, "obscenity": 0.1, "toxic": 0}') is None
    assert parse_scores('{"non-toxic": NaN, "insult": 0.1, "threat": 0.1, "obscenity": 0.1}') is None
    assert parse_scores('{"non-toxic": 1.5, "insult": 0.1, "threat": 0.1, "obscenity": 0.1}') is None
    assert parse_scores("{broken") is None


def test_retries_then_succeeds_or_fails():
    assert score_text("a", fake([(503, ""), (429, ""), (200, GOOD)]), backoff=0)["non-toxic"] == 0.7
    with pytest.raises(ScoringError):
        score_text("a", fake([(500, "")] * 4), retries=3, backoff=0)
    assert score_text("a", fake([(500, "")] * 4), retries=3, backoff=0, null_on_error=True) is None
    with pytest.raises(ScoringError):
        score_text("a", fake([(400, "bad")] * 4), backoff=0)
    assert score_text("a", fake([(204, "")]), backoff=0) is None


def test_calls_overlap_within_their_bound():
    # A made-up transport that takes its time and counts the calls it is answering.
    lock, busy, most = threading.Lock(), 0, 0

    def slow(text):
        nonlocal busy, most
        with lock:
            busy += 1
            most = max(most, busy)
        time.sleep(0.05)
        with lock:
            busy -= 1
        return text.upper()

    texts, start = [f"text {i}" for i in range(40)], time.monotonic()
    assert list(in_order(slow, texts, 8)) == [text.upper() for text in texts]
    assert 1 < most <= 8 and time.monotonic() - start < 40 * 0.05 / 2


def test_a_failure_slows_all_calls_of_a_task():
    pace, start = Pace(0.1), time.monotonic()
    assert ask(fake([(503, None), (200, GOOD)]), 2, LABELS, pace)[0]["obscenity"] == 0.1
    assert time.monotonic() - start >= 0.1
    pace.failed(1)
    assert ask(fake([(204, None)]), 2, LABELS, pace) == (None, None) and time.monotonic() - start >= 0.3
    assert ask(fake([(200, "{}")]), 1, LABELS, pace) == (None, "unusable 200 body")


def test_score_remote_adds_maps(spark):
    # Made-up texts scored by a transport that answers from the text length.
    def make():
        def post(text):
            p = 0.9 if text and len(text) < 5 else 0.2
            rest = (1 - p) / 3
            return 200, f'{{"non-toxic": {p}, "insult": {rest}, "threat": {rest}, "obscenity": {rest}}}'

        return post

    df = spark.createDataFrame([("1", "ok"), ("2", "much longer text")], "message_id string, text string")
    rows = {r["message_id"]: r["classes"] for r in score_remote(df, make).collect()}
    assert rows["1"]["non-toxic"] == 0.9 and rows["2"]["non-toxic"] == 0.2


def test_csv_import_keeps_quotes_and_line_breaks(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "comments.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up comments with a comma, a quote and a line break inside fields.
        f.write('comment,toxic,label\n"Привет, мир",0.0,non-toxic\n"он сказал ""нет""\nи ушёл",1.0,insult\n')
    with_header = read_comment_csv(spark, path, header=True).collect()
    assert [r["comment"] for r in with_header] == ["Привет, мир", 'он сказал "нет"\nи ушёл']
    assert read_comment_csv(spark, path, header=False).count() == 3


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_records_may_cross_the_parts_of_a_file(spark, end):
    # Made-up comments. Every file is one character longer at its start, so parts end at every place of the rest.
    rest = ['"a, ""b""\n\n""c""",1.0,insult', "", "plain,0.0,", '"","1.0",threat', '"""",0.0,"x\ny"', "only one", '"\n",,', "ёж,0.0,non-toxic"]
    folder = tempfile.mkdtemp()
    for i in range(40):
        with open(os.path.join(folder, f"{i}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(end.join(["comment,toxic,label", "x" * (i + 1) + ",1.0,insult", *rest]) + (end if i % 2 else ""))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = {header: sorted(map(repr, spark.read.csv(folder, header=header, multiLine=True, escape='"').toDF("comment", "toxic", "label").collect())) for header in (True, False)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "41")
    try:
        for header, expected in whole.items():
            assert sorted(map(repr, read_comment_csv(spark, folder, header).collect())) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_predict_texts_lowest_index_on_ties(spark):
    # Made-up texts, and a model that gives two classes the same logit as soon as a text has a word.
    first_word = encoding.SPECIAL_IDS

    def make_model():
        def predict(input_ids, attention_mask):
            logits = np.zeros((len(input_ids), 4), dtype=np.float32)
            logits[(input_ids >= first_word).any(axis=1), 1:3] = 1
            return logits

        return predict

    df = spark.createDataFrame([("a", "злой угроза"), ("b", "")], "message_id string, text string")
    rows = {r["message_id"]: r for r in encoding.predict_texts(df, make_model, ["non-toxic", "insult", "threat", "obscenity"]).collect()}
    assert rows["a"]["prediction"] == 1 and rows["b"]["prediction"] == 0
    assert abs(sum(rows["a"]["classes"].values()) - 1) < 1e-9


def test_records_are_tried_again_until_their_calls_run_out(spark):
    # Made-up answers of an endpoint.
    bad = '{"non-toxic": 0.7, "non-toxic": 0.7, "insult": 0.1, "threat": 0.1, "obscenity": 0.1}'
    answers = {
        "good": [(200, GOOD)], "third": [(503, None), (400, "x"), (200, GOOD)], "fourth": [(500, "")] * 3 + [(200, GOOD)],
        "repaired": [(200, bad), (200, GOOD)], "none": [], "empty": [(204, None), (200, GOOD)], "short": [(429, "")],
    }
    rows = [(i, name, k, k, *answer) for i, (name, own) in enumerate(answers.items()) for k, answer in enumerate(own)]
    log = spark.createDataFrame([(0, i, k, r, status, body) for i, _, k, r, status, body in rows], "partition int, offset long, attempt int, response_id long, status int, body string")
    records = spark.createDataFrame([(0, i, name) for i, name in enumerate(answers)], "partition int, offset long, text string")
    got = {r.text: r.classes for r in endpoint_scorer(log)(records).collect()}
    assert {name for name, classes in got.items() if classes} == {"good", "third", "repaired"} and len(got) == len(answers)
    assert got["third"]["obscenity"] == 0.1
