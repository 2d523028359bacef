"""Comment import, scoring, training, encoding and inference."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from conftest import duck, sf_dir
from vigil.operators import encoding
from vigil.operators.current import CURRENT_MESSAGES_SQL, resolve_current_messages
from vigil.operators.lexicon import word_list_scorer
from vigil.plans import corpus as jobs
from vigil.sources.tables import scan_messages

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
LABELS = ["non-toxic", "insult", "threat", "obscenity"]


def _comment_texts(folder):
    rows = duck(folder).sql("SELECT comment, toxic, label FROM labeled_comments").fetchall()
    return Counter(c for c, t, l in rows if not (c == "comment" and t == "toxic" and l == "label"))


def _valid_map(classes):
    return sorted(classes) == sorted(LABELS) and all(0 <= v <= 1 for v in classes.values()) and abs(sum(classes.values()) - 1) <= 1e-6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_import_keeps_every_comment_with_new_ids(spark, scale):
    folder = sf_dir(scale)
    rows = jobs.import_comments_job(spark, folder).collect()
    assert Counter(r["text"] for r in rows) == _comment_texts(folder)
    ids = [r["message_id"] for r in rows]
    assert len(set(ids)) == len(ids) and all(UUID4.match(i) for i in ids)


def test_header_false_keeps_header_row(spark):
    # A made-up corpus whose first row repeats the column names.
    df = spark.createDataFrame([("comment", "toxic", "label"), ("a", "0.0", "non-toxic")], "comment string, toxic string, label string")
    assert jobs.import_comments(df, header=False).count() == 2
    assert jobs.import_comments(df, header=True).count() == 1


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_bulk_scoring_gives_valid_maps(spark, scale):
    folder = sf_dir(scale)
    rows = jobs.bulk_score_corpus_job(spark, folder).collect()
    assert Counter(r["text"] for r in rows) == _comment_texts(folder)
    assert all(_valid_map(r["classes"]) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifier_held_out_quality(spark, scale):
    predictions = jobs.fit_toxicity_classifier_job(spark, sf_dir(scale)).toPandas()
    held = predictions[predictions.held_out]
    assert 0.15 <= len(held) / len(predictions) <= 0.25
    assert (held.predicted == held.label).mean() >= 0.75
    for label in LABELS[1:]:
        rows = held[held.label == label]
        if len(rows) >= 20:
            assert (rows.predicted == label).mean() >= 0.5


def test_rescore_covers_current_messages_with_text(spark):
    folder = sf_dir("sf0.01")
    rows = jobs.rescore_with_fitted_classifier_job(spark, folder).collect()
    expected = duck(folder).sql(f"WITH c AS ({CURRENT_MESSAGES_SQL}) SELECT count(*) FROM c WHERE text IS NOT NULL").fetchall()[0][0]
    assert len(rows) == expected == len({r["message_id"] for r in rows})
    assert all(_valid_map(r["classes"]) for r in rows)


def test_scores_become_new_versions_in_the_store(spark, tmp_path):
    folder, additions = sf_dir("sf0.001"), str(tmp_path / "additions")
    before = {r["message_id"]: r for r in resolve_current_messages(scan_messages(spark, folder)).collect()}
    comments = {r["message_id"] for r in jobs.bulk_score_corpus_job(spark, folder, additions).collect()}
    rescored = {r["message_id"]: r["classes"] for r in jobs.rescore_with_fitted_classifier_job(spark, folder, additions).collect()}
    store = jobs.message_store(spark, folder, additions)
    after = {r["message_id"]: r for r in resolve_current_messages(store).collect()}
    assert set(after) == set(before) | comments
    assert set(rescored) == {m for m, r in after.items() if r["text"] is not None}
    for message, row in after.items():
        assert row["classes"] == rescored.get(message, row["classes"])
        if message in before:
            assert (row["text"], row["user_id"], row["created_at"]) == tuple(before[message][c] for c in ("text", "user_id", "created_at"))
            assert message in rescored or row["classes"] == before[message]["classes"]
    written = store.where("partition = -1")
    assert written.count() == written.select("offset").distinct().count() == len(comments) + len(rescored)


def test_word_lists_score_every_learnt_word(spark):
    # Made-up word lists and texts; one list is far longer than any text.
    lists = spark.createDataFrame([(f"слово{chr(1072 + i // 30)}{chr(1072 + i % 30)}", "insult") for i in range(900)] + [("привет", "non-toxic")], "word string, class string")
    texts = spark.createDataFrame([(1, "СЛОВОАА, словоъъ словоаа"), (2, "привет"), (3, None), (4, ""), (5, "привет")], "id int, text string")
    got = {r["id"]: r["classes"] for r in word_list_scorer(lists, LABELS)(texts).collect()}
    e = np.exp
    assert np.isclose(got[1]["insult"], e(3) / (e(3) + 3)) and np.isclose(got[2]["non-toxic"], e(1) / (e(1) + 3))
    assert got[5] == got[2] and got[3] == got[4] == dict.fromkeys(LABELS, 0.25)


def test_encoding_layout(spark):
    # Made-up texts: one long, one empty, one null.
    texts = spark.createDataFrame([("a", "Привет мир " * 40), ("b", ""), ("c", None)], "message_id string, text string")
    rows = {r["message_id"]: r for r in encoding.encode_texts(texts).collect()}
    for r in rows.values():
        assert len(r["input_ids"]) == len(r["attention_mask"]) == 50
        assert r["input_ids"][0] == encoding.CLS
    ids = rows["a"]["input_ids"]
    assert rows["a"]["attention_mask"] == [1] * 50 and ids[-1] == encoding.SEP
    assert ids[1:3] * 24 == ids[1:-1] and ids[1] != ids[2] and min(ids[1:3]) >= encoding.SPECIAL_IDS
    for name in "bc":
        assert rows[name]["input_ids"] == [encoding.CLS, encoding.SEP] + [0] * 48 and rows[name]["attention_mask"] == [1, 1] + [0] * 48


def test_model_weighs_words_by_class(spark):
    # Made-up comments: half of them insults, all with a word that the others lack.
    corpus = spark.createDataFrame([("злой раз", "insult"), ("злой два", "insult"), ("добрый раз", "non-toxic"), ("Добрый два", "non-toxic")], "comment string, label string")
    texts = spark.createDataFrame([("a", "злой раз"), ("b", "добрый, добрый"), ("c", None), ("d", "иное")], "message_id string, text string")
    model = encoding.naive_bayes_model(corpus, ["non-toxic", "insult"])
    got = {r["message_id"]: r["logits"] for r in encoding.infer_logits(encoding.encode_texts(texts), model).collect()}
    prior, low, high = np.log(0.5), np.log(0.5), np.log(1.5)
    assert np.allclose(got["a"], [prior + low, prior + high]) and np.allclose(got["b"], [prior + 2 * high, prior + 2 * low])
    assert np.allclose(got["c"], [prior, prior]) and np.allclose(got["d"], [prior, prior])


def test_predictions_follow_the_labels(spark):
    folder = sf_dir("sf0.1")
    rows = jobs.predict_texts_job(spark, folder).collect()
    assert len({r["text"] for r in rows}) == len(rows)
    assert all(_valid_map(r["classes"]) and r["class"] == LABELS[r["prediction"]] for r in rows)
    assert all(r["classes"][r["class"]] == max(r["classes"].values()) for r in rows)
    labelled = dict(duck(folder).sql("SELECT comment, min(label) FROM labeled_comments WHERE comment IS NOT NULL GROUP BY 1 HAVING count(DISTINCT label) = 1").fetchall())
    hits = [r["class"] == labelled[r["text"]] for r in rows if labelled.get(r["text"]) in LABELS]
    assert len(hits) >= 500 and np.mean(hits) >= 0.7
