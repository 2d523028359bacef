"""The pipeline's stages on documents made up for the tests."""

import random
from collections import defaultdict

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, pass string, kept string"


def prose(seed, n):
    """Words without repeated runs."""
    random.seed(seed)
    vowels, others = "aeiou", "bdklmnprst"
    return " ".join("".join(random.choice(others) + random.choice(vowels) for _ in range(random.randint(1, 3))) for _ in range(n))


def test_stages_keep_clean_documents_and_columns(spark):
    shared = prose(1, 60)
    texts = [prose(100 + i, 120) for i in range(20)]
    texts += [texts[0], texts[1] + " more", shared + " " + prose(2, 80), prose(3, 80) + " " + shared]
    texts += [None, "", "too short", "spam " * 300]
    rows = [(i, text, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", None, "clash", "clash") for i, text in enumerate(texts)]
    rows += [rows[5], (None, prose(4, 90), None, None, None, None, None)]
    docs, seen = spark.createDataFrame(rows, SCHEMA).repartition(3), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, ""), "pipeline-test")
        seen[name] = docs.collect()
        assert name == "packing" or docs.schema.names == [c.split()[0] for c in SCHEMA.split(", ")]
    ids = {name: {r.doc_id for r in found} for name, found in seen.items()}
    assert ids["quality rules"] == {*range(24), None}
    assert ids["near duplicates"] == {*range(20), 22, 23, None}
    assert len(seen["near duplicates"]) == len(ids["near duplicates"])  # the repeated row stays once
    cut = {r.doc_id: r.text for r in seen["repeated passages"]}
    assert cut[3] == texts[3] and cut[5] == texts[5] and len(cut[22].split()) == len(cut[23].split()) == 80 and len(seen["repeated passages"]) == len(seen["near duplicates"])
    for r in seen["source mix"]:
        assert cut[r.doc_id].split()[: len(r.text.split())] == r.text.split() and r.n_chars == len(r.text)
    sequences = defaultdict(int)
    for r in seen["packing"]:
        sequences[r.sequence_id] += r.length
    assert ids["packing"] == ids["source mix"] and max(sequences.values()) <= 2048


def test_pipeline_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
