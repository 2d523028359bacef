"""The jobs on whole tables: one row per document, with the columns that the jobs add."""

import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from vigil.llm import jobs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(os.path.join(folder, "documents.parquet"))
    return dict(zip(table.column("doc_id").to_pylist(), table.column("text").to_pylist()))


def test_shards(spark, folder, texts):
    rows = jobs.balanced_shards_job(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
    counts = Counter(r.shard for r in rows)
    assert sorted(counts) == list(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(shard, slot) for shard, n in counts.items() for slot in range(n)}


def test_mix(spark, folder, texts):
    rows = jobs.source_mix_job(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((text or "").encode().split()) for i, text in texts.items()}
    assert all(0 <= r.taken <= 2 * r["size"] and (r.first_slot is not None) == (r.taken > 0) for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size, r.target] += r.taken
        target[r.source_size, r.target] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


@pytest.mark.parametrize("job", [jobs.token_counts_job, jobs.tokeniser_fertility_job, jobs.shingle_overlap_job, jobs.repeated_passages_job])
def test_one_row_per_document(spark, folder, texts, job):
    assert sorted(r.doc_id for r in job(spark, folder).select("doc_id").collect()) == sorted(texts)
