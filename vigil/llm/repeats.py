"""Remove passages that also occur elsewhere.

A repeated passage is found by counting windows of consecutive words, not by
running every document through suffix automata of all the others: automata of
a whole corpus neither fit in memory nor can be sent to every task, while
counts merge wherever they meet and give the same maximal passages.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.tables import written
from vigil.llm.words import mix, run_hashes, slices, word_hashes
from vigil.session import ship_package

#: What tells texts apart: with the id, a hash of 64 bits is enough for any number of texts.
KEY = ["doc_key", "text_key"]
#: Words of the short run that stands for all windows around it.
ANCHOR = 8
_WORD = re.compile(rb"[^ \t-\r]+")


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of the smallest; of equal ones, the first."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        reach += step
    return best


def stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut a text's windows into stretches that share an anchor.

    The anchor of a window is its short run of words with the smallest hash, so
    equal windows have equal anchors. Returns per stretch the anchor's hash, a
    hash of all words that the stretch covers, its first window and its length.
    """
    windows = run_hashes(words, window)
    if not len(windows):
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    anchors = run_hashes(words, ANCHOR)
    places = first_smallest(anchors, window - ANCHOR + 1)
    firsts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    lengths = np.diff(np.append(firsts, len(windows)))
    # The first and the last window of a stretch overlap or touch, so they cover all of it.
    covered = mix(mix(windows[firsts]) + windows[firsts + lengths - 1] + lengths.astype(np.uint64))
    return anchors[places[firsts]], covered, firsts, lengths


def _batch(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64) if c else [], pa.int64()) for c in columns], names=names)


def _find_stretches(texts: DataFrame, window: int) -> DataFrame:
    names = ["anchor", "covered", "first", "length", *KEY]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=1):
            found = []
            hashes = word_hashes([(text or "").encode("utf-8").split() for text in batch.column(1).to_pylist()])
            for doc, key, words in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), hashes):
                if len(words) >= window:
                    parts = stretches(words, window)
                    found.append((*parts, *(np.full(len(parts[0]), part, dtype=np.int64) for part in (doc, key))))
            yield _batch(list(zip(*found)), names) if found else _batch([[]] * 6, names)

    return texts.select("doc_key", "text", "text_key").mapInArrow(find, ", ".join(f"{n} long" for n in names))


def _list_windows(texts: DataFrame, window: int) -> DataFrame:
    """The windows of the stretches in ``spans``: ``window`` (its hash), ``first`` and the text's key."""
    names = ["window", "first", *KEY]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=1):
            found = []
            hashes = word_hashes([text.encode("utf-8").split() for text in batch.column(1).to_pylist()])
            for doc, key, spans, words in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), hashes):
                places = np.concatenate([np.arange(span["first"], span["first"] + span["length"]) for span in spans])
                found.append((run_hashes(words, window)[places], places, *(np.full(len(places), part, dtype=np.int64) for part in (doc, key))))
            yield _batch(list(zip(*found)), names) if found else _batch([[]] * 4, names)

    return texts.select("doc_key", "text", "text_key", "spans").mapInArrow(windows, ", ".join(f"{n} long" for n in names))


def _spans(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(F.collect_set(F.struct("first", "length")).alias("spans"))


def cut_words(text: str, spans: list[dict], window: int) -> tuple[int, int, bytes, str]:
    """Words, removed words, the kept words joined by spaces, and the text without the removed ones."""
    data = text.encode("utf-8")
    words = data.split()
    if not spans:
        return len(words), 0, b" ".join(words), text
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, [span["first"] for span in spans], 1)
    np.add.at(change, [span["first"] + span["length"] + window - 1 for span in spans], -1)
    gone = np.cumsum(change)[:-1] > 0
    kept = [word for word, removed in zip(words, gone) if not removed]
    rest, at = [], 0
    for match, removed in zip(_WORD.finditer(data), gone):
        if removed:
            rest.append(data[at : match.start()] if at < match.start() and not data[at : match.start()].isspace() else b"")
            at = match.end()
    return len(words), int(gone.sum()), b" ".join(kept), (b"".join(rest) + data[at:]).decode("utf-8")


def remove_repeats(documents: DataFrame, window: int = 35, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every word inside a window of ``window`` words that occurs anywhere else too.

    ``documents`` has ``doc_id`` and ``text``. Windows lie within one document
    and are judged on the texts as given. Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (of the kept words joined by one space) and
    ``text``, which keeps the white space around kept words; with ``carry``,
    also ``carried``, a struct of those columns of the input.

    All copies of a passage go, the first one too, also if they lie in one
    document or overlap. A null text has no words and becomes an empty one; a
    text shorter than the window stays as it is. A repeated row is another
    copy, so both lose all their windows. An empty table gives an empty one;
    other columns are ignored.

    Windows are first compared by the few short runs that stand for them
    (:func:`stretches`). Where a run occurs again, whole stretches are compared,
    and single windows only where stretches differ. Every comparison is a count
    that is summed before it is shuffled, so a passage may occur in any number
    of documents.
    """
    ship_package(documents.sparkSession)
    carried = [F.struct(*carry).alias("carried")] if carry else []
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *carried)
    texts = texts.withColumns({"doc_key": F.coalesce("doc_id", F.lit(0).cast("long")), "text_key": F.xxhash64("text")})
    found = written(_find_stretches(texts, window), "repeat-stretches")
    again = (
        found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("covered").alias("low"), F.max("covered").alias("high"))
        .where("n > 1").select("anchor", (F.col("low") == F.col("high")).alias("alike"))
    )
    found = written(found.join(again, "anchor").select(*KEY, "first", "length", "alike"), "repeat-anchors")
    differing = texts.select(*KEY, "text").join(_spans(found.where("not alike")), KEY)
    windows = written(_list_windows(differing, window), "repeat-windows")
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    single = windows.join(twice, "window", "left_semi").select(*KEY, "first", F.lit(1).cast("long").alias("length"))
    spans = _spans(found.where("alike").select(*KEY, "first", "length").unionByName(single))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=1):
            rows = [cut_words(text, spans or [], window) for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            columns = {
                "doc_id": batch.column(0),
                "n_words": pa.array([row[0] for row in rows], pa.int64()),
                "n_removed": pa.array([row[1] for row in rows], pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(row[2]).hexdigest() for row in rows], pa.string()),
                "text": pa.array([row[3] for row in rows], pa.string()),
            }
            if carry:
                columns["carried"] = batch.column(3)
            yield pa.RecordBatch.from_pydict(columns)

    known = texts.join(spans, KEY, "left").select("doc_id", "text", "spans", *(["carried"] if carry else []))
    schema = T.StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_sha256 string, text string")
    return known.mapInArrow(cut, T.StructType([*schema, *(known.schema[3:])]))
