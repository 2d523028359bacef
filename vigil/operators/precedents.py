"""The texts most similar to given ones, by the words they share, and how they were judged.

A word weighs ``ln(N / n)``: ``N`` texts in all, ``n`` with the word. Similarity
is the cosine of two texts' weights. The texts asked about are few; their words go to
every task, which compares its own texts with them and hands on only the best
matches, so no pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.scores import is_scored, top_entry
from vigil.functions.text import norm_text, words
from vigil.schemas import CLEAN
from vigil.session import ship_package

#: Texts asked about in one pass over all texts, and texts that a task compares with them at once.
ASKED_AT_ONCE = 2_000
TEXTS_AT_ONCE = 500

_MATCHES = pa.schema([("asked_id", pa.int64()), ("text_id", pa.int64()), ("similarity", pa.float64())])


def judged_texts(current: DataFrame) -> DataFrame:
    """Distinct normalised texts of scored messages, with the messages that passed and failed."""
    passed = top_entry(F.col("classes"))["class"] == CLEAN
    normed = current.where(is_scored(F.col("classes"))).select(norm_text(F.col("text")).alias("text"), passed.alias("ok"))
    return normed.where("text is not null").groupBy("text").agg(F.count_if("ok").alias("passed"), F.count_if(~F.col("ok")).alias("failed"))


def word_vectors(texts: DataFrame, weights_path: str) -> DataFrame:
    """Per text with words: the numbers and squared weights of its words, and their sum.

    ``texts`` has ``text_id`` and ``text``. Word numbers are given in the table written to ``weights_path``.
    """
    total = texts.count()
    entries = texts.select("text_id", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    weight = F.pow(F.log(F.lit(float(total)) / F.col("count")), F.lit(2.0))
    weights = entries.groupBy("word").count().select("word", weight.alias("weight")).where("weight > 0")
    weights.withColumn("word_no", F.monotonically_increasing_id()).write.parquet(weights_path)
    weighted = entries.join(texts.sparkSession.read.parquet(weights_path), "word")
    return weighted.groupBy("text_id").agg(F.collect_list(F.struct("word_no", "weight")).alias("words"), F.sum("weight").alias("norm"))


def best_matches(vectors: DataFrame, asked: list, k: int) -> DataFrame:
    """Each task's ``k`` best matches for every row of ``asked`` (rows of ``vectors``), the text itself left out."""
    asked_ids = np.array([row["text_id"] for row in asked])
    asked_norms = np.sqrt([row["norm"] for row in asked])
    postings = np.array([(w["word_no"], i, w["weight"]) for i, row in enumerate(asked) for w in row["words"]], dtype="i8,i8,f8")
    postings.sort(order="f0")
    numbers, firsts, counts = np.unique(postings["f0"], return_index=True, return_counts=True)
    ship_package(vectors.sparkSession)
    shared = vectors.sparkSession.sparkContext.broadcast((asked_ids, asked_norms, postings["f1"], postings["f2"], numbers, firsts, counts))

    def similarities(ids: np.ndarray, norms: np.ndarray, rows: np.ndarray, word_nos: np.ndarray) -> np.ndarray:
        asked_ids, asked_norms, holder, weight, numbers, firsts, counts = shared.value
        at = np.minimum(np.searchsorted(numbers, word_nos), len(numbers) - 1)
        hit = numbers[at] == word_nos
        at, rows = at[hit], rows[hit]
        many = counts[at]
        posting = np.repeat(firsts[at] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        cells = np.repeat(rows, many) * len(asked_ids) + holder[posting]
        common = np.bincount(cells, weight[posting], minlength=len(ids) * len(asked_ids)).reshape(len(ids), -1)
        return np.where(ids[:, None] == asked_ids, 0.0, common / np.outer(np.sqrt(norms), asked_norms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked_ids = shared.value[0]
        best = np.zeros((0, len(asked_ids)))
        best_ids = np.zeros((0, len(asked_ids)), dtype=np.int64)
        for batch in (whole.slice(i, TEXTS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            ids, norms = (batch.column(i).to_numpy() for i in (0, 1))
            rows = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
            found = similarities(ids, norms, rows, batch.column(2).flatten().to_numpy())
            best = np.vstack([best, found])
            best_ids = np.vstack([best_ids, np.broadcast_to(ids[:, None], found.shape)])
            order = np.argsort(-best, axis=0, kind="stable")[:k]
            best, best_ids = np.take_along_axis(best, order, 0), np.take_along_axis(best_ids, order, 0)
        kept, columns = np.nonzero(best > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(asked_ids[columns]), pa.array(best_ids[kept, columns]), pa.array(best[kept, columns])], schema=_MATCHES
        )

    narrow = vectors.select("text_id", "norm", F.col("words.word_no"))
    return narrow.mapInArrow(search, "asked_id long, text_id long, similarity double")


def review_precedents(current: DataFrame, queue: DataFrame, work: str, k: int = 5) -> DataFrame:
    """For every message of ``queue``, the ``k`` most similar other texts of scored messages.

    ``queue`` has ``message_id`` and is small, like the review queue. ``work`` is a new folder for intermediate tables.
    """
    spark = current.sparkSession
    judged_texts(current).withColumn("text_id", F.monotonically_increasing_id()).write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")
    word_vectors(texts, f"{work}/weights").write.parquet(f"{work}/vectors")
    vectors = spark.read.parquet(f"{work}/vectors")
    queued = current.join(queue.select("message_id"), "message_id", "left_semi").select("message_id", norm_text(F.col("text")).alias("text"))
    queued.join(texts, "text").select("message_id", F.col("text_id").alias("asked_id")).write.parquet(f"{work}/queue")
    messages = spark.read.parquet(f"{work}/queue")
    asked_ids = sorted(row["asked_id"] for row in messages.select("asked_id").distinct().collect())
    for i in range(0, len(asked_ids), ASKED_AT_ONCE):
        wanted = spark.createDataFrame([(n,) for n in asked_ids[i : i + ASKED_AT_ONCE]], "text_id long")
        asked = vectors.join(wanted, "text_id", "left_semi").collect()
        if asked:
            best_matches(vectors, asked, k).write.mode("append").parquet(f"{work}/matches")
    spark.createDataFrame([], "asked_id long, text_id long, similarity double").write.mode("append").parquet(f"{work}/matches")
    order = Window.partitionBy("asked_id").orderBy(F.desc("similarity"), "text_id")
    ranked = spark.read.parquet(f"{work}/matches").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return messages.join(ranked, "asked_id").join(texts, "text_id").select("message_id", "rank", "text", "similarity", "passed", "failed")
