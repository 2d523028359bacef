"""Fixed-length token encoding and batched model inference over a text corpus.

A word's id is its hash within the model's id range, so any word of any
corpus has one and no vocabulary is gathered. Encoding uses built-in
functions only. Models run through ``predict_batch_udf``, which loads a model
once per Python worker and feeds it NumPy batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.scores import argmax_index, probability_map
from vigil.functions.text import folded, words
from vigil.session import ship_package

PAD, CLS, SEP = 0, 1, 2
SPECIAL_IDS = 3
#: How many ids a model knows; words beyond that share ids.
ID_RANGE = 1 << 18
MAX_LENGTH = 50


def word_id(word: Column, id_range: int = ID_RANGE) -> Column:
    """The id of a word: its hash, past the ids of the special tokens."""
    return (F.pmod(F.xxhash64(word), F.lit(id_range - SPECIAL_IDS)) + SPECIAL_IDS).cast("int")


def encode_texts(df: DataFrame, max_length: int = MAX_LENGTH, id_range: int = ID_RANGE) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask`` of ``max_length``: start, words, end, padding.

    That leaves ``max_length - 2`` word positions; longer texts are cut. A null
    text is encoded as an empty one.
    """
    tokens = F.slice(words(folded(F.coalesce("text", F.lit("")))), 1, max_length - 2)
    used = F.col("_used")
    padding = lambda value: F.array_repeat(F.lit(value), F.lit(max_length) - F.size(used))
    return (
        df.withColumn("_tokens", tokens)
        .withColumn("_used", F.concat(F.array(F.lit(CLS)), F.transform("_tokens", lambda w: word_id(w, id_range)), F.array(F.lit(SEP))))
        .withColumn("input_ids", F.concat(used, padding(PAD)))
        .withColumn("attention_mask", F.concat(F.transform(used, lambda _: F.lit(1)), padding(0)))
        .drop("_tokens", "_used")
    )


def infer_logits(
    encoded: DataFrame,
    make_predict_fn: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]],
    max_length: int = MAX_LENGTH,
    batch_size: int = 512,
) -> DataFrame:
    """Run a user-supplied four-class model over encoded texts in batches; add ``logits``.

    ``make_predict_fn`` is called once per Python worker and returns a
    function from ``(input_ids, attention_mask)`` batches to ``(n, 4)`` logits.
    """
    ship_package(encoded.sparkSession)
    predict = predict_batch_udf(
        make_predict_fn,
        return_type=T.ArrayType(T.FloatType()),
        batch_size=batch_size,
        input_tensor_shapes=[[max_length], [max_length]],
    )
    return encoded.withColumn("logits", predict(F.col("input_ids"), F.col("attention_mask")))


def naive_bayes_model(corpus: DataFrame, labels: Sequence[str], id_range: int = ID_RANGE, smoothing: float = 2.0):
    """A text model that adds up how much each word speaks for each class.

    ``corpus`` has ``comment`` and ``label``. A word's weight is the logarithm of
    its share of a class among the comments with the word, over the share among
    all; ``smoothing`` comments of the usual mix are added to each word. Words
    never seen weigh nothing, and the start token, which every text has once,
    carries the share of the class itself. Returns a ``make_predict_fn`` for
    :func:`infer_logits`. Counting runs in Spark. The weights have one row per
    id, so what reaches the driver is bounded by ``id_range``, not by the number
    of words.
    """
    ids = F.array_distinct(F.transform(words(folded(F.col("comment"))), lambda w: word_id(w, id_range)))
    ids = F.concat(F.array(F.lit(CLS)), ids)
    per_class = [F.count_if(F.col("label") == label).alias(f"n{i}") for i, label in enumerate(labels)]
    counted = corpus.where(F.col("label").isin(list(labels))).select("label", F.explode(ids).alias("id")).groupBy("id").agg(*per_class).toPandas()
    counts = np.zeros((id_range, len(labels)))
    counts[counted["id"].to_numpy(dtype=np.int64)] = counted.drop(columns="id").to_numpy()
    share = (counts[CLS] + 1) / (counts[CLS] + 1).sum()
    weights = np.log((counts + smoothing * share) / (counts.sum(axis=1, keepdims=True) + smoothing) / share).astype(np.float32)
    weights[CLS] = np.log(share)

    def make_predict_fn():
        def predict(input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
            mask = attention_mask.astype(np.float32)[..., None]
            return (weights[input_ids.astype(np.int64)] * mask).sum(axis=1)

        return predict

    return make_predict_fn


def predict_texts(
    df: DataFrame,
    make_predict_fn: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]],
    labels: Sequence[str],
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Offline prediction from texts: encode, infer, softmax and take the largest logit.

    ``prediction`` is the lowest index among equal largest logits.
    """
    logits = infer_logits(encode_texts(df, max_length), make_predict_fn, max_length)
    return logits.withColumn("prediction", argmax_index(F.col("logits"))).withColumn(
        "classes", probability_map(F.col("logits"), labels)
    ).drop("input_ids", "attention_mask")
