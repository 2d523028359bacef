"""The default stand-in scorer: per-class word lists give logits, then a softmax.

The word lists are learnt from a labelled comment corpus with Spark: a word
belongs to the class whose comments it marks most precisely. They stay a
table, however many words are learnt: scoring joins it to the words of the
texts, and each class's logit is its word count times a weight. It is a
placeholder for a real model, not a trained classifier of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.scores import softmax
from vigil.functions.text import folded, words
from vigil.schemas import LABELS

Scorer = Callable[[DataFrame], DataFrame]


def labelled_comments(comments: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Distinct (comment, label) rows whose label is exactly one of ``labels``; drops the header row."""
    header = (F.col("comment") == "comment") & (F.col("toxic") == "toxic") & (F.col("label") == "label")
    return (
        comments.where(~F.coalesce(header, F.lit(False)))
        .where(F.col("label").isin(list(labels)))
        .select("comment", "label")
        .distinct()
    )


def fit_word_lists(
    corpus: DataFrame,
    labels: Sequence[str] = LABELS,
    min_docs: int = 3,
    min_precision: float = 0.6,
) -> DataFrame:
    """Word lists ``(class, word, docs, precision)`` learnt from ``(comment, label)`` rows.

    A word is kept for the class in which the largest share of the comments
    containing it are labelled, if that share is at least ``min_precision``
    and it occurs in at least ``min_docs`` comments.
    """
    tokens = corpus.select("label", F.explode(F.array_distinct(words(folded(F.col("comment"))))).alias("word"))
    per_label = tokens.groupBy("word", "label").agg(F.count(F.lit(1)).alias("docs"))
    per_word = per_label.groupBy("word").agg(
        F.sum("docs").alias("total"),
        F.max_by(F.struct("label", "docs"), F.struct("docs", F.col("label"))).alias("best"),
    )
    return per_word.select(
        F.col("best.label").alias("class"),
        "word",
        F.col("best.docs").alias("docs"),
        (F.col("best.docs") / F.col("total")).alias("precision"),
    ).where((F.col("docs") >= min_docs) & (F.col("precision") >= min_precision) & F.col("class").isin(list(labels)))


def word_list_scorer(word_lists: DataFrame, labels: Sequence[str] = LABELS, weight: float = 1.0) -> Scorer:
    """A scorer adding ``classes`` from the whole text; a null text scores as an empty one.

    Equal texts are scored once, and only their digests take part in the
    joins with the word table and back.
    """
    keys = F.array(*[F.lit(label) for label in labels])
    listed = word_lists.select("word", "class")
    counts = [F.count_if(F.col("class") == label).alias(f"_{i}") for i, label in enumerate(labels)]
    logits = F.array(*[F.coalesce(f"_{i}", F.lit(0)) * F.lit(float(weight)) for i in range(len(labels))])

    def score(df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")), 256))
        texts = keyed.where("text is not null").select("_digest", "text").dropDuplicates(["_digest"])
        found = texts.select("_digest", F.explode(words(folded(F.col("text")))).alias("word")).join(listed, "word")
        scored = keyed.join(found.groupBy("_digest").agg(*counts), "_digest", "left")
        return scored.withColumn("classes", F.map_from_arrays(keys, softmax(logits))).select(*df.columns, "classes")

    return score
