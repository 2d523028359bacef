"""Words that mark a class: they occur in its texts far more often than chance allows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.scores import is_scored, top_entry
from vigil.functions.text import norm_text, words
from vigil.schemas import CLEAN

#: The log-likelihood ratio that chance exceeds once in a thousand times.
MIN_SCORE = 10.83


def _cell(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's part of the log-likelihood ratio; an empty cell adds nothing."""
    ratio = observed.cast("double") * total / (row.cast("double") * column)
    return F.when(observed > 0, observed * F.ln(ratio)).otherwise(0.0)


def class_marker_words(current: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Marker words of every class but the clean one, with their log-likelihood ratio.

    ``current`` has ``text`` and ``classes``, one row per message. Copies of one
    text count once a class, and so do a word's repeats in a text. ``texts`` and
    ``other_texts`` count the texts with the word inside and outside the class.
    Words are counted per class before they are brought together, so a frequent
    word moves one row per class and task.
    """
    texts = (
        current.where(is_scored(F.col("classes")) & F.col("text").isNotNull())
        .select(top_entry(F.col("classes"))["class"].alias("class"), norm_text(F.col("text")).alias("norm"))
        .distinct()
    )
    sizes = texts.groupBy("class").agg(F.count("*").alias("size"))
    sizes = sizes.withColumn("total", F.sum("size").over(Window.partitionBy()))
    counts = (
        texts.select("class", F.explode(F.array_distinct(words(F.col("norm")))).alias("word"))
        .groupBy("word", "class")
        .agg(F.count("*").alias("texts"))
        .withColumn("with_word", F.sum("texts").over(Window.partitionBy("word")))
        .where(F.col("class") != CLEAN)
        .withColumn("other_texts", F.col("with_word") - F.col("texts"))
        .join(sizes, "class")
    )
    inside, outside, size, total, having = (F.col(c) for c in ("texts", "other_texts", "size", "total", "with_word"))
    score = 2 * (
        _cell(inside, having, size, total)
        + _cell(outside, having, total - size, total)
        + _cell(size - inside, total - having, size, total)
        + _cell(total - size - outside, total - having, total - size, total)
    )
    more_inside = inside * (total - size) > outside * size
    return counts.withColumn("score", score).where((F.col("score") >= min_score) & more_inside).select(
        "class", "word", "texts", "other_texts", "score"
    )
