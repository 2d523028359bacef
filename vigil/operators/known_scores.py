"""Scores of identical texts: whether they agree, and messages that can take over one already known.

The scorer reads nothing but the text, so texts equal in every character should
score alike. They are matched by SHA-256: accounts choose their texts, and could
make two of them share a weaker digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.scores import clean_probability, is_scored, top_entry
from vigil.operators.current import VERSION_ORDER
from vigil.operators.revisions import RESCORE_QUEUE_SQL, rescore_reason
from vigil.schemas import CLEAN


def text_digest() -> F.Column:
    return F.sha2("text", 256)


def inconsistent_text_scores(store: DataFrame) -> DataFrame:
    """Texts that passed in one record of the store and failed in another.

    With the number of each, of their messages, and the spread of their non-toxic
    probability. Only digests are counted; the few texts found are looked up at the end.
    """
    clean = clean_probability(F.col("classes"))
    scored = store.where(F.col("text").isNotNull() & is_scored(F.col("classes")))
    records = scored.select(
        "partition", "offset", "message_id", text_digest().alias("digest"),
        (top_entry(F.col("classes"))["class"] == CLEAN).alias("ok"),
        F.when(~F.isnan(clean), clean).alias("clean"),
    ).dropDuplicates(["partition", "offset"])
    measures = [F.min("low").alias("low"), F.max("high").alias("high")]
    by_message = records.groupBy("digest", "message_id").agg(
        F.count_if("ok").alias("passed"), F.count_if(~F.col("ok")).alias("failed"), F.min("clean").alias("low"), F.max("clean").alias("high")
    )
    found = (
        by_message.groupBy("digest")
        .agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"), F.count("message_id").alias("messages"), *measures)
        .where("passed > 0 and failed > 0")
    )
    texts = scored.select(text_digest().alias("digest"), "text").join(found.select("digest"), "digest", "left_semi").dropDuplicates(["digest"])
    return found.join(texts, "digest").select("text", "passed", "failed", "messages", (F.col("high") - F.col("low")).alias("spread"))


def with_known_scores(waiting: DataFrame, store: DataFrame) -> DataFrame:
    """``waiting`` with the newest usable score that any stored record has for the same text.

    Adds ``digest``, ``source_message_id`` and ``classes``; the last two are null where no score is known.
    """
    usable = store.where(F.col("text").isNotNull() & rescore_reason(F.col("classes")).isNull())
    known = usable.groupBy(text_digest().alias("digest")).agg(
        F.max_by(F.struct(F.col("message_id").alias("source_message_id"), "classes"), F.struct(*VERSION_ORDER)).alias("known")
    )
    return waiting.drop("classes").withColumn("digest", text_digest()).join(known, "digest", "left").select("*", "known.*").drop("known")


# Reference SQL (DuckDB).
INCONSISTENT_TEXT_SCORES_SQL = """
WITH records AS (
  SELECT text, message_id, classes['non-toxic'] AS clean,
    (SELECT e.key FROM (SELECT unnest(map_entries(classes)) AS e) ORDER BY e.value DESC NULLS LAST, e.key LIMIT 1) AS top
  FROM scored_messages WHERE text IS NOT NULL AND cardinality(classes) > 0
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY batch_id) = 1
)
SELECT text, count(*) FILTER (WHERE top = 'non-toxic') AS passed, count(*) FILTER (WHERE top <> 'non-toxic') AS failed,
  count(DISTINCT message_id) AS messages,
  max(clean) FILTER (WHERE NOT isnan(clean)) - min(clean) FILTER (WHERE NOT isnan(clean)) AS spread
FROM records GROUP BY text HAVING passed > 0 AND failed > 0
"""
REUSED_SCORES_SQL = f"""
WITH waiting AS ({RESCORE_QUEUE_SQL}),
known AS (
  SELECT text, message_id AS source_message_id, classes FROM scored_messages
  WHERE text IS NOT NULL AND cardinality(classes) > 0
    AND len(list_filter(['non-toxic', 'insult', 'threat', 'obscenity'], lambda k: classes[k] IS NULL OR isnan(classes[k]))) = 0
  QUALIFY row_number() OVER (PARTITION BY text ORDER BY batch_id DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT w.message_id, k.source_message_id, k.classes FROM waiting w LEFT JOIN known k USING (text)
"""
