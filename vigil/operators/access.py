"""Everything that the service holds on given accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.envelopes import RECORD_KEY, conform_messages, decode_envelopes
from vigil.operators.scoring import class_probabilities, response_classes
from vigil.schemas import LABELS

ITEM_SCHEMA = (
    "user_id STRING, source STRING, partition INT, offset BIGINT, item_id BIGINT, message_id STRING, text STRING, "
    "product_category STRING, created_at TIMESTAMP, classes MAP<STRING, DOUBLE>"
)


def account_records(users: DataFrame, topic: DataFrame) -> DataFrame:
    """Topic records, rejected ones too, that carry the ``user_id`` of one of ``users``."""
    return conform_messages(decode_envelopes(topic)).join(users, "user_id", "left_semi").drop("reject_reason")


def account_items(
    users: DataFrame, store: DataFrame, landed: DataFrame, logits: DataFrame, responses: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """One row per account in ``users`` and item that carries exactly its ``user_id``.

    ``source`` names the item's table. Items are stored message versions, topic
    records (``landed``, from :func:`account_records`), and the scorings of these records by the
    model (``logits``) and by the endpoint (``responses``), which carry no account themselves.
    """
    place = list(RECORD_KEY)
    stored = store.join(users, "user_id", "left_semi").dropDuplicates(place)
    owners = landed.select("user_id", "message_id", *place)
    answers = responses.dropDuplicates(["response_id"]).join(owners, place).select(
        *owners.columns, F.col("response_id").alias("item_id"), F.when(F.col("status") == 200, response_classes(labels)).alias("classes")
    )
    parts = {
        "scored_messages": stored,
        "topic_records": landed,
        "message_logits": class_probabilities(logits, labels).withColumnRenamed("score_id", "item_id").join(owners, place),
        "score_responses": answers,
    }
    fields = users.sparkSession.createDataFrame([], ITEM_SCHEMA).schema.fields
    items = None
    for source, part in parts.items():
        part = part.withColumn("source", F.lit(source))
        rows = part.select(*[(F.col(f.name) if f.name in part.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
        items = rows if items is None else items.unionByName(rows)
    return items
