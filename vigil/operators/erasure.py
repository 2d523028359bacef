"""Find everything that belongs to accounts that are to be erased."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE = ("source", "partition", "offset")


def with_given(records: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``given``: whether a record carries the id of one of ``users``."""
    listed = users.select("user_id", F.lit(True).alias("given")).distinct()
    return records.join(listed, "user_id", "left").withColumn("given", F.coalesce("given", F.lit(False)))


def owned_messages(records: DataFrame) -> DataFrame:
    """Messages of which any record carries a ``given`` user's id."""
    return records.where("given and message_id != ''").select("user_id", "message_id").distinct()


def records_to_erase(records: DataFrame, owned: DataFrame) -> DataFrame:
    """Per user, the places of all records that carry the id or belong to an owned message.

    Older and newer versions under another id go too, so none becomes current.
    A given user's records with a message id are among those of the owned messages.
    """
    direct = records.where("given and coalesce(message_id, '') = ''").select("user_id", *PLACE)
    versions = records.drop("user_id").join(owned, "message_id").select("user_id", *PLACE)
    return direct.unionByName(versions).distinct()


def erasure_report(users: DataFrame, owned: DataFrame, erased: DataFrame) -> DataFrame:
    """Messages and records erased per user; zeros for a user without any."""
    messages = owned.groupBy("user_id").agg(F.count("*").alias("messages"))
    records = erased.groupBy("user_id").agg(*[F.count_if(F.col("source") == s).alias(f"{s}_records") for s in ("store", "topic")])
    return users.join(messages, "user_id", "left").join(records, "user_id", "left").fillna(0)
