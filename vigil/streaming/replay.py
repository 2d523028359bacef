"""Repair quarantined records and bring them into the store the ingest writes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.json import exact_text, fields_as_text
from vigil.functions.times import parse_created_at
from vigil.schemas import MESSAGE_COLUMNS, PAYLOAD_FIELDS
from vigil.session import fresh_dir
from vigil.sources.store import read_batches, subfolders, write_batch
from vigil.streaming.ingest import INGESTED_SCHEMA, Scorer, Sink, newest_of_batch, newest_records, read_quarantine, released_path

#: Reasons that a repair can remove; without an id or valid JSON there is nothing to repair.
REPAIRABLE = ("no_text", "bad_time")


def _key_of(fields: Column, name: str) -> Column:
    """The key meant by ``name``: itself, else the first that differs only in the case of A to Z."""
    keys = F.map_keys(fields)
    alike = F.filter(keys, lambda key: F.translate(key, string.ascii_uppercase, string.ascii_lowercase) == name)
    return F.when(F.array_contains(keys, name), F.lit(name)).otherwise(F.array_min(alike))


def repair_records(quarantined: DataFrame) -> DataFrame:
    """Message fields of quarantined records, with two repairs.

    Field names may differ in case, and a missing or invalid creation time
    becomes the arrival time. ``text`` and ``created_at`` are null for records
    that stay rejected.
    """
    plain, marked = fields_as_text(F.col("raw_value"), "map<string,string>")
    parsed = quarantined.withColumns({"_plain": plain, "_marked": marked})
    for name in PAYLOAD_FIELDS:
        parsed = parsed.withColumn(f"_{name}", _key_of(F.col("_plain"), name))
        parsed = parsed.withColumn(name, exact_text(F.try_element_at("_plain", F.col(f"_{name}")), F.try_element_at("_marked", F.col(f"_{name}"))))
    created = F.coalesce(parse_created_at(F.col("created_at")), "timestamp")
    sound = F.col("reject_reason").isin(*REPAIRABLE) & F.col("text").isNotNull() & created.isNotNull()
    return parsed.select(
        F.col("message_key").alias("message_id"), "user_id", F.when(sound, F.col("text")).alias("text"), "product_category",
        F.when(sound, created).alias("created_at"), "partition", "offset", "timestamp",
    )


def replay_outcomes(quarantined: DataFrame, stored: DataFrame) -> DataFrame:
    """Repaired records with their ``outcome``: ``restored``, ``superseded`` or ``rejected``.

    A repaired record competes with the ``stored`` ones by its place in the topic.
    """
    repaired = repair_records(quarantined)
    place = ("message_id", "partition", "offset", "timestamp")
    newest = newest_records(stored.select(*place).unionByName(repaired.where("text is not null").select(*place)))
    newest = newest.select("partition", "offset", F.lit(True).alias("_newest"))
    outcome = F.when(F.col("text").isNull(), "rejected").when(F.col("_newest"), "restored").otherwise("superseded")
    return repaired.join(newest, ["partition", "offset"], "left").withColumn("outcome", outcome).drop("_newest")


def replay_quarantined_records(spark: SparkSession, store_path: str, quarantine_path: str, scorer: Scorer, sink: Sink | None = None) -> DataFrame:
    """Score the records that a repair restores, store them and release them from the quarantine.

    Superseded records are released too. Restored ones go to batches numbered
    below 0, which no stream replaces, and with ``sink`` also to the keyed table that the ingest writes. Running it again after a failure stores
    the same versions again, which changes nothing.
    """
    path = fresh_dir(spark, "replayed")
    replay_outcomes(read_quarantine(spark, quarantine_path), read_batches(spark, store_path, INGESTED_SCHEMA)).write.parquet(path)
    replayed = spark.read.parquet(path)
    earlier = sum(name.startswith("batch_id=-") for name in subfolders(spark, store_path))
    restored = scorer(replayed.where("outcome = 'restored'").drop("outcome"))
    write_batch(restored.select(*MESSAGE_COLUMNS, "timestamp"), store_path, -1 - earlier)
    if sink:
        sink(newest_of_batch(spark, store_path, -1 - earlier), -1 - earlier)
    released = released_path(quarantine_path)
    write_batch(replayed.where("outcome != 'rejected'").select("partition", "offset"), released, len(subfolders(spark, released)))
    return replayed.select("partition", "offset", "message_id", "outcome", "text", "created_at")
