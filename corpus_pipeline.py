"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept; all but the last
return the columns of the documents table. :func:`run` writes each stage's
result to the shared folder and reads it back, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.fertility import fertility_rules
from vigil.llm.jobs import vocabulary
from vigil.llm.mixing import mix_sources
from vigil.llm.overlap import overlap_components
from vigil.llm.packing import pack_documents
from vigil.llm.repeats import remove_repeats
from vigil.llm.tables import WORD_GAP, written
from vigil.sources.tables import read_table


def keep_sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdicts = fertility_rules(docs, vocabulary("piece_bpe_32k.model"))
    return docs.join(written(verdicts.where("not kept").select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates; of rows with one ``doc_id``, one."""
    others = overlap_components(docs).where("doc_id != component_id").select("doc_id").distinct()
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    others, repeated = written(others, "similar"), written(repeated, "repeated-rows")
    single = docs.join(others.unionByName(repeated), "doc_id", "left_anti").select(docs.columns)
    again = docs.join(repeated, "doc_id", "left_semi").join(others, "doc_id", "left_anti").select(docs.columns)
    return single.unionByName(again.dropDuplicates(["doc_id"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur elsewhere too."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = remove_repeats(docs, carry=others)
    return cut.select("doc_id", "text", "carried.*", F.length("text").cast("long").alias("n_chars")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the weighted mix takes, as often as it takes them and in its order.

    Where a source's share ends within a document, only its first words stay.
    Rows with one ``doc_id`` share the words taken under it. Documents without
    words or without an id can't be taken.
    """
    sizes, pieces = mix_sources(docs)
    held = sizes.groupBy("doc_id").agg(F.sum("size").alias("_size"), F.count("*").alias("_rows"))
    taken = pieces.groupBy("doc_id", "pass").agg(F.sum("length").alias("_taken"), F.min("slot").alias("_slot")).drop("pass").join(held, "doc_id")
    words = F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), WORD_GAP)
    text = F.when(F.col("_taken") == F.col("_size"), F.col("text")).otherwise(F.array_join(F.slice(words, F.lit(1), (F.col("_taken") / F.col("_rows")).cast("int")), " "))
    mixed = docs.join(taken, "doc_id").withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return mixed.repartitionByRange("_slot").sortWithinPartitions("_slot", "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2,048 tokens."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), segments=2048, special={"<|endoftext|>": 50256})


STAGES = [
    ("quality rules", keep_sound_texts),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
