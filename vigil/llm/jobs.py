"""The operators applied to whole tables of a data folder.

Every job takes ``(spark, data_dir)``. Vocabularies come from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.conversation_trie import conversation_trie
from vigil.llm.divergence import source_divergence
from vigil.llm.fertility import fertility_rules
from vigil.llm.mixing import mix_sources
from vigil.llm.overlap import overlap_components
from vigil.llm.packing import pack_documents
from vigil.llm.repeats import remove_repeats
from vigil.llm.sharding import balanced_shards
from vigil.llm.token_counts import count_tokens
from vigil.llm.url_filter import Rule, judge_urls
from vigil.llm.vectors import nearest_vectors
from vigil.sources.tables import read_table

#: Sites whose pages are known to be wanted or not; they decide their own pages and teach the filter about the others.
SITES = [
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
]


def vocabulary(name: str) -> str:
    """The path of a public vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokeniser_fertility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return fertility_rules(read_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def shingle_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return overlap_components(read_table(spark, data_dir, "documents"))


def balanced_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; equal texts share a shard, and shards differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("link"),
    )
    return balanced_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix takes, and the slot of the mix in which its first ones stand."""
    documents, pieces = mix_sources(read_table(spark, data_dir, "documents"))
    taken = pieces.groupBy("doc_id").agg(F.sum("length").alias("taken"), F.min("slot").alias("first_slot"))
    return documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document, packed into sequences of 2,048 tokens."""
    # As many segments as tokens: many short documents may share a sequence, so that little is padded.
    return pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), segments=2048, special={"<|endoftext|>": 50256}
    )


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one context."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occur elsewhere."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def source_divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def conversation_trie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every beginning that conversations share, and the bytes saved by holding it once."""
    return conversation_trie(read_table(spark, data_dir, "conversations"))


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may stay, by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), SITES)
