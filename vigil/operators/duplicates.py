"""Copied and nearly copied texts: spam waves, coordinated accounts, name variants.

* Campaigns group messages by their normalised text.
* Coordinated groups are connected components of the user-text graph,
  found by iterative DataFrame joins over hashes of the texts.
* Near duplicates use MinHash with banding: only texts that share a band
  bucket become candidates, and every candidate is verified with its exact
  Jaccard similarity, so no pair is compared blindly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from vigil.functions.scores import is_scored, top_entry
from vigil.functions.text import canonical_category, norm_text
from vigil.operators.classes import with_summary_ctes
from vigil.operators.components import connected_components
from vigil.schemas import CLEAN
from vigil.session import fresh_dir, ship_package

MIN_TEXT_LENGTH = 20


def with_norm_text(current: DataFrame, min_length: int = MIN_TEXT_LENGTH) -> DataFrame:
    """Messages with ``norm_text``; texts null or shorter than ``min_length`` code points dropped."""
    normed = current.withColumn("norm_text", norm_text(F.col("text")))
    return normed.where(F.col("norm_text").isNotNull() & (F.length("norm_text") >= min_length))


def duplicate_text_campaigns(current: DataFrame, min_users: int = 3) -> DataFrame:
    """Normalised texts posted by at least ``min_users`` distinct accounts, with their toxicity."""
    top = top_entry(F.col("classes"))["class"]
    toxic = is_scored(F.col("classes")) & (top != F.lit(CLEAN))
    per_text = with_norm_text(current).groupBy("norm_text").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("messages"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count_if(F.coalesce(toxic, F.lit(False))).alias("toxic"),
    )
    return per_text.where(F.col("users") >= min_users)


def coordinated_posting_groups(current: DataFrame) -> DataFrame:
    """Accounts linked, directly or through others, by posting the same normalised text.

    Every account that posted a text is linked with the smallest one that did;
    texts are compared by a 128-bit hash and don't enter the search for
    connected components. A group carries its smallest user id.
    """
    posts = with_norm_text(current.where(F.col("user_id").isNotNull())).select("user_id", F.md5("norm_text").alias("text_hash")).distinct()
    firsts = posts.groupBy("text_hash").agg(F.min("user_id").alias("first_user"))
    links = posts.join(firsts, "text_hash").select("user_id", "first_user")
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size")


# MinHash parameters: BANDS bands of ROWS hashes. A pair with Jaccard 0.8
# shares a band with probability 1 - (1 - 0.8**6)**20 > 0.997.
BANDS = 20
ROWS = 6
_PRIME = (1 << 31) - 1
_rng = np.random.default_rng(20240601)
_A = _rng.integers(1, _PRIME, size=BANDS * ROWS, dtype=np.int64)
_B = _rng.integers(0, _PRIME, size=BANDS * ROWS, dtype=np.int64)


def minhash_signature(hashes: np.ndarray) -> np.ndarray:
    """Minimum of each universal hash ``(a*x + b) mod p`` over a set's element hashes."""
    values = (np.outer(_A, hashes.astype(np.int64)) + _B[:, None]) % _PRIME
    return values.min(axis=1)


def shingle_set(text: str, width: int = 3) -> set[str]:
    """Distinct runs of ``width`` consecutive space-separated words (the whole text if shorter)."""
    words = text.split(" ")
    return {" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}


def text_signature(text: str) -> list[int]:
    """MinHash signature of a text's 3-word shingles, with a stable (unsalted) shingle hash."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(s) % _PRIME for s in shingle_set(text)), dtype=np.int64)
    return minhash_signature(hashes).tolist()


def _signatures(texts: pd.Series) -> pd.Series:
    return texts.map(text_signature)


_signature_udf = pandas_udf(_signatures, T.ArrayType(T.LongType())).asNondeterministic()


def jaccard_of_texts(a: str, b: str) -> float:
    """Exact Jaccard similarity of two texts' shingle sets."""
    sa, sb = shingle_set(a), shingle_set(b)
    return len(sa & sb) / len(sa | sb)


def _jaccards(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([jaccard_of_texts(x, y) for x, y in zip(a.tolist(), b.tolist())], dtype="float64")


_jaccard_udf = pandas_udf(_jaccards, T.DoubleType()).asNondeterministic()


def near_duplicate_texts(current: DataFrame, threshold: float = 0.8, min_words: int = 5) -> DataFrame:
    """Pairs of distinct normalised texts whose 3-word shingle sets have Jaccard >= ``threshold``.

    Signatures are computed once per distinct text; texts meet only when
    they share a band bucket. Digests stand for the texts there, and each
    distinct pair then fetches its texts, whose exact similarity decides.
    """
    ship_package()
    texts = (
        current.select(norm_text(F.col("text")).alias("norm_text"))
        .where(F.col("norm_text").isNotNull())
        .distinct()
        .where(F.size(F.split("norm_text", " ")) >= min_words)
    )
    path = fresh_dir(current.sparkSession, "text-signatures")
    texts.select(F.md5("norm_text").alias("key"), "norm_text", _signature_udf(F.col("norm_text")).alias("sig")).write.parquet(path)
    signed = current.sparkSession.read.parquet(path)
    buckets = signed.select(
        "key",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(F.slice("sig", b * ROWS + 1, ROWS)))
        ).alias("band", "bucket"),
    )
    left, right = (buckets.withColumnRenamed("key", f"key_{side}") for side in "ab")
    candidates = left.join(right, ["band", "bucket"]).where("key_a < key_b").select("key_a", "key_b").distinct()
    for side in "ab":
        candidates = candidates.join(signed.select(F.col("key").alias(f"key_{side}"), F.col("norm_text").alias(f"text_{side}")), f"key_{side}")
    pairs = candidates.select(F.least("text_a", "text_b").alias("text_a"), F.greatest("text_a", "text_b").alias("text_b"))
    return pairs.withColumn("jaccard", _jaccard_udf(F.col("text_a"), F.col("text_b"))).where(F.col("jaccard") >= threshold)


def category_name_variants(current: DataFrame) -> DataFrame:
    """Raw category names grouped by their canonical form, with message counts.

    The canonical form is computed once per distinct raw name, not per message.
    """
    per_name = current.where(F.col("product_category").isNotNull()).groupBy("product_category").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_name.withColumn("canonical", canonical_category(F.col("product_category")))
        .groupBy("canonical")
        .agg(F.array_sort(F.collect_list("product_category")).alias("variants"), F.sum("n").cast("long").alias("messages"))
    )


def merged_category_stats(current: DataFrame) -> DataFrame:
    """Toxic messages per canonical product category and top class.

    Like ``product_category_stats``, but spelling variants of one category
    (case, spacing, Unicode form) are merged. Counting happens first on the
    raw names; the canonical form is computed for the distinct names only.
    """
    top = top_entry(F.col("classes"))["class"]
    raw = (
        current.where(is_scored(F.col("classes")))
        .withColumn("class", top)
        .where(F.col("class") != F.lit(CLEAN))
        .groupBy("product_category", "class")
        .agg(F.count(F.lit(1)).alias("amount"))
    )
    names = raw.select("product_category").distinct().withColumn(
        "canonical_category", canonical_category(F.col("product_category"))
    )
    return (
        raw.join(names, raw["product_category"].eqNullSafe(names["product_category"]))
        .groupBy("canonical_category", "class")
        .agg(F.sum("amount").cast("long").alias("amount"))
    )


# Characters treated as white space by the text rules, as an RE2 class.
_WS = r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_NORM = (
    "trim(regexp_replace(regexp_replace(lower(nfc_normalize(text)), '[\\x{200B}-\\x{200D}\\x{FEFF}]', '', 'g'), "
    f"'{_WS}', ' ', 'g'), ' ')"
)

# Reference SQL (DuckDB) for the campaign and variant reports.
DUPLICATE_TEXT_CAMPAIGNS_SQL = f"""
WITH current_messages AS (
  SELECT * FROM scored_messages
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY batch_id DESC, "partition" DESC, "offset" DESC) = 1
),
tops AS (
  SELECT message_id, (SELECT e.key FROM (SELECT unnest(map_entries(classes)) AS e) ORDER BY e.value DESC NULLS LAST, e.key LIMIT 1) AS top
  FROM current_messages
),
normed AS (
  SELECT c.*, {_NORM} AS norm_text, t.top FROM current_messages c JOIN tops t USING (message_id)
)
SELECT norm_text, count(DISTINCT user_id) AS users, count(*) AS messages, min(created_at) AS first_at,
       max(created_at) AS last_at, count(*) FILTER (WHERE top IS NOT NULL AND top <> 'non-toxic') AS toxic
FROM normed WHERE norm_text IS NOT NULL AND length(norm_text) >= 20
GROUP BY norm_text HAVING count(DISTINCT user_id) >= 3
"""
CATEGORY_NAME_VARIANTS_SQL = f"""
WITH current_messages AS (
  SELECT * FROM scored_messages
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY batch_id DESC, "partition" DESC, "offset" DESC) = 1
),
names AS (SELECT product_category, count(*) AS n FROM current_messages WHERE product_category IS NOT NULL GROUP BY 1)
SELECT lower(trim(regexp_replace(nfc_normalize(product_category), '{_WS}', ' ', 'g'), ' ')) AS canonical,
       list_sort(list(product_category)) AS variants, CAST(sum(n) AS BIGINT) AS messages
FROM names GROUP BY 1
"""
MERGED_CATEGORY_STATS_SQL = with_summary_ctes(
    f"""SELECT lower(trim(regexp_replace(nfc_normalize(product_category), '{_WS}', ' ', 'g'), ' ')) AS canonical_category,
       class, count(*) AS amount
FROM top_class WHERE class <> 'non-toxic' GROUP BY 1, 2"""
)
