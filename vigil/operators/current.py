"""Current version of every message in the appended store.

The store is an append-only log: each micro-batch writes its rows once, and
a retried batch may write the same rows again. The current version of a
message is its row with the greatest ``(batch_id, partition, offset)``;
rows equal in ``(partition, offset)`` are one record written twice.

Resolution is one aggregation on ``message_id`` with ``max_by``: map-side
partial aggregation collapses the versions of a key inside each input
partition before the shuffle, so even a key holding a large share of the
rows never lands whole in one task. Catalyst does not prune fields inside
the ``max_by`` struct, so callers select the columns they need first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_ORDER = ("batch_id", "partition", "offset")


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order``; columns keep their order."""
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest"))
    picked = {c: F.col("_latest")[c].alias(c) for c in payload}
    return latest.select(*[F.col(c) if c in keys else picked[c] for c in df.columns])


def resolve_current_messages(store: DataFrame) -> DataFrame:
    """One row per ``message_id``: its newest stored version, columns unchanged."""
    return latest_per_key(store, "message_id", list(VERSION_ORDER))


def resolve_on_compacted(compacted: DataFrame, later_batches: DataFrame) -> DataFrame:
    """Current versions from a compacted copy plus the batches written since.

    Resolution keeps the greatest version per id, so batches already folded
    into the compacted copy may be included again without changing the result.
    """
    return resolve_current_messages(compacted.unionByName(later_batches.select(*compacted.columns)))


# Reference SQL (DuckDB) for the current messages, the input of every summary.
CURRENT_MESSAGES_SQL = """
SELECT message_id, user_id, text, product_category, classes, created_at, batch_id, "partition", "offset"
FROM scored_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY batch_id DESC, "partition" DESC, "offset" DESC) = 1
"""
