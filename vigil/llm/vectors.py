"""Exact nearest vectors by inner product, with blocks that cannot matter left out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tables import written
from vigil.session import fresh_dir, ship_package

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def whole_numbers(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``v``, each component times ``scale`` rounded down.

    Vectors that are null or hold a null, NaN or infinite component are left
    out, and a repeated row counts once.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where("vec_id is not null").where(sound).select(F.col("vec_id").cast("long"), scaled.alias("v")).dropDuplicates()


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, filled with zeros up to ``width``."""
    rows = np.zeros((len(column), width), dtype=np.int64)
    lengths = np.diff(column.offsets.to_numpy())
    inside = np.arange(width) < lengths[:, None]
    rows[inside] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


class BestSoFar:
    """The k best rows of one query, highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def may_gain(self, bound: int) -> bool:
        """Whether a row with this score could still come in; at a tie its id may be smaller."""
        return len(self.scores) < self.k or bound >= self.scores[-1]

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[best], scores[best]


def search_blocks(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, best: list[BestSoFar], block: int) -> None:
    """Let each query take what it can use from ``rows``.

    The rows form blocks. For every dimension a block knows its largest and
    smallest component, which bound what any of its rows can score. A query
    visits blocks by falling bound and stops at the first that can't change its
    result.
    """
    firsts = np.arange(0, len(rows), block)
    highest, lowest = np.maximum.reduceat(rows, firsts), np.minimum.reduceat(rows, firsts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    for query, query_id, bound, found in zip(queries, query_ids, bounds, best):
        for b in np.argsort(-bound, kind="stable"):
            if not found.may_gain(bound[b]):
                break
            part = slice(firsts[b], firsts[b] + block)
            others = ids[part] != query_id
            found.add(ids[part][others], rows[part][others] @ query)


def nearest_vectors(vectors: DataFrame, query_step: int = 100, k: int = 10, block: int = 256, queries_at_once: int = 20_000) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query.

    ``vectors`` has ``vec_id`` and ``embedding``. Queries are the rows whose id
    is divisible by ``query_step``; a query may find every row but its own.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and fewer than ``k`` rows are returned if there are no more.
    See :func:`whole_numbers` for the rows that take part. Missing components of
    shorter vectors count as zero. Other columns are ignored.

    Vectors are sorted by the signs of their components, so that a block holds
    similar ones and has tight bounds. Tasks keep ``k`` rows a query, which a
    window merges. Queries are sent to the tasks in portions of about
    ``queries_at_once``. A portion's matches are written before the next one is
    sent, so neither what is broadcast nor the plan grows with the table.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    signs = F.aggregate(F.slice("v", 1, 60), F.lit(0).cast("long"), lambda key, x: key * 2 + F.when(x < 0, 1).otherwise(0))
    rows = whole_numbers(vectors).withColumn("key", signs)
    rows = written(rows.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").select("vec_id", "v"), "vectors")
    asked = rows.where(F.col("vec_id") % query_step == 0)
    count, width = asked.count(), rows.agg(F.max(F.size("v"))).first()[0] or 1
    portions = max(1, -(-count // queries_at_once))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    path = fresh_dir(spark, "vector-matches")
    for portion in range(portions):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == portion).toArrow()
        ids = part.column("vec_id").to_numpy()
        values = _matrix(part.column("v").combine_chunks(), width) if len(part) else np.empty((0, width), np.int64)
        sent = spark.sparkContext.broadcast((ids, values))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            query_ids, queries = sent.value
            best = [BestSoFar(k) for _ in query_ids]
            for batch in batches:
                if batch.num_rows and len(query_ids):
                    search_blocks(batch.column(0).to_numpy(), _matrix(batch.column(1), width), query_ids, queries, best, block)
            if best:
                owners = np.repeat(query_ids, [len(b.ids) for b in best])
                columns = owners, np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_FOUND)

        hits = rows.mapInArrow(search, "query_id long, vec_id long, score long")
        ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.parquet(f"{path}/portion={portion}")
        sent.destroy()
    return spark.read.schema("query_id long, rank int, vec_id long, score long, portion int").parquet(path).drop("portion")
