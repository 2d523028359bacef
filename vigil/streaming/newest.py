"""The newest known row of every message, kept over the micro-batches of a stream.

Rows lie in runs, each split by a hash of the message id. Micro-batch ``n`` writes a run for
the last 2^k micro-batches, where 2^k is the greatest power of two that divides n + 1. So at
most log2(n) runs cover all earlier micro-batches, and a row is rewritten log2(n)
times at most. A lookup reads only the splits that hold the messages asked for.
No run is ever changed, so a replayed micro-batch finds what it found before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.current import latest_per_key

SPLITS = 32


def runs_before(epoch: int) -> list[int]:
    """The runs that together cover all micro-batches before ``epoch``, latest first."""
    runs = []
    while epoch > 0:
        runs.append(epoch - 1)
        epoch &= epoch - 1
    return runs


class NewestRows:
    """Rows by ``message_id`` below the folder ``path``; ``schema`` describes them."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _read(self, runs: list[int]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], f"{self.schema}, epoch BIGINT, split INT")
        paths = [f"{self.path}/epoch={run}" for run in runs]
        return self.spark.read.schema(f"{self.schema}, epoch BIGINT, split INT").option("basePath", self.path).parquet(*paths)

    def before(self, epoch: int, messages: DataFrame) -> DataFrame:
        """The newest rows of ``messages`` (``message_id``) from before this micro-batch."""
        runs = runs_before(epoch)
        splits = [row[0] for row in messages.select(_split()).distinct().collect()] if runs else []  # SPLITS rows at most
        earlier = self._read(runs if splits else []).where(F.col("split").isin(splits)).drop("split")
        return latest_per_key(earlier.join(messages, "message_id", "left_semi"), "message_id", ["epoch"]).drop("epoch")

    def add(self, epoch: int, rows: DataFrame) -> None:
        """Write the run of this micro-batch, whose newest rows are ``rows``; a second attempt replaces the first."""
        covered = (epoch + 1) & -(epoch + 1)
        merged = [run for run in runs_before(epoch) if run > epoch - covered]
        run = rows.withColumns({"epoch": F.lit(epoch).cast("long"), "split": _split()})
        if merged:
            run = latest_per_key(self._read(merged).unionByName(run), "message_id", ["epoch"])
        run.drop("epoch").repartition("split").write.mode("overwrite").partitionBy("split").parquet(f"{self.path}/epoch={int(epoch)}")


def _split() -> F.Column:
    return F.pmod(F.hash("message_id"), F.lit(SPLITS)).alias("split")
