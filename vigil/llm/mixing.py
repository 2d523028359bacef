"""Mix sources to target weights with an evenly spread schedule."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tables import running_total, word_count, written

#: Parts into which the places are cut to find a point's source by an equality join.
_CELLS = 4096
#: Rows of a source are summed in so many buckets, slots in runs of so many.
_BUCKETS, _SLOT_RUN = 1024, 65536


def source_targets(documents: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_no``, ``source_size``, ``target``.

    Sources in code-point order, null last, take the ``weights`` in turn, over
    and over. Together they take ``share`` of all words, but none more than
    ``most`` times its own words; what that leaves goes to the others by weight.
    ``documents`` has ``source`` and ``size``. The windows see one row a source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        documents.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(cycle, F.col("source_no") % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    filling = Window.orderBy("full_at", "source_no")
    before, onwards = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Sources fill up in the order of full_at. The level is the share per unit of weight of those that don't.
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("full_at"), F.col("level")), F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no"))).over(everything))
        .select("source", "source_no", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))
    )


def golden_steps(least: int) -> tuple[int, int]:
    """A number of places, at least ``least``, and a step that visits them all, evenly from the start.

    They are neighbouring Fibonacci numbers. Their ratio is the golden one as
    nearly as whole numbers allow, so early points leave no large gaps, and
    they have no common divisor, so no place is met twice in a round.
    """
    step, places = 1, 2
    while places < least:
        step, places = places, step + places
    return places, step


def source_ranges(targets: DataFrame, places: int, total: int) -> DataFrame:
    """Cut ``places`` into one range for each source, as long as its share of all ``total`` blocks: ``from`` and ``upto``."""
    order = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)

    def place(blocks: Column) -> Column:
        return F.call_function("div", blocks.cast("decimal(19,0)") * F.lit(places).cast("decimal(19,0)"), F.lit(total).cast("decimal(19,0)"))

    upto = F.sum("blocks").over(order)
    return targets.select("source_no", "blocks", place(upto - F.col("blocks")).alias("from"), place(upto).alias("upto"))


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The order in which blocks are read: ``slot``, ``source_no``, ``block``.

    Places are dealt to the sources in ranges as long as their numbers of
    blocks, and slot i takes the source of the i-th place that
    :func:`golden_steps` visits. The n-th slot of a source reads its n-th
    block, and slots beyond its last block stay empty. All places are visited
    once, and there are four for each block, so every block gets a slot.
    """
    spark = targets.sparkSession
    targets = targets.where("target > 0").withColumn("blocks", F.ceil(F.col("target") / block_words))
    total = targets.agg(F.sum("blocks")).first()[0]
    if not total:
        return spark.createDataFrame([], "slot long, source_no int, block long")
    places, step = golden_steps(4 * total)
    width = -(-places // _CELLS)
    cells = F.sequence(F.floor(F.col("from") / width), F.floor((F.col("upto") - 1) / width))
    ranges = source_ranges(targets, places, total).withColumn("cell", F.explode(cells))
    place = (F.col("id").cast("decimal(19,0)") * F.lit(step).cast("decimal(19,0)") % F.lit(places).cast("decimal(19,0)")).cast("long")
    drawn = (
        spark.range(places).select(F.col("id").alias("slot"), place.alias("place"))
        .withColumn("cell", F.floor(F.col("place") / width))
        .join(ranges, "cell")
        .where("place >= from and place < upto")
        .select("slot", "source_no", "blocks", F.floor(F.col("slot") / _SLOT_RUN).alias("run"), F.lit(1).alias("one"))
    )
    return running_total(drawn, "source_no", "run", ["slot"], "one", "block").where("block < blocks").select("slot", "source_no", "block")


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 2048,
) -> tuple[DataFrame, DataFrame]:
    """Schedule the documents of every source so that the mix follows the weights.

    ``documents`` has ``doc_id``, ``text`` and ``source``. Each source's
    documents are shuffled by a hash, laid end to end as often as ``most``
    asks, and cut into blocks of ``block_words`` words, the last one where the
    target ends. Returns two tables:

    - documents: ``doc_id``, ``size`` in words, ``source_size``, ``target``;
    - pieces, one for each stretch of a document in a block: ``slot`` (the
      place in the mix), ``doc_id``, ``start`` and ``length`` in words, and
      ``pass``, 0 for the first reading of the source.

    A missing text has no words and no piece. Documents without a source form
    a source of their own. Equal ``doc_id`` values are kept apart as rows but
    share their id in the pieces. An empty table gives empty tables. Other
    columns are ignored. The result depends on the rows alone, not on how they
    are partitioned.
    """
    sized = written(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = written(source_targets(sized, weights, share, most), "mix-targets")
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    shuffled = rows.where("size > 0").withColumn("key", F.xxhash64("doc_id")).withColumn("bucket", F.pmod("key", F.lit(_BUCKETS)))
    placed = running_total(shuffled, "source_no", "bucket", ["key", "doc_id", "size"], "size", "at")
    end = F.least(F.col("from") + F.col("size"), F.ceil("target"))
    pieces = (
        placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))))
        .withColumn("from", F.col("at") + F.col("pass") * F.col("source_size"))
        .withColumn("upto", end)
        .where("from < upto")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("from") / block_words), F.floor((F.col("upto") - 1) / block_words))))
        .join(slot_schedule(targets, block_words), ["source_no", "block"])
        .withColumn("first", F.greatest(F.col("from"), F.col("block") * block_words))
        .withColumn("last", F.least(F.col("upto"), (F.col("block") + 1) * block_words))
        .select("slot", "doc_id", (F.col("first") - F.col("from")).alias("start"), (F.col("last") - F.col("first")).alias("length"), "pass")
    )
    return rows.select("doc_id", "size", "source_size", "target"), pieces
