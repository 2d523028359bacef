"""Put linked documents into the same shard while all shards stay equally full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tables import running_total, written

_BUCKETS = 1024
#: A link with over one such part of a shard's rows is numbered in as many parts.
_PARTS = 64


def _spread(*values: Column) -> Column:
    """A number in [0, 1) drawn from a hash."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 30)) / float(1 << 30)


def _wishes(ties: DataFrame, full: list[int]) -> DataFrame:
    """Per linked row: ``shard``, the ``wish`` to be where most of its neighbours are, and the ``link`` that counts most.

    A link that is split gathers in its largest part, if possible in a shard that isn't ``full``.
    """
    room = ~F.col("shard").isin(full)
    votes = (
        ties.groupBy("link", "shard").agg(F.count("*").alias("n"))
        .groupBy("link").agg(F.max(F.struct(room, "n", F.xxhash64("link", "shard"), "shard")).alias("vote"))
        .select("link", F.col("vote.n").alias("n"), F.col("vote.shard").alias("wish"))
    )
    return (
        ties.join(votes, "link")
        .groupBy("_row", "shard", "wish").agg(F.sum("n").alias("n"), F.max("link").alias("link"))
        .groupBy("_row", "shard").agg(F.max(F.struct("n", "link", "wish")).alias("best"))
        .select("_row", "shard", "best.link", "best.wish")
    )


def _propagated(ties: DataFrame, shards: int, quota: float, rounds: int) -> DataFrame:
    """Let linked rows move for some rounds; returns ``_row``, ``shard`` and ``link``."""
    full: list[int] = []
    for turn in range(rounds):
        asked = written(_wishes(ties, full), "shard-wishes")
        flows = asked.groupBy("shard", "wish").agg(F.count("*").alias("n")).collect()  # shards * shards rows at most
        stays, comes = [0] * shards, [0] * shards
        for shard, wish, n in flows:
            (stays if shard == wish else comes)[wish] += n
        if not sum(comes):
            break
        admitted = [max(0.0, quota - s) / c if c else 1.0 for s, c in zip(stays, comes)]
        full = [s for s in range(shards) if admitted[s] < 1]
        # All rows of a link get one answer.
        goes = _spread(F.col("link"), F.lit(turn)) < F.get(F.array(*map(F.lit, admitted)), F.col("wish"))
        moved = asked.select("_row", F.when(goes, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
        ties = written(ties.drop("shard").join(moved, "_row"), "shard-round")
    return _wishes(ties, full).select("_row", "shard", "link")


def cut_links(sharded: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """The links whose rows lie in several shards: ``link``, ``rows`` and ``shards``. For ``edges`` see :func:`balanced_shards`."""
    placed = sharded if edges is None else edges.select("doc_id", "link").join(sharded.select("doc_id", "shard"), "doc_id")
    parts = placed.where("link is not null").groupBy("link", "shard").agg(F.count("*").alias("n"))
    return parts.groupBy("link").agg(F.sum("n").alias("rows"), F.count("*").alias("shards")).where("shards > 1")


def balanced_shards(documents: DataFrame, edges: DataFrame | None = None, shards: int = 8, rounds: int = 6, slack: float = 0.05) -> DataFrame:
    """Add ``shard`` and ``slot``; shards differ by one row at most.

    ``edges`` ties documents (``doc_id``) to what they have in common (``link``):
    documents with a common link are neighbours and should share a shard. A
    document may have any number of links. Without ``edges``, the column ``link``
    of ``documents`` is each row's only one.

    All rows start in a shard drawn from the hash of ``doc_id``. In each round
    they ask to join the shard that holds most of their neighbours. A shard
    admits as many as its quota of linked rows leaves room for, which is an even share and ``slack``;
    who is refused looks for a shard with room in the next round. At the end over-full shards pass rows to
    the others: first rows that stand alone, then link after link, so that only
    a link at the edge of a shard is cut. ``slot`` numbers a shard's rows from 0.
    :func:`cut_links` reports what was cut.

    Rows without a link stand alone. A link that holds more rows than a shard
    may take has no say, and its rows fill up the shards like those that stand alone. Repeated rows are kept and get slots of their own. An
    empty table gives an empty one. Other columns are kept; ``shard`` and
    ``slot`` are replaced. No link is expanded into pairs, and every round
    writes its table, so a lost executor doesn't start it all over.
    """
    start = F.floor(_spread(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(-1)) * shards).cast("int")
    rows = written(documents.drop("shard", "slot").withColumns({"shard": start, "_row": F.monotonically_increasing_id()}), "shard-start")
    total = rows.count()
    most = total // shards
    ties = rows if edges is None else edges.select("doc_id", "link").join(rows.select("doc_id", "_row", "shard"), "doc_id")
    ties = ties.where("link is not null").select("_row", "link", "shard").distinct()
    sizes = ties.groupBy("link").agg(F.count("*").alias("members"))
    # Over ``most`` rows each, so there are at most about as many as shards for every link a row has.
    large = sizes.where(F.col("members") > most).select("link")
    ties = ties.join(F.broadcast(large), "link", "left_anti").join(sizes.where(F.col("members").between(2, most)), "link", "left_semi")
    ties = written(ties, "shard-ties")
    homes = written(_propagated(ties, shards, (1 + slack) * total / shards, rounds), "shard-homes")
    homes = homes.select("_row", F.col("shard").alias("_shard"), F.col("link").alias("_link"))
    members = homes.groupBy("_link").agg(F.count("*").alias("_members"))
    part = F.pmod(F.xxhash64("_link"), F.lit(1 << 40)) * _PARTS + F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS))
    rows = (
        rows.join(homes.join(members, "_link"), "_row", "left")
        .withColumn("shard", F.coalesce("_shard", "shard"))
        # Linked rows take the low slots, link after link, so that others are the first to be passed on.
        .withColumn(
            "_bucket",
            F.when(F.col("_members") * _PARTS > most, -1 - part)
            .when(F.col("_members").isNotNull(), F.pmod(F.xxhash64("_link"), F.lit(_BUCKETS)))
            .otherwise(_BUCKETS + F.pmod(F.xxhash64("doc_id"), F.lit(_BUCKETS))),
        )
        .withColumn("_one", F.lit(1))
    )
    rows = running_total(rows, "shard", "_bucket", ["_link", "doc_id", "_row"], "_one", "slot")
    rows = written(rows.drop("_bucket", "_one", "_row", "_shard", "_link", "_members"), "shard-slots")
    held = {r["shard"]: r["n"] for r in rows.groupBy("shard").agg(F.count("*").alias("n")).collect()}  # one row a shard
    quota = {s: total // shards + (s < total % shards) for s in range(shards)}
    shard, slot, passed, free = F.col("shard"), F.col("slot"), F.lit(None), []
    over = 0
    for s in range(shards):
        spare = quota[s] - held.get(s, 0)
        if spare < 0:
            passed = F.when((F.col("shard") == s) & (F.col("slot") >= quota[s]), F.col("slot") - quota[s] + over).otherwise(passed)
            over -= spare
        elif spare > 0:
            free.append((s, held.get(s, 0), spare))
    rows = rows.withColumn("_passed", passed.cast("long"))
    start = 0
    for s, first, spare in free:
        here = F.col("_passed").between(start, start + spare - 1)
        shard, slot = F.when(here, s).otherwise(shard), F.when(here, F.col("_passed") - start + first).otherwise(slot)
        start += spare
    return rows.withColumns({"shard": shard.cast("int"), "slot": slot.cast("long")}).drop("_passed")
