"""How far the sources of one language differ in the words they use."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tables import written
from vigil.session import ship_package

#: Bytes of a text to those of its terms: A to Z become small, other letters stay, the rest are gaps.
_TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Shares of words are given in units of a billionth.
UNIT = 1_000_000_000


def _term_counts(documents: DataFrame, most_terms: int) -> DataFrame:
    """Per task, language, source and term: ``n`` occurrences in ``docs`` documents."""
    names = ["lang", "source", "term", "n", "docs"]

    def rows(counts: dict) -> pa.RecordBatch:
        found = [(*group, term, n, docs[term]) for group, (words, docs) in counts.items() for term, n in words.items()]
        columns = list(zip(*found)) or [()] * 5
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
        return pa.RecordBatch.from_arrays([*arrays[:2], arrays[2].cast(pa.string()), *arrays[3:]], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(lambda: (Counter(), Counter()))
        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i) for i in range(3))):
                terms = text.as_py().translate(_TO_TERMS).split()
                words, docs = counts[lang.as_py(), source.as_py()]
                held -= len(docs)
                words.update(terms)
                docs.update(set(terms))
                held += len(docs)
                if held > most_terms:
                    yield rows(counts)
                    counts.clear()
                    held = 0
        yield rows(counts)

    texts = documents.select("lang", "source", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def pair_corrections(paths: Iterable[tuple[list[tuple[str, int, int]], int]]) -> dict[tuple[str, str], int]:
    """Corrections for terms that two sources share, from a tree of term rows.

    A path lists a term's sources in order, each with its share and the share
    that a missing term would have; beside it stands how many terms have this
    row. Paths come sorted, so the tree is built and left branch by branch and
    only the current branch is held. A node is corrected against each of its
    ancestors once, for all terms that pass through it.
    """
    sums: dict[tuple[str, str], int] = defaultdict(int)
    branch: list[list] = []

    def leave(depth: int) -> None:
        while len(branch) > depth:
            (source, share, empty), terms = branch.pop()
            for (other, its_share, its_empty), _ in branch:
                sums[other, source] += terms * (
                    abs(share - its_share) - abs(share - its_empty) - abs(empty - its_share) + abs(empty - its_empty)
                )
            if branch:
                branch[-1][1] += terms

    for path, terms in paths:
        same = 0
        while same < min(len(path), len(branch)) and branch[same][0] == path[same]:
            same += 1
        leave(same)
        branch += [[node, 0] for node in path[same:]]
        branch[-1][1] += terms
    leave(0)
    return sums


def _shared_terms(shares: DataFrame) -> DataFrame:
    """The corrections of :func:`pair_corrections`: ``lang``, ``source``, ``item`` and ``value``, each pair once."""
    node = F.struct("source", "share", "empty")
    paths = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(node)).alias("path")).groupBy("lang", "path").agg(F.count("*").alias("terms"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for lang, path, terms in zip(*(batch.column(i).to_pylist() for i in range(3))):
                yield lang, [(step["source"], step["share"], step["empty"]) for step in path], terms

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, group in groupby(rows(batches), key=lambda row: row[0]):
            sums = pair_corrections((path, terms) for _, path, terms in group)
            columns = [lang] * len(sums), [a for a, _ in sums], [b for _, b in sums], list(sums.values())
            kinds = pa.string(), pa.string(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "item", "value"])

    # Sorted ranges share their branches; a branch that two ranges cut is corrected in both, for the terms of each.
    return paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").mapInArrow(correct, "lang string, source string, item string, value long")


def _share(count: Column | str, words: str, terms: str) -> Column:
    """One and the billionths that ``count`` has of all words, with five added to each term; exact for any count."""
    total = F.greatest(F.expr(f"{words} + 5 * {terms}"), F.lit(1)).cast("decimal(19,0)")
    part = (F.lit(UNIT).cast("decimal(10,0)") * (F.col(count) + 5 if isinstance(count, str) else count + 5).cast("decimal(19,0)")).alias("part")
    return F.call_function("div", part, total) + 1


def source_divergence(documents: DataFrame, least_docs: int = 30, most_items: int = 50, most_terms: int = 300_000) -> DataFrame:
    """Compare the words of every source with those of the others in its language.

    ``documents`` has ``text``, ``lang`` and ``source``; nulls count as empty.
    A term is a run of letters, with A to Z made small; every character beyond
    ASCII counts as a letter. A language keeps the terms that occur in at least
    ``least_docs`` of its documents. Of these, each source has a share p per
    term, smoothed by five occurrences and counted in billionths.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language, with the sum over all
      kept terms of the difference between the two shares;
    * part ``term``: the ``most_items`` terms that the source uses most above
      the whole language, with the difference.

    Ranks fall with the value; equal values are ranked by item. A language
    with one source has no pairs, one without kept terms has pairs of value 0.
    Repeated rows count as often as they come; an empty table gives an empty
    one, and other columns are ignored. ``most_terms`` bounds the terms that a
    task holds before it hands on their counts.

    Most terms are missing in most sources. A sum therefore starts as if all
    terms were missing in both, is corrected for those that one source has,
    from a histogram of its shares, and for those that both have, by a tree of
    term rows (:func:`pair_corrections`).
    """
    ship_package(documents.sparkSession)
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = _term_counts(texts, most_terms).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = written(
        counts.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= least_docs)
        .drop("docs"),
        "divergence-terms",
    )
    single = kept.select("lang", "term", "lang_n", F.inline("sources"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_words"))
    groups = (
        texts.select("lang", "source").distinct()
        .join(languages, "lang", "left")
        .join(single.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
        .na.fill(0, ["terms", "lang_words", "words"])
    )
    groups = written(groups.withColumn("empty", _share(F.lit(0), "words", "terms")), "divergence-sources")
    shares = written(
        single.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "empty", _share("n", "words", "terms").alias("share"), _share("lang_n", "lang_words", "terms").alias("lang_share")
        ),
        "divergence-shares",
    )

    others = groups.select("lang", F.col("source").alias("item"), F.col("empty").alias("item_empty"))
    apart = F.abs(F.col("empty") - F.col("item_empty"))
    missing = groups.join(others, "lang").where("source != item").select("lang", "source", "item", (F.col("terms") * apart).alias("value"))
    histogram = shares.groupBy("lang", "source", "empty", "share").agg(F.count("*").alias("terms"))
    own = (
        histogram.join(others, "lang").where("source != item")
        .select("lang", "source", "item", (F.col("terms") * (F.abs(F.col("share") - F.col("item_empty")) - apart)).alias("value"))
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    one_way = own.unionByName(_shared_terms(shares))
    both_ways = one_way.unionByName(one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = missing.unionByName(both_ways).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    ranked_pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(order))
    ranked_terms = above.withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_items)
    return ranked_pairs.unionByName(ranked_terms).select("lang", "source", "part", "item", "value", "rank")
