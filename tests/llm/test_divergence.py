"""Source divergence against a plain count, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from vigil.llm.divergence import pair_corrections, source_divergence

SCHEMA = "doc_id long, lang string, source string, text string, value string, rank string"


def expected(rows, least_docs, most_items):
    words, docs = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        words[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang in {lang for lang, _ in words}:
        kept = [term for term, n in docs[lang].items() if n >= least_docs]
        groups = {source: counts for (its, source), counts in words.items() if its == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // total for t in kept}

        share, whole = {source: shares(counts) for source, counts in groups.items()}, shares(sum(groups.values(), Counter()))
        for source, counts in groups.items():
            pairs = [(other, sum(abs(share[source][t] - share[other][t]) for t in kept)) for other in groups if other != source]
            terms = [(t, share[source][t] - whole[t]) for t in kept if counts[t] and share[source][t] > whole[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, most_items)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                found |= {(lang, source, part, *item, rank) for rank, item in enumerate(items[:most], 1)}
    return found


def test_equals_a_plain_count(spark):
    random.seed(5)
    terms = ["alpha", "Beta", "gamma", "straße", "Ähre", "x", "zeta", "日本", "rare"]
    rows = []
    for i in range(400):
        lang, source = random.choice(["en", "en", "de", None]), random.choice(["a", "a", "a", "b", "c", None])
        weights = [1 + (len(str(source)) * k + i) % 5 for k in range(len(terms))]
        rows.append((i, lang, source, random.choice([" ", "-", "1"]).join(random.choices(terms, weights, k=random.randint(0, 12))), "clash", "clash"))
    rows += [(500, "en", "silent", None, None, None), (501, "en", "blank", "", None, None), (502, "fr", "alone", "un deux", None, None), rows[3], rows[3]]
    rows += [(600, "en", "b", "Alpha " * 50_000, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least_docs, most_items, held in ((30, 50, 300_000), (3, 2, 4)):
        got = [tuple(row) for row in source_divergence(table, least_docs, most_items, held).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows, least_docs, most_items)
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tree_corrects_each_shared_path_once():
    paths = [([("a", 9, 2), ("b", 7, 3)], 4), ([("a", 9, 2), ("b", 7, 3), ("c", 1, 1)], 2), ([("b", 5, 3)], 8)]
    plain = defaultdict(int)
    for path, terms in paths:
        for i, (a, pa, a0) in enumerate(path):
            for b, pb, b0 in path[i + 1 :]:
                plain[a, b] += terms * (abs(pa - pb) - abs(pa - b0) - abs(a0 - pb) + abs(a0 - b0))
    assert pair_corrections(paths) == plain
