"""Preference rows, overlap, shards, vectors, mixing and repeats on rows made up for the tests."""

import hashlib
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from vigil.llm.mixing import golden_steps, mix_sources, source_ranges
from vigil.llm.preferences import preference_rows
from vigil.llm.repeats import remove_repeats
from vigil.llm.sharding import balanced_shards, cut_links
from vigil.llm.vectors import nearest_vectors

TURNS = "pair_id long, turn long, role string, text string, prompt string"


def test_preference_rows_share_their_prompt(spark):
    # Made-up chat turns.
    chosen = [
        (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Bye"), (1, 3, "assistant", "See you"),
        (2, 0, "user", "Same"), (2, 1, "assistant", "Same"), (3, 0, None, None), (3, None, "user", "first"),
        (4, 0, "user", "Only chosen"), (None, 0, "user", "nobody's"), (1, 0, "user", "Hi"),
    ]
    rejected = [
        (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Bye"), (1, 3, "assistant", "No"), (1, 4, "user", "Rude"),
        (2, 0, "user", "Same"), (2, 1, "assistant", "Same"), (3, 0, None, None), (5, 7, "assistant", "é🙂"),
    ]
    table = lambda rows: spark.createDataFrame([(*r, "clash") for r in rows], TURNS)
    got = {r.pair_id: r for r in preference_rows(table(chosen), table(rejected)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    one = got[1]
    assert one.prompt == "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\nBye\n" and one.prompt_turns == 3
    assert one.chosen == "<|assistant|>\nSee you\n" and one.rejected == "<|assistant|>\nNo\n<|user|>\nRude\n"
    assert [one.chosen[s.start : s.start + s.length] for s in one.chosen_loss] == ["See you\n"]
    assert [one.rejected[s.start : s.start + s.length] for s in one.rejected_loss] == ["No\n"]
    assert (got[2].chosen, got[2].rejected, got[2].chosen_loss) == ("", "", [])
    assert got[3].prompt == "" and got[3].chosen == "<|user|>\nfirst\n<||>\n\n" and got[3].rejected == "<||>\n\n"
    assert got[4].rejected == "" and got[5].prompt == "" and got[5].rejected_loss[0].length == 3
    assert preference_rows(table([]), table([])).count() == 0


def smallest_reachable(ids, links):
    reach = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(reach[a], reach[b])
            changed |= reach[a] != low or reach[b] != low
            reach[a] = reach[b] = low
    return reach


def shingle_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shards_are_even_and_keep_links_together(spark):
    rows = [(i, f"group{i % 40}" if i < 400 else None if i % 2 else f"alone{i}", 99, "kept") for i in range(1003)] + [(7, "group7", 99, "kept")] * 3 + [(None, None, 1, None)]
    table = spark.createDataFrame(rows, "doc_id long, link string, shard int, note string").repartition(4)
    got = balanced_shards(table).collect()
    assert Counter((r.doc_id, r.link, r.note) for r in got) == Counter((i, link, note) for i, link, _, note in rows)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        if r.link:
            homes[r.link].add(r.shard)
    assert sorted(slots) == list(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 2


@pytest.mark.parametrize("large", [0, 4000])
def test_shards_keep_small_links_whole_beside_a_large_one(spark, large):
    links = [f"group{i // 4}" for i in range(8000)] + ["large"] * large
    got = balanced_shards(spark.createDataFrame(list(enumerate(links)), "doc_id long, link string")).collect()
    homes, sizes = defaultdict(set), Counter(r.shard for r in got)
    for r in got:
        homes[r.link].add(r.shard)
    assert len(got) == len(links) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(len(h) > 1 for link, h in homes.items() if link != "large") <= (0 if large else 8)


@pytest.mark.parametrize("links", [["one"] * 50, [None] * 5, []])
def test_shards_of_one_group_of_few_rows_and_of_none(spark, links):
    got = balanced_shards(spark.createDataFrame(list(enumerate(links)), "doc_id long, link string")).collect()
    counts = Counter(r.shard for r in got)
    assert len(got) == len(links) and (not links or max(counts.values()) <= -(-len(links) // 8))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_shards_of_a_graph_cut_few_links(spark, seed):
    # Two communities whose documents have several links each, and a few links between them.
    rng = random.Random(seed)
    sides = [list(range(0, 12, 2)), list(range(1, 12, 2))]
    links = {f"link{i}": rng.sample(sides[i % 2], 3) for i in range(10)} | {"across": [0, 1]}
    edges = spark.createDataFrame([(d, link) for link, own in links.items() for d in own] + [(None, "across"), (99, "link0"), (3, None)], "doc_id long, link string")
    got = balanced_shards(spark.createDataFrame([(d, "clash") for d in range(12)], "doc_id long, link string"), edges, shards=2).collect()
    cut = lambda first: sum(0 < len(set(own) & set(first)) < len(own) for own in links.values())
    counts = [cut(first) for first in itertools.combinations(range(12), 6)]
    reached = cut([r.doc_id for r in got if r.shard == 0])
    assert Counter(r.shard for r in got) == {0: 6, 1: 6}
    assert reached <= min(counts) + 1
    assert cut_links(spark.createDataFrame(got), edges).count() == reached


@pytest.mark.parametrize("at_once", [20_000, 2])
def test_vectors_equal_brute_force(spark, at_once):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(5, 6))[rng.integers(5, size=700)] + rng.normal(size=(700, 6)) * 0.2
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(i, [1.0, -1.0, 0.5, 0.0, 0.0, 0.25], None) for i in range(700, 760)]
    odd = [(900, None, ""), (901, [1.0, None], ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, ""), (None, [1.0] * 6, ""), (904, [], ""), (905, [2.0], "")]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>, score string").repartition(3)
    whole = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in v] for i, v, _ in rows + [(904, [], ""), (905, [2.0], "")]}
    got = defaultdict(list)
    for r in nearest_vectors(table, block=32, queries_at_once=at_once).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    assert sorted(got) == list(range(0, 701, 100))
    for q, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        assert found == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]


def test_few_vectors_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest_vectors(spark.createDataFrame([], schema)).count() == 0
    assert nearest_vectors(spark.createDataFrame([(3, [1.0]), (4, [1.0])], schema)).count() == 0
    assert [tuple(r) for r in nearest_vectors(spark.createDataFrame([(0, [1.0]), (4, [1.0])], schema)).collect()] == [(0, 1, 4, 1024 * 1024)]


def targets_by_rounds(sizes, weights=(3, 1, 2)):
    """Share out the words, cut what is above twice a source's size, and share that out again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        open_ = sum(weight[s] for s in names if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / open_ for s in names}
        over = {s for s in names if s not in full and target[s] > 2 * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets(spark):
    random.seed(2)
    rows = [(i, None if i % 50 == 0 else " w\n" * random.randint(0, 300), random.choice(["a", "b", "Z", "é", None, "big", "big", "big"]), 7) for i in range(600)]
    rows += [(1000, "long " * 40_000, "a", 7), (1001, "one", "tiny", 7), (1002, "", "empty", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(6)
    documents, pieces = mix_sources(table, block_words=100)
    sizes, of = Counter(), {i: (len((t or "").split()), s) for i, t, s, _ in rows}
    for n, s in of.values():
        sizes[s] += n
    targets, taken = targets_by_rounds(sizes), Counter()
    for r in documents.collect():
        assert r["size"] == of[r.doc_id][0] and r.source_size == sizes[of[r.doc_id][1]]
        assert r.target == pytest.approx(targets[of[r.doc_id][1]])
    by_slot, covered = defaultdict(int), defaultdict(int)
    for p in pieces.collect():
        taken[of[p.doc_id][1]] += p.length
        by_slot[p.slot] += p.length
        covered[p.doc_id] += p.length
        assert 0 <= p.start and p.start + p.length <= of[p.doc_id][0]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert max(by_slot.values()) == 100 and all(n <= 2 * of[i][0] for i, n in covered.items())
    again = mix_sources(table.repartition(2), block_words=100)[1]
    assert again.exceptAll(pieces).count() == 0


def test_sources_of_one_block_keep_a_slot_among_billions(spark):
    blocks = [1, 10**12, 1, 3 * 10**11, 1]
    places, step = golden_steps(4 * sum(blocks))
    assert math.gcd(places, step) == 1 and places >= 4 * sum(blocks)  # so every place is visited once
    targets = spark.createDataFrame(list(enumerate(blocks)), "source_no int, blocks long")
    ranges = sorted(source_ranges(targets, places, sum(blocks)).collect())
    assert [r["from"] for r in ranges] == [0, *(r.upto for r in ranges[:-1])] and ranges[-1].upto == places
    assert all(r.upto - r["from"] >= r.blocks for r in ranges)


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "", "a")]])
def test_mix_without_words(spark, rows):
    documents, pieces = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert documents.count() == len(rows) and pieces.count() == 0


def test_repeats_equal_brute_force(spark):
    random.seed(11)
    fresh = lambda n: [f"{random.randrange(10**6)}" for _ in range(n)]
    passage = fresh(80)
    texts = [None, "", " \n ", "short"]
    texts += ["\n".join(fresh(30) + passage[random.randint(0, 30) : random.randint(40, 80)] + fresh(40)) for _ in range(25)]
    texts += [" ".join(fresh(60))] * 3 + [" ".join(fresh(34))] * 2 + [" ".join(fresh(35))] * 2
    texts += ["la " * 60, "tic tac " * 30, "  " + " ".join(passage[:36]) + "\t end\n", " ".join(fresh(5000))]
    again = fresh(50)
    texts += [" ".join(again + fresh(20) + again[5:45] + fresh(3))]
    table = spark.createDataFrame([(i, t, "clash", i * 2) for i, t in enumerate(texts)], "doc_id long, text string, n_words string, extra int").repartition(4)
    words = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in remove_repeats(table, carry=("extra",)).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - 34) if counts[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        kept = [x for j, x in enumerate(w) if j not in gone]
        assert (got[i].n_words, got[i].n_removed, got[i].carried.extra) == (len(w), len(gone), i * 2)
        assert got[i].kept_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest() and got[i].text.encode().split() == kept
        if not gone:
            assert got[i].text == (texts[i] or "")
    assert remove_repeats(table.limit(0)).count() == 0
