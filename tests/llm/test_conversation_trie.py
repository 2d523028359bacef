"""The conversation trie against a plain dictionary of beginnings, on chat turns made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np

from vigil.llm.conversation_trie import Excess, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, parent string"


def expected(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(found)] for c, found in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in turns:
        h = zlib.crc32(str(c).encode()) % 9
        path = tuple(turns.get(c - c % 5, [])[:h] + turns[c][h:])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
        ends[path].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) if below else 1
        last = len(path[-1][1].encode()) if path else 0
        saved[path] = (len(members[path]) - 1) * last + sum(saved[p] for p in below)
    return {
        (min(found), len(path), min(members[path[:-1]]) if path else None, len(found), len(children[path]), leaves[path], saved[path],
         hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest())
        for path, found in members.items()
    }


def check(spark, rows, **sizes):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(row) for row in conversation_trie(table, **sizes).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_equals_a_plain_trie(spark):
    random.seed(3)
    rows = []
    for c in range(300):
        begin = random.choice([["hi"], ["hi", "ho"], ["hi", "ho", "é"], []])
        texts = begin + [random.choice(["a", "bb", "ccc"]) for _ in range(random.randint(0 if begin else 1, 12))]
        rows += [(c, i, "user" if i % 2 == 0 else "assistant", text, "clash", "clash") for i, text in enumerate(texts)]
    rows += [(1000 + 5 * i, 0, "user", "same", None, None) for i in range(200)]  # one conversation, over and over
    rows += [(7, None, None, None, None, None), (7, None, "user", None, None, None), (None, 1, "user", "nobody's", None, None), rows[0], rows[0]]
    rows += [(9, 0, "user", "also first", None, None), (9003, 0, "user", "no donor", None, None), (9004, 0, "user", "word " * 100_000, None, None)]
    rows += [(8000, i, "user", "on", None, None) for i in range(700)]
    check(spark, rows)
    check(spark, rows, turns_per_shard=400)


def test_small_tables(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    check(spark, [(5, 0, "user", "only", None, None)])
    check(spark, [(3, 0, "user", "its turns are taken", None, None), (4, 1, "user", "too", None, None)])


def test_closing_parentheses():
    random.seed(1)
    for n in (1, 5, 64, 65, 1000, 5000):
        signs = np.array([1] + [random.choice([1, 1, -1]) if i % 700 < 350 else random.choice([1, -1, -1]) for i in range(n)])
        depth = np.cumsum(signs)
        signs = signs[: int(np.argmax(depth < 0)) if (depth < 0).any() else len(signs)]
        expect, stack = np.full(len(signs), len(signs)), []
        for i, sign in enumerate(signs):
            if sign > 0:
                stack.append(i)
            else:
                expect[stack.pop()] = i
        opens = np.flatnonzero(signs > 0)
        for block in (2, 64):
            assert (Excess(signs, block).find_close(opens) == expect[opens]).all()
