"""Quality rules, token counts, packing and licence lookup on texts made up for the tests."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vigil.llm.fertility import fertility_rules
from vigil.llm.licenses import KNOWN_LICENSES, find_licenses, known_licenses, license_texts
from vigil.llm.packing import pack_documents
from vigil.llm.token_counts import count_in_chunks, count_tokens

PROSE = "The committee met on Tuesday to discuss the new bridge, and most members agreed that it should be built soon."
TEXTS = [
    None, "", " \n\t ", "word", PROSE, PROSE, PROSE + "\n" + PROSE + "\n\n" + PROSE, "spam " * 400,
    "Ωμέγα ΣΊΣΥΦΟΣ straße İstanbul été ́odd  wide space don't WE'LL 12345 日本語のテキスト 🙂🙂",
    "ends with <|endoftext|> and goes <|startoftext|>on", "a" * 70_000, "x y\n" * 30_000, "é" * 300 + " " + PROSE * 400,
]


def rows_of(spark, texts=TEXTS):
    """Texts with an extra column named like one of the results."""
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    got = {r.doc_id: r for r in count_tokens(rows_of(spark), vocabulary("word_bpe_49k.json"), chunk=5000, overlap=16).collect()}
    for i, text in enumerate(TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 2048), text and text[:40]
    assert count_tokens(rows_of(spark, []), vocabulary("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("text", ["one two three four five six " * 9, "nogapsatall" * 30, "a" * 90 + " b " + "c" * 90, " " * 200, "ab" + " " * 100 + "cd"])
def test_chunks_splice_at_any_size(text):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    starts = lambda t: np.array([s for s, _ in tokenizer.encode(t, add_special_tokens=False).offsets], dtype=np.int64)
    for chunk, overlap in ((7, 1), (20, 5), (64, 64), (1000, 3)):
        assert count_in_chunks(text, starts, chunk, overlap) == len(starts(text))


@pytest.mark.parametrize("limits", [(2048, 64, 2048), (256, 3, 100)])
def test_packing_places_every_token_once(spark, limits):
    tokens, segments, loss = limits
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = TEXTS + [PROSE[:k] for k in range(60)]
    pieces = pack_documents(rows_of(spark, texts).coalesce(1), vocabulary("byte_bpe_50k.tiktoken"), *limits, special={"<|endoftext|>": 50256}).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        at = 0
        for p in sorted(documents[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= tokens and len(own) <= segments and sum(p.length - (p.start == 0) for p in own) <= loss
    if segments == 64:
        assert all((n := sum(p.length for p in own)) == tokens or n & (n - 1) == 0 for own in sequences.values())


def test_short_documents_leave_little_padding(spark):
    pieces = pack_documents(rows_of(spark, ["word " * (i % 20) for i in range(6000)]).coalesce(1), vocabulary("byte_bpe_50k.tiktoken"), segments=2048)
    lengths = [r.n for r in pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert sum(n if n.bit_count() == 1 else 2048 for n in lengths) < 1.02 * sum(lengths)


def test_packing_of_nothing(spark):
    assert pack_documents(rows_of(spark, []), vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def brute_repeats(words):
    """Words in runs of five that occur twice."""
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 5)})


def test_fertility_measures_and_verdicts(spark):
    noise = " ".join("q%dz#x" % (i * 7919 % 1000) for i in range(60))
    texts = TEXTS[:9] + [noise, "ꙮ𓀀𓁐" * 3 + " 𓂀𓃀" * 40, "a a a a a a\nb\n \nb\nb c d e f g h"]
    got = {r.doc_id: r for r in fertility_rules(rows_of(spark, texts), vocabulary("piece_bpe_32k.model")).collect()}
    for i, text in enumerate(texts):
        text, r = text or "", got[i]
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert r.n_words == len(words) and r.word_chars == sum(len(w.decode()) for w in words)
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>") and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == brute_repeats(words)
        assert r.base_failed == (len(words) < 10 or 100 * r.n_repeat_words > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert got[4].kept and got[4].script == "latin" and got[4].chars_per_token > 3 and got[4].byte_share == 0
    assert not got[7].kept and got[0].chars_per_token is None
    assert got[9].script == "latin" and got[9].chars_per_token < 2 and not got[9].kept
    assert fertility_rules(rows_of(spark, []), vocabulary("piece_bpe_32k.model")).count() == 0


def test_fertility_keeps_prose_and_rejects_junk(spark):
    prose = {
        "en": PROSE,
        "de": "Der Ausschuss traf sich am Dienstag, um über die neue Brücke zu sprechen, und die meisten wollten sie bald bauen.",
        "fr": "Le comité s'est réuni mardi pour parler du nouveau pont, et la plupart des membres voulaient le construire bientôt.",
        "es": "El comité se reunió el martes para hablar del puente nuevo, y casi todos los miembros querían construirlo pronto.",
    }
    long_words = "people through between government children school company problem number system program question"
    rows = [(lang, text, True) for lang, text in prose.items()] + [("en-GB", PROSE, True), (None, PROSE, True), ("xx", PROSE, True)]
    # Deliberately spoilt for the test: marks after every word, and scraps between bars.
    rows += [(lang, " ".join(w + "#$%&*"[i % 5] * 3 for i, w in enumerate(text.split())), False) for lang, text in prose.items()]
    rows += [(lang, " | ".join(text.split()), False) for lang, text in prose.items()]
    rows += [("de", long_words, False), (None, long_words, True)]
    table = spark.createDataFrame([(i, lang, text) for i, (lang, text, _) in enumerate(rows)], "doc_id long, lang string, text string")
    got = {r.doc_id: r for r in fertility_rules(table, vocabulary("piece_bpe_32k.model")).collect()}
    assert not any(r.base_failed for r in got.values())
    assert [got[i].kept for i in range(len(rows))] == [kept for _, _, kept in rows], got


def test_bands_alone_reject_junk_without_symbols(spark):
    long_prose = PROSE + " Others thought that money for schools, roads and a small library would help more people in the valley this year."
    # Made up for the test: commas after every word, and syllables put together at random.
    commas = " ".join(w + " ," for w in long_prose.split())
    syllables = np.random.default_rng(3).choice(["thx", "ndo", "eaj", "rhu", "ibk", "oqu", "nst", "vae"], (80, 4))
    texts = [long_prose, commas, " ".join(map("".join, syllables)), PROSE + " key 9f8a7c6b5d4e3f2a1b0c"]
    table = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    got = {r.doc_id: r for r in fertility_rules(table, vocabulary("piece_bpe_32k.model")).collect()}
    assert all(r.n_symbols == 0 and not r.base_failed for r in got.values())
    assert [got[i].kept for i in range(4)] == [True, False, False, True], got


def test_tokeniser_measures_equal_plain_counts(spark):
    pieces = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    texts = [t for t in TEXTS[:9] if t and t.strip()] + ["日本語 ꙮ𓀀"]
    got = {r.doc_id: r for r in fertility_rules(rows_of(spark, texts), vocabulary("piece_bpe_32k.model")).collect()}
    for i, text in enumerate(texts):
        ids = pieces.encode(text)
        shares = [n / len(ids) for n in Counter(ids).values()]
        fallback = sum(pieces.is_byte(t) and pieces.id_to_piece(t) > "<0x7F>" for t in ids) / len(ids)
        expected = (len(text) / len(ids), fallback, -sum(p * math.log2(p) for p in shares), -math.log2(max(shares)))
        assert (got[i].chars_per_token, got[i].byte_share, got[i].token_entropy, got[i].min_entropy) == pytest.approx(expected)


def test_licenses_match_whatever_their_form(spark):
    mit, isc = KNOWN_LICENSES["MIT"], KNOWN_LICENSES["ISC"]
    texts = [
        mit, "Copyright (c) 1999 Jane Roe\nAll rights reserved.\n\n" + mit.upper(), isc.replace(",", " ;\n"),
        mit + " But not for you.", mit.replace("COPYRIGHT HOLDERS", "copyright owners"), None, "", "...", PROSE,
    ]
    got = {r.doc_id: r for r in find_licenses(rows_of(spark, texts), known_licenses(spark)).collect()}
    assert [got[i].license_ids for i in range(9)] == [["MIT"], ["MIT"], ["ISC"], [], ["MIT"], [], [], [], []]
    assert [got[i].digest is None for i in range(5, 9)] == [True, True, True, False]
    assert len({r.digest for i, r in got.items() if i in (0, 1, 4)}) == 1
    assert find_licenses(rows_of(spark, []), known_licenses(spark)).count() == 0


def test_licenses_match_with_titles_on_one_line_and_rewrapped(spark):
    mit, isc = KNOWN_LICENSES["MIT"], KNOWN_LICENSES["ISC"]
    items = "You must:\n (a) give a copy, and\n (b) mark changes, and\n (c) retain all notices, and\n (d) say so."
    licenses = known_licenses(spark).unionByName(spark.createDataFrame([("items", items)], "license_id string, text string"))
    texts = {
        "MIT License\n\nCopyright (c) 2021 Jane Roe\n\n" + mit: ["MIT"],
        "The MIT License (MIT)\n\n" + mit: ["MIT"],
        "ISC License\n\n© 2021, Jane Roe <jane@example.org>\n" + isc: ["ISC"],
        " ".join(("Copyright (c) 2021 Jane Roe\n" + mit).split()): ["MIT"],
        " ".join(("BSD 3-Clause License\nCopyright (c) 2021, Roe Inc. All rights reserved. " + KNOWN_LICENSES["BSD-3-Clause"]).split()): ["BSD-3-Clause"],
        " ".join(items.split()): ["items"],
        items.replace(" (c) retain all notices, and\n", ""): [],
        "Copyright (c) 2021 Jane Roe": [],
    }
    got = {r.doc_id: r for r in find_licenses(rows_of(spark, list(texts)), licenses).collect()}
    assert [got[i].license_ids for i in range(len(texts))] == list(texts.values())
    assert got[len(texts) - 1].digest is None


def test_titles_of_any_length_are_dropped(spark):
    titles = ["free " * 100_000, "free " * 100_000 + KNOWN_LICENSES["MIT"], "mit license\n" * 5_000 + "x " * 100_000]
    got = {r.doc_id: r for r in find_licenses(rows_of(spark, titles), known_licenses(spark)).collect()}
    assert got[0].digest is None and got[1].license_ids == ["MIT"] and got[2].license_ids == []


def test_longer_licenses_are_built_in(spark):
    longer = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    texts = [license_texts()[name] for name in longer]
    texts += [" ".join(text.split()) for text in texts]
    apache = texts[0].replace("[yyyy] [name of copyright owner]", "2021 Jane Roe")
    terms = apache[: apache.index("APPENDIX")]
    texts += [apache, terms, terms.replace("END OF TERMS AND CONDITIONS", ""), terms + "But not for you."]
    got = {r.doc_id: r.license_ids for r in find_licenses(rows_of(spark, texts), known_licenses(spark)).collect()}
    assert [got[i] for i in range(len(texts))] == [[name] for name in longer * 2 + ["Apache-2.0"] * 3] + [[]]


def test_built_in_licenses_differ(spark):
    found = find_licenses(known_licenses(spark).selectExpr("license_id doc_id", "text"), known_licenses(spark)).collect()
    assert all(r.license_ids == [r.doc_id] for r in found) and len(found) == len(license_texts())
