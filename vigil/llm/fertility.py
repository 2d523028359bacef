"""Reject texts that a public vocabulary can only encode badly."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import run_hashes, word_hashes
from vigil.session import ship_package


class Band(NamedTuple):
    """What a text of one language or script must keep to."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_byte_share: float
    least_entropy: float
    most_tokens_per_word: float = float("inf")
    least_min_entropy: float = 0.0


#: First code point and script of ranges that hold letters; other characters don't decide a script.
SCRIPTS = (
    (0x0000, "none"), (0x0041, "latin"), (0x005B, "none"), (0x0061, "latin"), (0x007B, "none"), (0x00C0, "latin"),
    (0x0250, "none"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "other"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "indic"), (0x0E00, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "none"), (0x3040, "cjk"), (0xA000, "other"), (0xAC00, "cjk"), (0xD7B0, "other"),
    (0xE000, "none"), (0xF900, "cjk"), (0xFB00, "other"), (0xFE00, "none"), (0x20000, "cjk"), (0x32000, "none"),
)
#: Prose keeps well inside these bands; noise, encoded data and endless repetition leave them. The characters per token
#: of a language are the extremes of 60-word passages from licences and program messages, widened by half either way.
#: Of the licence passages, one in a hundred has over 3.1 tokens a word or a min-entropy under 2.5 bits.
BANDS = {
    "de": Band(1.4, 5.7, 0.20, 2.5, 3.2, 2.4),
    "en": Band(1.6, 8.6, 0.20, 2.5, 3.2, 2.4),
    "es": Band(1.4, 5.8, 0.20, 2.5, 3.2, 2.4),
    "fr": Band(1.6, 6.1, 0.20, 2.5, 3.2, 2.4),
    "latin": Band(1.4, 12.0, 0.20, 2.5, 5.0, 2.0),
    "greek": Band(0.7, 8.0, 0.50, 2.5),
    "cyrillic": Band(1.0, 10.0, 0.20, 2.5),
    "hebrew": Band(0.6, 8.0, 0.60, 2.5),
    "arabic": Band(0.6, 8.0, 0.60, 2.5),
    "indic": Band(0.3, 8.0, 0.95, 2.5),
    "cjk": Band(0.25, 6.0, 0.95, 2.5),
    "other": Band(0.2, 12.0, 1.0, 2.5),
    "none": Band(0.4, 12.0, 0.60, 2.0),
}
#: Tokens that a text may have beyond its limit per word, so that an address or a key doesn't reject a short text.
SPARE_TOKENS = 40
#: Symbols in a hundred characters, a limit for what is too short for the others. Prose has hardly any and most source code under 8; stray marks and table scraps have more.
MOST_SYMBOLS = 8

_FIELDS = [
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("script", pa.string()), ("n_tokens", pa.int64()),
    ("chars_per_token", pa.float64()), ("byte_share", pa.float64()), ("token_entropy", pa.float64()), ("min_entropy", pa.float64()),
    ("lang", pa.string()),
]
_MEASURES = pa.schema(_FIELDS)


def repeated_words(words: np.ndarray, run: int = 5) -> int:
    """Words in runs of ``run`` words that occur twice or more in the text."""
    runs = run_hashes(words, run)
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(words) + 1, dtype=np.int32)
    places = np.concatenate([order[1:][same], order[:-1][same]])
    marked = np.zeros(len(runs), dtype=bool)
    marked[places] = True
    starts = np.flatnonzero(marked)
    np.add.at(twice, starts, 1)
    np.add.at(twice, starts + run, -1)
    return int((np.cumsum(twice)[:-1] > 0).sum())


def dominant_script(codes: np.ndarray) -> str:
    """The script of most letters; ``none`` without letters."""
    firsts = np.array([first for first, _ in SCRIPTS])
    counts: dict[str, int] = {}
    for (_, script), n in zip(SCRIPTS, np.bincount(np.searchsorted(firsts, codes, "right") - 1, minlength=len(SCRIPTS))):
        if script != "none":
            counts[script] = counts.get(script, 0) + int(n)
    best = max(counts, key=counts.get)
    return best if counts[best] else "none"


def tokeniser_measures(ids: np.ndarray, chars: int, is_byte: np.ndarray) -> tuple[float | None, ...]:
    """Characters per token, share of byte-fallback tokens, entropy of the tokens and of the most frequent one (min-entropy) in bits."""
    if not len(ids):
        return None, None, None, None
    counts = np.unique(ids, return_counts=True)[1] / len(ids)
    return chars / len(ids), float(is_byte[ids].mean()), float(-(counts * np.log2(counts)).sum()), float(-np.log2(counts.max()))


def fertility_rules(documents: DataFrame, model_file: str, bands: dict[str, Band] | None = None) -> DataFrame:
    """Measure every whole text and say whether it may stay.

    ``documents`` has ``doc_id``, ``text`` and perhaps ``lang``; ``model_file`` is a sentencepiece
    vocabulary with byte fallback on the driver, sent to the executors. One row
    per document: counts of words, of their characters, of symbols, of repeated
    lines and of words in repeated runs of five; the script of most letters;
    characters per token, share of byte-fallback tokens, token entropy and min-entropy.
    ``base_failed`` marks texts under 10 words or with over 20% repeated words.
    ``kept`` is true for the others if they hold at most :data:`MOST_SYMBOLS`
    and keep to the :class:`Band` of their language. Texts in a language without
    a band, or not in Latin letters, keep to the band of their script.

    A null or blank text has no words and fails. Repeated rows are returned as
    often as they come, an empty table gives an empty one, and other columns
    are ignored. Bands are fixed, so a verdict depends on the row alone.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        # Line breaks and the like are always single bytes; only parts of other characters are a fallback.
        is_byte = np.array([pieces.is_byte(i) and int(pieces.id_to_piece(i)[1:-1], 16) > 127 for i in range(pieces.get_piece_size())])
        # Words take many times the memory of their text, so only those of a few texts are held at once.
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            raw = [text.encode("utf-8") for text in texts]
            rows = []
            columns = batch.column(0).to_pylist(), texts, raw, word_hashes([data.split() for data in raw]), batch.column(2).to_pylist()
            for doc_id, text, data, words, lang in zip(*columns):
                codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
                gaps = int(((codes == 32) | ((codes >= 9) & (codes <= 13))).sum())
                lines = [line for line in data.split(b"\n") if line.strip()]
                ids = np.array(pieces.encode(text), dtype=np.int64)
                rows.append((
                    doc_id, len(words), len(codes) - gaps, sum(map(data.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))),
                    len(lines) - len(set(lines)), repeated_words(words), dominant_script(codes), len(ids),
                    *tokeniser_measures(ids, len(codes), is_byte), lang,
                ))
            columns = zip(*rows) if rows else [[]] * len(_FIELDS)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, _FIELDS)], schema=_MEASURES)

    lang = "lower(regexp_extract(lang, '^[A-Za-z]+', 0))" if "lang" in documents.columns else "cast(null as string)"
    measured = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text", f"{lang} lang").mapInArrow(
        measure,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
        "n_tokens long, chars_per_token double, byte_share double, token_entropy double, min_entropy double, lang string",
    )
    bands = bands or BANDS
    own_band = (F.col("script") == "latin") & F.col("lang").isin([name for name in bands if name not in dict(SCRIPTS).values()])
    band_name = F.when(own_band, F.col("lang")).otherwise(F.col("script"))
    in_band = F.lit(False)
    for name, band in bands.items():
        in_band = in_band | (
            (band_name == name)
            & F.col("chars_per_token").between(band.least_chars_per_token, band.most_chars_per_token)
            & (F.col("byte_share") <= band.most_byte_share)
            & (F.col("token_entropy") >= band.least_entropy)
            & (F.col("min_entropy") >= band.least_min_entropy)
            & (F.col("n_tokens") <= band.most_tokens_per_word * F.col("n_words") + SPARE_TOKENS)
        )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    clean = 100 * F.col("n_symbols") <= MOST_SYMBOLS * F.col("word_chars")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & clean & F.coalesce(in_band, F.lit(False))).drop("lang")
