"""Hashes of words and of runs of words, for batches of texts.

A word is a longest run of characters other than the space and the control
characters tab to carriage return; this is what ``bytes.split`` cuts.
Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Odd 64-bit constants with evenly spread bits; they mix the hashes of neighbouring words.
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def slices(batches: Iterable[pa.RecordBatch], text: int, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``text`` holds about ``most_bytes`` at most, or one row.

    Words take many times the memory of their text, so only those of a few texts are held at once.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        upto, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = upto[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(upto, before + most_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def words_of(text: str | None) -> list[bytes]:
    """The words of one text as UTF-8; none for null."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all 64."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX[1]
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(documents: Iterable[list[bytes]]) -> Iterator[np.ndarray]:
    """One array of word hashes per document, hashed together in one call."""
    documents = list(documents)
    words = [word for document in documents for word in document]
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)
    ends = np.cumsum([len(document) for document in documents])
    return iter(np.split(hashes, ends[:-1])) if documents else iter(())


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words; empty if there are fewer.

    Runs double in length, so a run of 35 words takes 7 steps instead of 35.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done, power, size = None, 0, words, 1
    while True:
        if length & size:
            part = power[done : done + count]
            total = part if total is None else mix(total * _MIX[0] + part)
            done += size
        if done == length:
            return mix(total + np.uint64(length))
        power = mix(power[:-size] * _MIX[0] + power[size:])
        size *= 2
