"""Count the tokens of whole documents, huge ones in overlapping chunks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from vigil.llm.words import slices, words_of
from vigil.session import ship_package

#: No token of the vocabulary holds one of these characters or depends on what lies beyond it.
GAPS = " \t\n\x0b\x0c\r"
_COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


def count_in_chunks(text: str, starts_of: Callable[[str], np.ndarray], chunk: int, overlap: int) -> int:
    """Count the tokens of a text of any length while encoding a few chunks at a time.

    ``starts_of`` gives the position at which each token of a string starts.
    Each chunk begins ``overlap`` characters before the end of the one before.
    The two encodings are spliced at a boundary that both have and that follows
    white space, since there they must agree with the encoding of the whole
    text. Where the overlap has no such boundary it is doubled, back to the last
    splice if need be.
    """
    total, at, end = 0, 0, chunk
    starts = starts_of(text[:chunk])
    while end < len(text):
        width = overlap
        while True:
            begin = max(at, end - width)
            following = begin + starts_of(text[begin : end + chunk])
            common = np.intersect1d(starts[starts > begin], following)
            stable = [int(p) for p in common if text[p - 1] in GAPS]
            if stable or begin == at:
                break
            width *= 2
        splice = stable[-1] if stable else at
        total += int((starts < splice).sum())
        starts, at, end = following[following >= splice], splice, end + chunk
    return total + len(starts)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, limit: int = 2048, chunk: int = 32768, overlap: int = 256, known_words: int = 700_000
) -> DataFrame:
    """Tokens of every whole text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``documents`` has ``doc_id`` and ``text``; ``tokenizer_file`` is a
    vocabulary on the driver whose tokens never span white space, and is sent
    to the executors. Texts longer than ``chunk`` characters are counted by
    :func:`count_in_chunks`. In shorter ones every word is a chunk by itself, and
    a task encodes a word again only after ``known_words`` others.

    A null text counts as empty, with no bytes and no tokens. Repeated rows are
    returned as often as they come, an empty table gives an empty one, and
    other columns are ignored. Nothing is shuffled.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task per core; further threads of the library would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(vocabulary.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[bytes, int] = {}

        def starts_of(text: str) -> np.ndarray:
            offsets = tokenizer.encode(text, add_special_tokens=False).offsets
            return np.array([start for start, _ in offsets], dtype=np.int64)

        for batch in slices(batches, text=1):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            documents = [words_of(text) if len(text) <= chunk else [] for text in texts]
            words = set().union(*documents)
            new = [word for word in words if word not in known]
            if len(known) + len(new) > known_words:
                known.clear()
                new = list(words)
            if new:
                encoded = tokenizer.encode_batch_fast([word.decode("utf-8", "surrogatepass") for word in new], add_special_tokens=False)
                known.update(zip(new, map(len, encoded)))
            counts = [
                sum(map(known.__getitem__, found)) if len(text) <= chunk else count_in_chunks(text, starts_of, chunk, overlap)
                for text, found in zip(texts, documents)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], schema=_COUNTS)

    return (
        documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text", "cast(coalesce(octet_length(text), 0) as long) n_bytes")
        .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
        .selectExpr("*", f"n_tokens > {int(limit)} as over_limit")
    )
