"""Pack tokenised documents into sequences of fixed length."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from vigil.session import ship_package

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte sequences of a rank file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}


class Bins:
    """Cuts and places pieces of documents; yields sequences of ``(piece, offset)``.

    Every piece has three demands: tokens, one segment, and tokens that bear
    loss (all but a document's first, which nothing predicts). A sequence takes
    the piece whose demands point most in the direction of the room it has
    left (the largest dot product), as long as one fits all limits. The rest is
    filled by cutting a piece, so sequences are short only where the limit on
    segments or loss-bearing tokens stops them.
    """

    def __init__(self, tokens: int, segments: int, loss: int):
        self.limits = np.array([tokens, segments, loss], dtype=np.float64)
        self.pieces: list[tuple[int, int, int]] = []  # document, start, length

    def demands(self) -> np.ndarray:
        of = np.array(self.pieces, dtype=np.float64).reshape(-1, 3)
        return np.column_stack([of[:, 2], np.ones(len(of)), of[:, 2] - (of[:, 1] == 0)])

    def sequences(self, last: bool) -> Iterator[list[tuple[int, int, int]]]:
        """Full sequences as long as there are enough pieces; with ``last``, all pieces.

        The last ones are as long as the largest power of two that can be filled.
        """
        need, waiting = self.demands(), np.ones(len(self.pieces), dtype=bool)
        left = int(need[:, 0].sum())
        most = int(self.limits[0])
        while left >= most * (1 if last else 4) or last and left > 0:
            room = self.limits.copy()
            room[0] = most if left >= most else 1 << (left.bit_length() - 1)
            taken: list[tuple[int, int, int]] = []
            while room.min() >= 1 and waiting.any():
                fits = waiting & (need <= room).all(axis=1)
                if fits.any():
                    k = int(np.argmax(np.where(fits, (need / self.limits) @ (room / self.limits), -1.0)))
                    doc, start, length = self.pieces[k]
                    waiting[k] = False
                else:
                    k = int(np.argmax(np.where(waiting, need[:, 0], -1)))
                    doc, start, whole = self.pieces[k]
                    length = int(min(whole, room[0], room[2]))
                    self.pieces[k] = (doc, start + length, whole - length)
                    need[k] = whole - length, 1, whole - length
                taken.append((doc, start, length))
                room -= length, 1, length - (start == 0)
                left -= length
            yield taken
        self.pieces = [piece for piece, kept in zip(self.pieces, waiting) if kept]


def pack_documents(
    documents: DataFrame,
    rank_file: str,
    tokens: int = 2048,
    segments: int = 64,
    loss_tokens: int = 2048,
    end_id: int = 1,
    special: dict[str, int] | None = None,
) -> DataFrame:
    """Tokenise whole documents and pack them; one row per piece.

    ``documents`` has ``doc_id`` and ``text``; ``rank_file`` is a byte-level
    vocabulary on the driver and is sent to the executors (a few MB at most).
    ``special`` strings in a text become their ids. Each document ends with
    ``end_id``; a null text counts as empty and has that id alone. Long
    documents fill sequences by themselves; their rests and short documents
    are packed by :class:`Bins` under the limits on tokens, segments and
    loss-bearing tokens of a sequence.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset``. Repeated rows are packed as
    often as they come; a null ``doc_id`` stays null; an empty table gives an
    empty one; other columns are ignored. A task packs what it reads, batch by
    batch, so nothing is shuffled and memory is bounded by a batch.
    """
    spark = documents.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))
    special = dict(special or {})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens=special)
        bins, held = Bins(tokens, segments, loss_tokens), {}
        number, sequence = 0, TaskContext.get().partitionId() << 36

        def placed(last: bool) -> list[tuple]:
            nonlocal sequence
            rows = []
            for pieces in bins.sequences(last):
                offset = 0
                for key, start, length in pieces:
                    doc_id, ids = held[key]
                    rows.append((doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids), sequence, offset))
                    offset += length
                sequence += 1
            waiting = {piece[0] for piece in bins.pieces}
            for key in [key for key in held if key not in waiting]:
                del held[key]
            return rows

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(_PIECES)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_PIECES)

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                room = min(tokens, loss_tokens)
                whole = len(ids) - len(ids) % room
                for start in range(0, whole, room):
                    rows.append((doc_id, start, room, zlib.crc32(ids[start : start + room]), len(ids), sequence, 0))
                    sequence += 1
                if whole < len(ids):
                    held[number] = doc_id, ids
                    bins.pieces.append((number, whole, len(ids) - whole))
                number += 1
            yield batch_of(rows + placed(last=False))
        yield batch_of(placed(last=True))

    schema = ", ".join(f"{name} long" for name in _PIECES.names)
    return documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(pack, schema)
