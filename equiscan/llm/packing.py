"""Packing of tokenised documents into training sequences of a fixed length.

Each task packs the documents of its partition. Full windows are cut from long
documents; what is left of a document goes, in one piece, to the open window
whose fill level after the step keeps the sum of squares of the level counts
smallest. That rule keeps the levels varied, so later pieces find windows that
they fill exactly. What is still open at the end is moved together, with cuts
where needed, so at most one window of a partition needs padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from equiscan.llm.encoding import WordEncoder, read_vocabulary
from equiscan.llm.tables import map_batches, read_table
from equiscan.llm.words import text_slices

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1

Piece = tuple[object, int, np.ndarray, int]
"""Document id, start in its document, ids, and the document's number of tokens."""


class SumOfSquaresPacker:
    """Open windows by fill level; ``levels[h]`` counts those that hold h tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece of less than a window's length into a window; a window that is now full is returned."""
        size = len(piece[2])
        counts = self.levels[:self.capacity - size + 1]
        # Moving a window from level h to h + size changes the sum of squares by 2 (N[h + size] - N[h]) + 2.
        change = 2 * (self.levels[size:] - counts) + 2
        change[counts == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.levels[size] + 1
        if counts[-1]:
            change[-1] = 1 - 2 * counts[-1]
        level = int(np.argmin(change))
        window = self.take(level) if level else []
        window.append(piece)
        if level + size == self.capacity:
            return window
        self.levels[level + size] += 1
        self.open.setdefault(level + size, []).append(window)
        return None

    def take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self.open[level].pop()

    def close(self) -> Iterator[list[Piece]]:
        """The open windows moved together: all full but the last."""
        window, room = [], self.capacity
        for level in sorted(self.open, reverse=True):
            for pieces in self.open[level]:
                for doc, start, ids, total in pieces:
                    while len(ids):
                        window.append((doc, start, ids[:room], total))
                        start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                        if not room:
                            yield window
                            window, room = [], self.capacity
        self.open.clear()
        self.levels[:] = 0
        if window:
            yield window


def pack_documents(docs: DataFrame, vocabulary_file: str, length: int = SEQUENCE_TOKENS,
                   end_token: int = END_OF_TEXT, with_ids: bool = True) -> DataFrame:
    """Pieces of the documents of ``docs`` (doc_id, text; other columns are ignored) in their sequences.

    A document is its text's ids and then ``end_token``, so an empty or null
    text is one token. Columns: doc_id, start (the document's ids before the
    piece), length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id, offset (of the piece in its sequence), and with
    ``with_ids`` the token ids. Every id lies in exactly one piece; offsets of
    a sequence have no gaps. Repeated rows are packed as documents of their
    own; an empty table gives no pieces.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long" + (", ids array<int>" if with_ids else ""))
    end = np.array([end_token], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(vocabulary.value), SumOfSquaresPacker(length)
        next_id, rows = TaskContext.get().partitionId() << 40, []
        id_arrow = None

        def add(window: list[Piece]) -> None:
            nonlocal next_id
            offset = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, len(ids), zlib.crc32(ids), total, next_id, offset, ids))
                offset += len(ids)
            next_id += 1

        def written() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 8
            arrays = [pa.array(columns[0], id_arrow), *(pa.array(x, pa.int64()) for x in columns[1:7])]
            if with_ids:
                arrays.append(pa.array([x.view(np.int32) for x in columns[7]], pa.list_(pa.int32())))
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, names)

        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
        names = names if with_ids else names[:-1]
        for batch in text_slices(batches):
            id_arrow = batch.column("doc_id").type
            texts = [x or "" for x in batch.column("text").to_pylist()]
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids = np.frombuffer(encoder.encode(text) + end, "<u4")
                total, whole = len(ids), len(ids) // length * length
                for start in range(0, whole, length):
                    add([(doc, start, ids[start:start + length], total)])
                if whole < total:
                    # A copy, so that an open window doesn't keep the whole document in memory.
                    full = packer.place((doc, whole, ids[whole:].copy(), total))
                    if full:
                        add(full)
            if rows:
                yield written()
        for window in packer.close():
            add(window)
        if rows:
            yield written()

    return map_batches(docs.select("doc_id", "text"), run, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the byte-level vocabulary."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                          with_ids=False)
