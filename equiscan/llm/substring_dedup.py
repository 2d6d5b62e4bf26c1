"""Removal of long word sequences that an earlier document already has.

Every document is cut into blocks of 25 words, which serve as anchors, and is
probed with every 25-word window. A repeated 50-word window always covers a
whole block of the document it repeats, so no repeat is missed. Around the
hits, and only there, windows of 50 words are compared in full; runs of
repeated windows are the maximal exact repeats.

Window hashes travel in packed arrays, a few bytes each, so that probing
everywhere costs less to move than the texts themselves.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm.tables import even_parts, map_batches, read_table, save_step
from equiscan.llm.words import SLICE_BYTES, rows_of, string_bytes, text_slices, window_hashes, word_hashes, word_spans

REPEAT_WORDS = 50
CELL_WORDS = 32
"""Hits are noted by cells of so many words."""

_PACKED = "part int, high binary, low binary, steps binary, docs binary, rows binary, sizes binary"
_NAMES = [x.split()[0] for x in _PACKED.split(", ")]
_DEALT = "part int, owners binary, places binary"


def _pack(hashes: np.ndarray, places: np.ndarray, of: np.ndarray, docs: np.ndarray, rows: np.ndarray,
          parts: list[int], keep_high: bool) -> pa.RecordBatch:
    """Windows dealt out by hash, one row for each part. ``of`` (ascending) is each window's index in docs and rows."""
    part = ((hashes >> np.uint64(32)) % np.uint64(len(parts))).astype(np.uint16 if len(parts) < 65536 else np.uint32)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(len(parts) + 1))
    columns: list[list] = [[] for _ in _NAMES]
    for k in np.flatnonzero(np.diff(bounds)).tolist():
        own = order[bounds[k]:bounds[k + 1]]
        text, sizes = np.unique(of[own], return_counts=True)
        # Steps from place to place are small numbers, whose high bytes compress to nothing.
        steps = np.diff(places[own].astype(np.int32), prepend=np.int32(0))
        fields = ((hashes[own] >> np.uint64(32)).astype(np.uint32) if keep_high else np.zeros(0, np.uint32),
                  hashes[own].astype(np.uint32), steps.view(np.uint8).reshape(-1, 4).T,
                  docs[text], rows[text], sizes.astype(np.uint32))
        for column, value in zip(columns, (parts[k], *(x.tobytes() for x in fields)), strict=True):
            column.append(value)
    types = [pa.int32(), *[pa.binary()] * 6]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], _NAMES)


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place, doc and row of every window of a part."""
    def joined(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in table[name])])

    hashes, high = joined("low", np.uint32), joined("high", np.uint32)
    if len(high):
        hashes = hashes | (high.astype(np.uint64) << np.uint64(32))
    places = [np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(4, -1).T).view(np.int32).ravel()
              .cumsum(dtype=np.int32) for x in table["steps"]]
    places = np.concatenate([np.zeros(0, np.int32), *places])
    sizes = joined("sizes", np.uint32)
    return hashes, places, np.repeat(joined("docs", np.int64), sizes), np.repeat(joined("rows", np.int64), sizes)


def _deal_places(owners: np.ndarray, places: np.ndarray, parts: list[int]) -> pa.Table:
    """Places dealt out by their owner, one row for each part."""
    home = owners % len(parts)
    order = np.lexsort((owners, home))
    bounds = np.searchsorted(home[order], np.arange(len(parts) + 1))
    filled = np.flatnonzero(np.diff(bounds)).tolist()
    own = [order[bounds[k]:bounds[k + 1]] for k in filled]
    return pa.table({"part": pa.array([parts[k] for k in filled], pa.int32()),
                     "owners": pa.array([owners[x].astype(np.int64).tobytes() for x in own], pa.binary()),
                     "places": pa.array([places[x].astype(np.uint32).tobytes() for x in own], pa.binary())})


def _gather_places(dealt: DataFrame, owner: str) -> DataFrame:
    """One row for each owner with all its places."""
    def gather(table: pa.Table) -> pa.Table:
        owners = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["owners"]])
        places = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["places"]])
        order = np.argsort(owners, kind="stable")
        owners, places = owners[order], places[order]
        own, first = np.unique(owners, return_index=True)
        bounds = [*first.tolist(), len(owners)]
        found = [places[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.table({owner: pa.array(own, pa.int64()), "places": pa.array(found, pa.binary())})

    return dealt.groupBy("part").applyInArrow(gather, f"{owner} long, places binary")


def _windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place of every window within one text, and the first word of each row."""
    data, offsets = string_bytes(texts)
    starts, _, firsts = word_spans(data, offsets)
    hashes = window_hashes(word_hashes(data, starts), width)
    of = rows_of(firsts)
    inside = np.flatnonzero(of[:len(hashes)] == of[width - 1:])
    of = of[inside]
    return hashes[inside], of, inside - firsts[of], firsts


def find_anchor_hits(docs: DataFrame, block: int) -> DataFrame:
    """For each doc_id the cells of words with a window that equals a block and that another document has too."""
    parts = even_parts(docs.sparkSession)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, of, places, _ = _windows(batch.column("text"), block)
            ids = batch.column("doc_id").to_numpy()
            # The lowest bit of what is sent tells whether the window is a block; where it is, need only be known roughly.
            hashes = (hashes & ~np.uint64(1)) | (places % block == 0)
            yield _pack(hashes, places // CELL_WORDS, of, ids, np.zeros_like(ids), parts, keep_high=False)

    def meet(table: pa.Table) -> pa.Table:
        hashes, places, docs, _ = _unpack(table)
        order = np.argsort(hashes)
        hashes, is_block, places, docs = hashes[order] >> 1, hashes[order] & 1, places[order], docs[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        hit = (np.maximum.reduceat(is_block, first).astype(bool)
               & (np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)))
        hit = np.repeat(hit, np.diff(np.append(first, len(hashes))))
        found = np.unique(np.column_stack([docs[hit], places[hit]]), axis=0)
        return _deal_places(found[:, 0], found[:, 1], parts)

    probes = map_batches(docs, probe, _PACKED)
    return _gather_places(probes.groupBy("part").applyInArrow(meet, _DEALT), "doc_id")


def _squeezed(docs: DataFrame) -> DataFrame:
    """The texts compressed, since they are moved as a whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            packed = [zlib.compress(x.encode(), 1) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return map_batches(docs, run, "doc_id long, packed binary")


def _unpacked_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The same rows in slices whose texts, unpacked, have about SLICE_BYTES bytes, and these texts."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for k, packed in enumerate(batch.column("packed")):
            texts.append(zlib.decompress(packed.as_buffer()))
            size += len(texts[-1])
            if size >= SLICE_BYTES or k == batch.num_rows - 1:
                yield batch.slice(start, len(texts)), texts
                start, size, texts = k + 1, 0, []


def _kept(text: bytes, removed: np.ndarray | None, digest: bool) -> tuple[int, int, str]:
    """Number of words, number removed, and the kept words or their digest."""
    words = text.split()
    n = len(words)
    if removed is not None:
        words = [words[k] for k in np.flatnonzero(~removed).tolist()]
    kept = b" ".join(words)
    return n, n - len(words), hashlib.sha256(kept).hexdigest() if digest else kept.decode()


def remove_repeats(docs: DataFrame, width: int = REPEAT_WORDS, digest: bool = False) -> DataFrame:
    """Drop words covered by a ``width``-word window that also starts in a document with a smaller doc_id.

    ``docs`` has doc_id (an integer) and text; other columns are ignored.
    Words are split at ASCII white space and otherwise unchanged; windows are
    judged on the input, not on what is left. One row for each row: doc_id,
    n_words, n_removed, and kept_text (the kept words joined by one space) or,
    with ``digest``, its kept_sha256. Null texts have no words. A null doc_id
    takes no part: nothing is removed from it or because of it. Rows that share
    a doc_id are judged one by one, and not against each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    kept = "kept_sha256" if digest else "kept_text"
    result = f"doc_id long, n_words long, n_removed long, {kept} string"
    # A window covers a whole block wherever it starts.
    block = max(1, width // 2)
    parts = even_parts(docs.sparkSession)
    hits = find_anchor_hits(docs.filter("doc_id IS NOT NULL"), block)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish documents without hits; the others keep their text and hits."""
        row = TaskContext.get().partitionId() << 40
        for batch, texts in _unpacked_slices(batches):
            done = []
            for text, packed, places in zip(texts, batch.column("packed").to_pylist(), batch.column("places").to_pylist(),
                                            strict=True):
                done.append((*_kept(text, None, digest), None, None, row) if not places
                            else (None, None, None, packed, places, row))
                row += 1
            types = (pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.int64())
            columns = [pa.array(x, t) for x, t in zip(zip(*done, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             ["doc_id", "n_words", "n_removed", kept, "packed", "places", "row"])

    settled = save_step(map_batches(_squeezed(docs).join(hits, "doc_id", "left").select("doc_id", "packed", "places"), settle,
                                    f"{result}, packed binary, places binary, row long"))
    open_rows = settled.filter("packed IS NOT NULL")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _unpacked_slices(batches):
            hashes, of, starts, firsts = _windows(pa.array(texts, pa.binary()), width)
            near = np.zeros(firsts[-1] + 1, np.int64)
            for first, last, places in zip(firsts[:-1], firsts[1:], batch.column("places").to_pylist(), strict=True):
                cells = np.frombuffer(places, np.uint32).astype(np.int64) * CELL_WORDS
                cells = cells[cells < last - first]
                np.add.at(near, first + np.maximum(cells - (width - block), 0), 1)
                np.add.at(near, np.minimum(first + cells + CELL_WORDS, last), -1)
            chosen = (np.cumsum(near) > 0)[firsts[of] + starts]
            yield _pack(hashes[chosen], starts[chosen], of[chosen], batch.column("doc_id").to_numpy(),
                        batch.column("row").to_numpy(), parts, keep_high=True)

    def judge(table: pa.Table) -> pa.Table:
        hashes, places, docs, rows = _unpack(table)
        order = np.argsort(hashes)
        hashes, places, docs, rows = hashes[order], places[order], docs[order], rows[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        earliest = np.repeat(np.minimum.reduceat(docs, first), np.diff(np.append(first, len(hashes))))
        return _deal_places(rows[docs > earliest], places[docs > earliest], parts)

    compared = map_batches(open_rows.select("doc_id", "packed", "places", "row"), compare, _PACKED)
    repeats = _gather_places(compared.groupBy("part").applyInArrow(judge, _DEALT), "row").withColumnRenamed("places", "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _unpacked_slices(batches):
            done = []
            for text, places in zip(texts, batch.column("repeats").to_pylist(), strict=True):
                covered = np.zeros(len(text.split()) + 1, np.int64)
                places = np.frombuffer(places or b"", np.uint32).astype(np.int64)
                np.add.at(covered, places, 1)
                np.add.at(covered, places + width, -1)
                done.append(_kept(text, np.cumsum(covered)[:-1] > 0, digest))
            n_words, n_removed, left = zip(*done, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(left, pa.string())], ["doc_id", "n_words", "n_removed", kept])

    finished = map_batches(open_rows.select("doc_id", "packed", "row").join(repeats, "row", "left")
                           .select("doc_id", "packed", "repeats"), cut, result)
    return settled.filter("packed IS NULL").select("doc_id", "n_words", "n_removed", kept).unionByName(finished)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 50 or more words that documents before them have."""
    return remove_repeats(read_table(spark, folder, "documents"), digest=True)
