"""Benchmark items found in documents, also with small changes.

Every item and every window of about an item's size in the documents gets a
64-bit SimHash of its words. Tables of 16-bit blocks of the items' hashes lead
from a window to all items within 7 bits: of four blocks, at least one then
differs in at most one bit. For these few candidates the share of the item's
five-word shingles in the document's passage decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm.tables import map_batches, read_table
from equiscan.llm.words import (PLAIN_CODES, mix, rows_of, string_bytes, text_slices, window_hashes, word_hashes,
                                word_spans)

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
ITEMS_AT_ONCE, CHARS_AT_ONCE = 20_000, 50_000_000
"""Items, and characters of them, sent to the tasks at a time; more take further passes over the documents."""

#: Window widths in words; an item uses the largest that it fills, at its start and at its end.
_WIDTHS = (1, 2, 3, 4, 5, 7, 10, 14, 20, 29, 42, 62, 90)
_BLOCKS = 4
_RADIUS = 7
_SLACK = 3

#: For each byte, its bits as eight counters of a byte each.
_SPREAD = np.array([sum(((b >> k) & 1) << (8 * k) for k in range(8)) for b in range(256)], np.uint64)
_TOP_BITS = np.uint64(0x8080808080808080)
_LANES = np.uint64(0x0101010101010101)


def bit_counters(words: np.ndarray) -> np.ndarray:
    """Running sums of the words' hash bits, eight counters to a number; differences are exact for up to 127 words."""
    out = np.zeros((8, len(words) + 1), np.uint64)
    hashed = mix(words)
    for k in range(8):
        np.cumsum(_SPREAD[(hashed >> np.uint64(8 * k)) & np.uint64(255)], out=out[k, 1:])
    return out


def simhashes(counters: np.ndarray, width: int) -> np.ndarray:
    """The SimHash of every ``width`` consecutive words: each bit as most of the words have it."""
    n = max(0, counters.shape[1] - width)
    out, over_half = np.zeros(n, np.uint64), np.uint64(127 - width // 2) * _LANES
    for k in range(8):
        sums = counters[k, width:] - counters[k, :n]
        sums += over_half
        sums &= _TOP_BITS
        out |= sums >> np.uint64(7 - k)
    return out


def _block_of(hashes: np.ndarray, block: int) -> np.ndarray:
    """16 of the 64 bits of each hash."""
    return hashes.astype("<u8", copy=False).view("<u2")[block::_BLOCKS]


def _shingles(words: np.ndarray) -> np.ndarray:
    """The distinct shingles of an item's words, sorted; a shorter item is one shingle."""
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else np.zeros(0, np.uint64)


class BenchmarkIndex:
    """SimHashes, shingles and shingle weights of benchmark items.

    ``items`` has their ids, texts and the shingles that they share with others
    of the benchmark's ``total`` items, with the number of items that have each.
    """

    def __init__(self, items: list[tuple], total: int):
        self.ids = [x[0] for x in items]
        data, offsets = string_bytes(pa.array([x[1] for x in items], pa.string()))
        starts, _, firsts = word_spans(data, offsets)
        words = word_hashes(data, starts, PLAIN_CODES)
        counters = bit_counters(words)
        self.sizes = np.diff(firsts)
        shingles = [_shingles(words[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        known = np.unique(np.concatenate([*shingles, np.zeros(0, np.uint64)]))
        self.shingles = []
        for own, (_, _, shared) in zip(shingles, items, strict=True):
            counts = np.ones(len(own))
            if shared:
                which, often = zip(*shared, strict=True)
                counts[np.searchsorted(own, np.array(which, np.int64).view(np.uint64))] = often
            # A shingle that many items share says little about any of them.
            self.shingles.append((own, np.log1p(total / counts)))
        # A match has at least so many of its item's shingles, were they the heaviest.
        self.needed = [int(np.searchsorted(np.cumsum(-np.sort(-w)), MIN_SIMILARITY * w.sum() - 1e-9)) + 1
                       for _, w in self.shingles]
        # A quick look-up of which shingles can belong to any item at all.
        self.low_bits = np.uint64((1 << max(16, len(known).bit_length() + 5)) - 1)
        self.possible = np.zeros(int(self.low_bits) + 1, bool)
        self.possible[known & self.low_bits] = True
        by_width: dict[int, list[tuple[int, int, int]]] = {}
        for item, (first, size) in enumerate(zip(firsts[:-1].tolist(), self.sizes.tolist(), strict=True)):
            if size:
                width = max(w for w in _WIDTHS if w <= size)
                for at in {0, size - width}:
                    by_width.setdefault(width, []).append((first + at, item, at))
        self.by_width = {w: self._blocks(simhashes(counters, w), np.array(x)) for w, x in by_width.items()}

    @staticmethod
    def _blocks(hashes: np.ndarray, uses: np.ndarray) -> tuple:
        """For each block, the entries by all block values within one bit of theirs."""
        own, near = hashes[uses[:, 0]], np.array([0, *(1 << k for k in range(16))])
        tables = []
        for block in range(_BLOCKS):
            keys = (_block_of(own, block).astype(np.int64)[:, None] ^ near).ravel()
            order = np.argsort(keys, kind="stable")
            bounds = np.searchsorted(keys[order], np.arange(65537))
            tables.append((np.diff(bounds) > 0, bounds, order // len(near)))
        return own, uses[:, 1], uses[:, 2], tables

    def candidates(self, counters: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Window, item and the window's place in the item, for all within the radius."""
        own, items, places, tables = self.by_width[width]
        hashes = simhashes(counters, width)
        for block, (used, bounds, entries) in enumerate(tables):
            keys = _block_of(hashes, block)
            windows = np.flatnonzero(used[keys])
            keys = keys[windows].astype(np.int64)
            first, many = bounds[keys], bounds[keys + 1] - bounds[keys]
            windows = np.repeat(windows, many)
            entry = entries[np.repeat(first - np.cumsum(many) + many, many) + np.arange(len(windows))]
            close = np.bitwise_count(hashes[windows] ^ own[entry]) <= _RADIUS
            yield windows[close], items[entry[close]], places[entry[close]]

    def matches(self, texts: pa.Array) -> list[tuple[int, int, float, int]]:
        """Row, item, similarity and first word of each item's best match in each text."""
        data, offsets = string_bytes(texts)
        starts, _, firsts = word_spans(data, offsets)
        words = word_hashes(data, starts, PLAIN_CODES)
        counters, of = bit_counters(words), rows_of(firsts)
        shingles = {n: window_hashes(words, n) for n in {min(SHINGLE_WORDS, int(x)) for x in self.sizes if x}}
        possible = {n: np.cumsum(np.append(0, self.possible[x & self.low_bits])) for n, x in shingles.items()}
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for width in self.by_width:
            seen = set()
            for windows, items, places in self.candidates(counters, width):
                inside = of[windows] == of[windows + width - 1]
                seen.update(zip((windows - places)[inside].tolist(), items[inside].tolist(),
                                of[windows[inside]].tolist(), strict=True))
            for start, item, row in seen:
                n = min(SHINGLE_WORDS, int(self.sizes[item]))
                begin = max(start - _SLACK, firsts[row])
                end = min(start + self.sizes[item] + _SLACK, firsts[row + 1]) - n + 1
                if possible[n][max(end, begin)] - possible[n][begin] < self.needed[item]:
                    continue
                own, weights = self.shingles[item]
                alike = float(weights[np.isin(own, shingles[n][begin:end])].sum() / weights.sum())
                if alike >= MIN_SIMILARITY:
                    best[row, item] = max(best.get((row, item), (0.0, 0)), (alike, -max(0, start - int(firsts[row]))))
        return [(row, item, alike, -start) for (row, item), (alike, start) in sorted(best.items())]


def _with_shared_shingles(items: DataFrame) -> DataFrame:
    """``items`` (item_id, text) and, in ``shared``, each shingle that other items have too, with their number."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = string_bytes(batch.column("text"))
            starts, _, firsts = word_spans(data, offsets)
            words = word_hashes(data, starts, PLAIN_CODES)
            own = [_shingles(words[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
            of = np.repeat(np.arange(len(own)), [len(x) for x in own])
            yield pa.RecordBatch.from_arrays([batch.column("item_key").take(pa.array(of)),
                                              pa.array(np.concatenate(own).view(np.int64))], ["item_key", "shingle"])

    items = items.withColumn("item_key", F.sha2(F.concat_ws(" ", F.col("item_id").cast("string"), "text"), 256))
    shingles = map_batches(items.select("item_key", "text"), split, "item_key string, shingle long")
    often = shingles.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    shared = shingles.join(often, "shingle").groupBy("item_key").agg(F.collect_list(F.struct("shingle", "n")).alias("shared"))
    return items.join(shared, "item_key", "left").select("item_id", "text", "shared")


def _indexes(benchmark: DataFrame) -> Iterator:
    """The items in blocks of bounded size, each ready to be sent to all tasks."""
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    total, block, chars = items.count(), [], 0
    for item in _with_shared_shingles(items).toLocalIterator():
        block.append(item)
        chars += len(item.text)
        if len(block) == ITEMS_AT_ONCE or chars >= CHARS_AT_ONCE:
            yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkIndex(block, total))
            block, chars = [], 0
    if block:
        yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkIndex(block, total))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents of ``docs`` (doc_id, text) hold which items of ``benchmark`` (item_id, text).

    One row for each document row and item: doc_id, item_id, similarity (the
    share of the item's weighted shingles in the passage, 0.8 or more) and
    first_word, where the passage starts. Case and trailing marks of words are
    ignored. Null or empty texts match nothing; items that are null, empty or
    without an id are left out; items repeated under one id count as variants.
    """
    types = [f"{k} {df.schema[k].dataType.simpleString()}" for df, k in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = ", ".join([*types, "similarity double, first_word long"])
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                if rows := index.value.matches(batch.column("text")):
                    row, item, alike, first = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row)), pa.array([index.value.ids[k] for k in item]),
                         pa.array(alike), pa.array(first, pa.int64())],
                        ["doc_id", "item_id", "similarity", "first_word"])

        found = found.unionByName(map_batches(docs.select("doc_id", "text"), run, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item; null texts stay."""
    for index in _indexes(benchmark):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[x[0] for x in index.value.matches(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = map_batches(docs, run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark items found in all documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
