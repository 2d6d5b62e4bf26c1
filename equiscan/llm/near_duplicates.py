"""Groups of documents whose five-word shingles are 80 % or more alike.

Texts are first reduced to distinct ones. Each gets a weighted MinHash
signature by throwing darts: every unit of a shingle's weight is a region that
hashed darts hit at random times, each dart belongs to one coordinate, and the
earliest dart of a coordinate is its signature value. A document only draws
the few early darts that can win, so the work follows its length and not the
size of the signature. Bands of the signature bring candidates together. Their
shingles then decide, so a link is exact; only a pair that shares no band at
all, less than once in 2,000 pairs at a similarity of 0.8, can be missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm.bloom import with_possible
from equiscan.llm.components import connected_components
from equiscan.llm.tables import free_name, map_batches, read_table, save_step
from equiscan.llm.words import mix, string_bytes, text_slices, window_hashes, word_hashes, word_spans

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 24, 5
BLOCK_ROWS = 4_000
"""Texts of one band value that are compared in one piece; larger groups are dealt out as pairs of blocks."""
BLOCK_CHARS = 8_000_000
"""The same for whole texts."""

_DARTS = BANDS * ROWS
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_weights(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct shingles and how often it has them; a text of fewer words is one shingle."""
    data, offsets = string_bytes(texts)
    starts, _, firsts = word_spans(data, offsets)
    words = word_hashes(data, starts)
    shingles = window_hashes(words, SHINGLE_WORDS)
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        own = shingles[a:b - SHINGLE_WORDS + 1] if b - a >= SHINGLE_WORDS else window_hashes(words[a:b], b - a or 1)
        out.append(np.unique(own, return_counts=True))
    return out


def dart_signature(shingles: np.ndarray, weights: np.ndarray, size: int = _DARTS) -> np.ndarray:
    """The earliest dart of each coordinate; two texts agree in a share of them equal to their weighted similarity."""
    if not len(shingles):
        return np.zeros(size, np.uint64)
    # One region for each unit of weight.
    unit = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    regions = mix(np.repeat(shingles, weights) + _STEP * (unit + 1).astype(np.uint64))
    # So much time gives each coordinate log(size) + 2 darts on average; if one stays empty, throw on for longer.
    until = size * (np.log(size) + 2) / len(regions)
    while True:
        alive, time, darts, times = regions, np.zeros(len(regions)), [], []
        while len(alive):
            alive = mix(alive + _STEP)
            time = time - np.log1p(-(alive >> np.uint64(11)).astype(np.float64) * 2.0**-53)
            early = time < until
            alive, time = alive[early], time[early]
            darts.append(alive)
            times.append(time)
        darts, times = np.concatenate(darts), np.concatenate(times)
        coordinates = (mix(darts ^ _STEP) % np.uint64(size)).astype(np.int64)
        order = np.lexsort((times, coordinates))
        hit, first = np.unique(coordinates[order], return_index=True)
        if len(hit) == size:
            return darts[order[first]]
        until *= 2


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row for each distinct text: node (a number), text_key, doc_id (the smallest), n_chars, bands, signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            weights = shingle_weights(batch.column("text"))
            signatures = np.array([dart_signature(*x) for x in weights])
            bands = np.zeros((len(signatures), BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands + signatures[:, row::ROWS] + _STEP)
            # The band's number is part of its value. A text without words has no bands.
            bands = (bands ^ np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            bands = [x if len(own) else x[:0] for x, (own, _) in zip(bands, weights, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), batch.column("doc_id"), batch.column("n_chars"),
                 pa.array(bands, pa.list_(pa.int64())),
                 pa.array([x.tobytes() for x in signatures.astype(np.uint8)], pa.binary())],
                ["text_key", "doc_id", "n_chars", "bands", "signature"])

    signed = map_batches(docs.withColumn("n_chars", F.length("text")), sign,
                         "text_key string, doc_id long, n_chars int, bands array<long>, signature binary")
    # Copies meet within each task first, however many there are.
    return save_step(signed.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(x).alias(x) for x in ("n_chars", "bands", "signature")))
        .withColumn("node", F.monotonically_increasing_id()))


def in_blocks(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Deal each row of a large group to every pair of blocks with its own, so that any two rows meet.

    ``blocks`` says how many blocks a group needs. The result is sorted within
    partitions by key, first and second (the numbers of the two blocks), and
    each such group has a bounded number of rows, all in one partition.
    """
    rows = rows.withColumn("blocks", F.greatest(blocks, F.lit(1)).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda x: F.struct(F.least(x, own).alias("first"), F.greatest(x, own).alias("second")))
    return (rows.withColumn("pair", F.explode(pairs)).select(*rows.columns, "pair.first", "pair.second").drop("blocks")
            .repartition(key, "first", "second").sortWithinPartitions(key, "first", "second"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of complete (key, first, second) groups and the bounds of the groups in them."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> list[int]:
        columns = [table[x].to_numpy() for x in (key, "first", "second")]
        new = np.any([x[1:] != x[:-1] for x in columns], axis=0)
        return [0, *(np.flatnonzero(new) + 1).tolist(), table.num_rows]

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        names = (key, "first", "second")
        if all(held[0].column(x)[0] == batch.column(x)[-1] for x in names):
            continue
        table = pa.Table.from_batches(held)
        bounds = cut(table)
        yield table.slice(0, bounds[-2]), bounds[:-1]
        # The last group may go on in the next batch.
        held = table.slice(bounds[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, cut(table)


def spanning_links(n: int, alike: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all that any links connect among ``n`` things.

    ``alike(k)`` says for each thing whether it is like thing k. Once things
    are connected, the largest group need not be asked: a link that joins two
    groups has an end outside it. A group of copies takes one question.
    """
    if n == 2:
        return [(0, 1)] if alike(0)[1] else []
    group, links, waiting = np.arange(n), [], np.ones(n, bool)
    sizes = np.ones(n, np.int64)
    while sizes.max() < n:
        left = np.flatnonzero(waiting & (group != np.argmax(sizes))) if sizes.max() > 1 else np.flatnonzero(waiting)
        if not len(left):
            break
        k = int(left[0])
        waiting[k] = False
        found = np.flatnonzero(alike(k))
        names, first = np.unique(group[found], return_index=True)
        links += [(k, int(found[i])) for name, i in zip(names.tolist(), first.tolist(), strict=True) if name != group[k]]
        group[np.isin(group, names)] = group[k]
        sizes = np.bincount(group, minlength=n)
    return links


def _links_of(table: pa.Table, bounds: list[int], likeness: Callable[[int, int], Callable]) -> pa.RecordBatch:
    nodes = table["node"].to_numpy()
    links = [(a + i, a + j) for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b - a > 1
             for i, j in spanning_links(b - a, likeness(a, b))]
    links = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(nodes[links[:, 0]]), pa.array(nodes[links[:, 1]])], ["a", "b"])


def likely_links(texts: DataFrame) -> DataFrame:
    """Links between texts that share a band and whose signatures agree about enough."""
    # Four standard errors below the similarity that counts: one pair in 20,000 at that similarity is lost here.
    enough = _DARTS * (MIN_SIMILARITY - 4 * (MIN_SIMILARITY * (1 - MIN_SIMILARITY) / _DARTS) ** 0.5)
    rows = texts.select("node", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    met = rows.join(shared, "band").join(texts.select("node", "signature"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "band"):
            marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, _DARTS)
            yield _links_of(table, bounds, lambda a, b, m=marks: lambda k: (m[a:b] == m[a + k]).sum(1) >= enough)

    return map_batches(in_blocks(met, "band", F.ceil(F.col("n") / BLOCK_ROWS)), compare, "a long, b long")


def with_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with, for its text_key and doc_id, the compressed text of one such document as ``packed``.

    All other documents stay where they are, copies of the same text too.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            packed = [zlib.compress(x.encode(), 1) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("copy"), pa.array(packed, pa.binary())], ["copy", "packed"])

    # A null id is left out of the list, so it has a value of its own.
    copy = F.unhex(F.md5(F.concat_ws(" ", F.hex("text_key"), F.col("doc_id").cast("string")).cast("binary")))
    wanted = wanted.withColumn("copy", copy).drop("text_key", "doc_id")
    found = with_possible(docs.select(copy.alias("copy"), "text"), "copy", wanted, wanted.count()).filter("possible")
    # Rows that share both id and text meet in their tasks first.
    packed = map_batches(found.select("copy", "text"), pack, "copy binary, packed binary").dropDuplicates(["copy"])
    return wanted.join(packed, "copy").drop("copy")


def exact_links(texts: DataFrame, docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between texts of the same component whose weighted shingle similarity is high enough."""
    members = groups.join(texts.select("node", "text_key", "doc_id", "n_chars"), "node")
    sizes = members.groupBy("component").agg(F.sum("n_chars").alias("chars"))
    met = with_texts(docs, save_step(members.drop("n_chars").join(sizes, "component")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "component"):
            weights = shingle_weights(pa.array(map(zlib.decompress, table["packed"].to_pylist()), pa.large_binary()))
            totals = np.array([w.sum() for _, w in weights])

            def likeness(a: int, b: int, weights=weights, totals=totals) -> Callable[[int], np.ndarray]:
                shingles, counts = (np.concatenate(x) for x in zip(*weights[a:b], strict=True))
                owner = np.repeat(np.arange(b - a), [len(x) for x, _ in weights[a:b]])

                def alike(k: int) -> np.ndarray:
                    own, often = weights[a + k]
                    at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
                    common = np.where(own[at] == shingles, np.minimum(often[at], counts), 0)
                    common = np.bincount(owner, common, minlength=b - a)
                    return common >= MIN_SIMILARITY * (totals[a:b] + totals[a + k] - common) - 1e-9

                return alike

            yield _links_of(table, bounds, likeness)

    return map_batches(in_blocks(met, "component", F.ceil(F.col("chars") / BLOCK_CHARS)), compare, "a long, b long")


def text_classes(docs: DataFrame) -> DataFrame:
    """The class of each distinct text: text_key, class_id (the smallest doc_id), keeper (whether its text stands for it)."""
    texts = distinct_texts(docs)
    links = exact_links(texts, docs, connected_components(likely_links(texts)))
    members = texts.select("node", "text_key", "doc_id").join(connected_components(links), "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    # A null id comes last.
    best = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "node"))
    classes = members.groupBy("component").agg(best.alias("best"))
    return members.join(classes, "component").select(
        "text_key", F.col("best.doc_id").alias("class_id"), (F.col("node") == F.col("best.node")).alias("keeper"),
        F.col("doc_id").alias("keeper_id"))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.md5(text.cast("binary")).alias("text_key"))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of each document of ``docs`` (doc_id, an integer, and text; other columns are ignored).

    One row for each row: doc_id and class_id, the smallest doc_id of the
    class. Two texts are in one class if they are equal, or if their multisets
    of five-word shingles have a Jaccard similarity of 0.8 or more, or if
    other texts connect them so. Null texts are empty; texts without words are
    only like equal ones. class_id is null if no document of a class has an id.
    """
    keyed = _keyed(docs)
    return keyed.select("doc_id", "text_key").join(text_classes(keyed), "text_key").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, but one document of each class: the one with the smallest doc_id."""
    names, kept_key, kept_id = docs.columns, free_name(docs, "kept_key"), free_name(docs, "kept_id")
    keepers = text_classes(_keyed(docs)).filter("keeper").select(
        F.col("text_key").alias(kept_key), F.col("keeper_id").alias(kept_id))
    key = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    return (docs.withColumn(kept_key, key).join(keepers, kept_key)
            .filter(F.col("doc_id").cast("long").eqNullSafe(F.col(kept_id)))
            .dropDuplicates([kept_key]).select(*names))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of all documents."""
    return find_near_duplicates(read_table(spark, folder, "documents"))
