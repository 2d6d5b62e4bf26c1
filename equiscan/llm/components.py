"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.llm.tables import map_batches, save_and_clear, save_step


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected with: node, component.

    ``links`` has two columns of node numbers, a and b. Each round ties every
    node's larger neighbours, and then its smaller ones, to the smallest; the
    links turn into stars in a few rounds, also around nodes with very many
    links. A node without links isn't in the result.
    """
    stars = save_step(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct())
    before, now = None, _digest(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.filter("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        large = large.unionByName(stars.groupBy("a").agg(F.min("b").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        stars = save_step(small.select("x.a", "x.b").filter("a != b").distinct())
        before, now = now, _digest(stars)
    roots = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def lowest_connected(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of the numbers 0 to n - 1 that each is connected with by the links between ``a`` and ``b``."""
    low = np.arange(n)
    while len(a):
        one, other = low[a], low[b]
        apart = one != other
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(low, np.maximum(one, other), np.minimum(one, other))
        while (low[low] != low).any():
            low = low[low]
    return low


def _join_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link whatever the links of one task connect to its smallest node.

    A link comes as two rows, one for each end (``a``). ``own`` marks the rows
    of nodes whose links are all here; there is one for each such node.
    """
    rows = [x for x in batches if x.num_rows]
    if not rows:
        return
    ends = [np.concatenate([x.column(k).to_numpy() for x in rows]) for k in ("a", "b")]
    nodes, places = np.unique(np.concatenate(ends), return_inverse=True)
    a, b = np.split(places, 2)
    low = lowest_connected(a, b, len(nodes))
    own, known = np.zeros(len(nodes), bool), low == np.arange(len(nodes))
    own[a] = True
    # Another task has all links of this node, and so this one too.
    known[b[low[b] == a]] = True
    told = np.flatnonzero(own | ~known)
    yield pa.RecordBatch.from_arrays([pa.array(nodes[told]), pa.array(nodes[low[told]]), pa.array(own[told])], ["a", "b", "own"])


def joined_components(links: DataFrame) -> DataFrame:
    """The same as ``connected_components``, with one shuffle a round and fewer rounds.

    Each round brings all links of a node (two numbers each) into one task,
    which joins whatever its links connect. It ends once no node finds a smaller one.
    """
    before, now, stars = None, (), links
    while now != before:
        ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        both = stars.filter("a != b").select(F.explode(ends).alias("x")).select("x.a", "x.b")
        stars = save_and_clear(map_batches(both.repartition("a"), _join_links, "a long, b long, own boolean"))
        before, now = now, _digest(stars.filter("own"))
    return stars.filter("own").select(F.col("a").alias("node"), F.col("b").alias("component"))
