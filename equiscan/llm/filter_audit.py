"""What each of five document filters removes, in every order in which they could run.

A document is removed at the first filter that it fails, so only the set of
filters that it fails matters: its mask. In the alphabetic list of all orders,
those that begin with the same filters stand together. A mask is therefore
removed at a given step in a few unbroken ranges of that list. Its count is
added where a range begins and subtracted behind its end; running sums over the
list then give the removals in all 120 orders, without going through the orders.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscan.llm.tables import read_table, save_step

FILTERS = "ABCDE"
ORDERS = ["".join(x) for x in itertools.permutations(FILTERS)]
WEIGHTS = ["n", "good", "toxic"]

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
MARKS = "[#$%&*|]"
WORD_BREAK = r"[\x20\x09-\x0D]+"


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def text_failures(text: Column, words: Column) -> Column:
    """The mask of the filters A to D that a text fails."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = {
        "A": F.size(words) < MIN_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
        "C": capitals.cast("long") * 100 > F.length(text).cast("long") * MAX_CAPITALS_PERCENT,
        "D": text.rlike(MARKS),
    }
    return sum((F.when(c, _bit(name)).otherwise(0) for name, c in fails.items()), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by source and mask: part, mask, n, and how many of them are labelled good and toxic.

    Filter E fails for every document whose text a smaller doc_id has. So of
    each text only one document passes it, and the rest needs no comparing.
    """
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("int").alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("int").alias("toxic"))
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    read = read.withColumn("words", F.filter(F.split("text", WORD_BREAK), lambda x: x != ""))
    judged = read.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                         text_failures(F.col("text"), F.col("words")).alias("mask"))
    rows = save_step(judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]))

    groups = ["part", "mask", "good", "toxic"]
    firsts = rows.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *groups)).alias("first")).select("first.*")
    copies = F.col("mask").bitwiseOR(_bit("E"))
    counted = rows.groupBy(*groups).count().withColumn("mask", copies)
    firsts = firsts.groupBy(*groups).count()
    moved = firsts.withColumn("mask", copies).withColumn("count", -F.col("count"))
    n = F.col("count")
    return counted.unionByName(firsts).unionByName(moved).groupBy("part", "mask").agg(
        F.sum(n).alias("n"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))


def removal_ranges() -> list[tuple[int, int, int, int]]:
    """For each mask and step the ranges of order numbers in which the mask is removed there: mask, step, start, end.

    An order begins with the filters that the mask passes, then comes one that
    it fails. The first order with that beginning has the beginning's Lehmer
    code as its number; all orders of the remaining filters follow it.
    """
    ranges = []
    for mask in range(1, 1 << len(FILTERS)):
        passed = [f for f in FILTERS if not mask & _bit(f)]
        for step in range(1, len(passed) + 2):
            for before in itertools.permutations(passed, step - 1):
                for failed in (f for f in FILTERS if mask & _bit(f)):
                    start, left = 0, list(FILTERS)
                    for name in (*before, failed):
                        start += left.index(name) * math.factorial(len(left) - 1)
                        left.remove(name)
                    ranges.append((mask, step, start, start + math.factorial(len(left))))
    return ranges


def audit_filters(counts: DataFrame) -> DataFrame:
    """Each filter's effect at each step of each order, from ``failure_counts`` rows.

    Per part, filter_order and step: kept (documents left after the step),
    removed (by it), redundant (failing its filter, but removed earlier),
    unique_fails (failing its filter only), good_lost and toxic_lost (removed by
    it, labelled so), shapley (the filter's removed, summed over all orders).
    Parts have all 600 rows, zeros included; no part, no rows.
    """
    spark = counts.sparkSession
    # 840 ranges and 600 steps, whatever the input.
    ranges = F.broadcast(spark.createDataFrame(removal_ranges(), "mask int, step int, start int, end int"))
    steps = F.broadcast(spark.createDataFrame(
        [(i, step, order, order[step - 1]) for i, order in enumerate(ORDERS) for step in range(1, len(FILTERS) + 1)],
        "number int, step int, filter_order string, filter string"))

    changes = counts.join(ranges, "mask").select("part", "step", F.explode(F.array(*[
        F.struct(F.col(at).alias("number"), *[(sign * F.col(w)).alias(w) for w in WEIGHTS])
        for at, sign in (("start", 1), ("end", -1))])).alias("x")).select("part", "step", "x.*")
    fails = {f: F.col("mask").bitwiseAND(_bit(f)) != 0 for f in FILTERS}
    totals = counts.groupBy("part").agg(
        F.sum("n").alias("total"),
        F.create_map(*[x for f in FILTERS for x in (F.lit(f), F.sum(F.when(fails[f], F.col("n")).otherwise(0)))]).alias("fails"),
        F.create_map(*[x for f in FILTERS for x in (F.lit(f), F.sum(F.when(F.col("mask") == _bit(f), F.col("n")).otherwise(0)))])
        .alias("only"))
    # Every step of every order has a row, also where nothing changes.
    grid = totals.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(ORDERS) - 1))).alias("number"),
        *[F.lit(0).cast("long").alias(w) for w in WEIGHTS])
    added = changes.unionByName(grid).groupBy("part", "step", "number").agg(*[F.sum(w).alias(w) for w in WEIGHTS])

    along = Window.partitionBy("part", "step").orderBy("number")
    removed = added.select("part", "step", "number", *[F.sum(w).over(along).alias(w) for w in WEIGHTS])
    named = removed.join(steps, ["number", "step"]).join(totals, "part")
    within = Window.partitionBy("part", "filter_order").orderBy("step")
    return named.select(
        "part", "filter_order", "step",
        (F.col("total") - F.sum("n").over(within)).alias("kept"),
        F.col("n").alias("removed"),
        (F.col("fails")[F.col("filter")] - F.col("n")).alias("redundant"),
        F.col("only")[F.col("filter")].alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_filters`` for ``docs`` (doc_id, text, source) with ``labels`` (doc_id, quality, toxic).

    A null text counts as empty, a null source as the empty string. Of rows
    with the same text, the one with the smallest id passes filter E, and only
    one if an id is repeated; null ids come last. Of repeated labels the largest
    counts. Other columns are ignored; an empty table gives an empty result.
    """
    return audit_filters(failure_counts(docs, labels))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, for each source."""
    return audit_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
