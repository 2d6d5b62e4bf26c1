"""Secrets in texts: known patterns, and strings that pass for random.

Everything here is a Spark expression. The patterns find assignments to names
such as ``password``, cloud access keys and long hexadecimal strings. Beyond
them, each long token of letters and digits goes through a battery of tests
under the encoding it seems to have: a chi-squared test of whether its
characters are spread evenly over the alphabet, a runs test and a serial
correlation test. Ordinary identifiers change between kinds of characters
seldom, use common letters and alternate between vowels and consonants. How
much likelier a token is as a random string of its encoding bounds the
probability that an ordinary identifier looks so by chance; the false-discovery
rate is controlled over all tokens of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscan.llm.tables import free_name, read_table

#: Kind, pattern, group whose length counts, and that group's least length. Matches that are too short are dropped.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
MIXED_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
FALSE_DISCOVERIES = 0.01
MAX_EVIDENCE = 4000
#: The tests of randomness let a token pass within so many standard deviations.
WITHIN = 3.5
#: The most often that the characters of an ordinary identifier change their kind from one to the next.
USUAL_CHANGES = 0.2
#: How often letters occur in ordinary words, in thousandths; rare ones are rounded up for names and abbreviations.
LETTER_SHARES = dict(zip("abcdefghijklmnopqrstuvwxyz", (
    80, 16, 32, 40, 120, 22, 20, 45, 70, 10, 12, 42, 27, 68, 73, 24, 10, 62, 63, 85, 32, 12, 18, 10, 18, 10), strict=True))
VOWELS = "aeiouy"
#: How often a vowel follows a vowel, a consonant, and anything else.
VOWEL_AFTER = (0.22, 0.55, 0.35)
#: Encodings that _encoding_size tells apart, with both cases of those that have one.
ENCODINGS = 7
PLACEHOLDER = "[secret]"

#: Spans sort by start and then by kind in the order of the patterns; random strings come last.
_KINDS = (*(x[0] for x in PATTERNS), "random")
_SPAN = "struct<start:int,rank:int,end:int,match:string>"
_RANDOM = len(PATTERNS)
_CHUNK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _chunks(items: Column) -> Column:
    """An array cut into arrays of at most 256 items; one empty array for an empty one."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(_CHUNK)),
                       lambda k: F.slice(items, k + 1, _CHUNK))


def _scan(items: Column, begin: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a running state; ``step`` gives the next state and an item of type ``kind`` to return.

    Appending copies an array, so results are gathered by chunks: the time stays
    almost in proportion to the number of items.
    """
    def within(done: Column, item: Column) -> Column:
        state, out = step(done["state"], item)
        return F.struct(state.alias("state"), F.concat(done["out"], F.array(out)).alias("out"))

    def over(done: Column, chunk: Column) -> Column:
        start = F.struct(done["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("out"))
        return _with(F.aggregate(chunk, start, within), lambda x: F.struct(
            x["state"].alias("state"), F.concat(done["out"], F.array(x["out"])).alias("out")))

    start = F.struct(begin.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return _with(items, lambda x: F.aggregate(_chunks(x), start, over, lambda done: F.flatten(done["out"])))


def _spans(text: Column, rank: int, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Each match that ``keep`` accepts, with its place in characters: matches and the text between them alternate."""
    none = F.array().cast(f"array<{_SPAN}>")
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = (at + F.length(pair["before"])).cast("int")
        end = (start + F.coalesce(F.length(pair["match"]), F.lit(0))).cast("int")
        return end, F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), pair["match"].alias("match"))

    found = F.filter(_scan(pairs, F.lit(0), step, _SPAN), lambda x: x["match"].isNotNull() & keep(x["match"]))
    # Most texts have no match, and are only searched once.
    return F.when(text.rlike(pattern), found).otherwise(none)


def _pattern_spans(text: Column) -> Column:
    """All matches of the known patterns, in order."""
    def long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
        return lambda m: F.length(F.regexp_extract(m, pattern, group)) >= least

    return F.array_sort(F.concat(*(_spans(text, rank, pattern, long_enough(pattern, group, least))
                                   for rank, (_, pattern, group, least) in enumerate(PATTERNS))))


def _encoding_size(token: Column) -> Column:
    """How many characters the alphabet of the token's likely encoding has."""
    return (F.when(token.rlike(r"^([0-9a-f]+|[0-9A-F]+)$"), 16).when(token.rlike(r"^[A-Z2-7]+=*$"), 32)
            .when(token.rlike(r"^([a-z0-9]+|[A-Z0-9]+)$"), 36).when(token.rlike(r"^[A-Za-z0-9]+$"), 62).otherwise(64))


def _identifier_costs() -> str:
    """Minus the log probability of each character after each other one in an ordinary identifier, joined by commas.

    Row by row for the codes of the character before. A change of kind is taken to have one kind to go to.
    """
    def kind(x: str) -> int:
        return 0 if x.isdigit() else 1 if x.islower() else 2 if x.isupper() else 3

    def cost(before: str, x: str) -> float:
        share = 1 - USUAL_CHANGES if kind(before) == kind(x) else USUAL_CHANGES
        if not x.isalpha():
            return -math.log(share / (10 if x.isdigit() else 3))
        vowel = VOWEL_AFTER[2 if not before.isalpha() else 0 if before.lower() in VOWELS else 1]
        alike = sum(n for y, n in LETTER_SHARES.items() if (y in VOWELS) == (x.lower() in VOWELS))
        return -math.log(share * (vowel if x.lower() in VOWELS else 1 - vowel) * LETTER_SHARES[x.lower()] / alike)

    # One character stands for each group that has the same row: digits, vowels and consonants of either case, others.
    return ",".join(f"{cost(before, chr(code)):.4f}" for before in "0abAB_" for code in range(128))


_COSTS = _identifier_costs()
_ROWS = ",".join(str("0abAB_".index("0" if x.isdigit() else "_" if not x.isalpha() else ("a" if x.lower() in VOWELS else "b")
                                    if x.islower() else ("A" if x.lower() in VOWELS else "B"))) for x in map(chr, range(128)))


def _battery(token: Column) -> Column:
    """Whether a token passes for random, and how likely an ordinary identifier is to look as mixed."""
    letters = F.split(F.regexp_replace(token, "=+$", ""), "")
    n = F.size(letters).cast("double")
    size = _encoding_size(token).cast("double")
    # Equal characters stand together once sorted, so the sum of squared counts is a sum over runs.
    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum"))
    squares = F.aggregate(
        F.array_sort(letters), start,
        lambda a, x: F.when(a["last"] == x, F.struct(x.alias("last"), (a["run"] + 1).alias("run"),
                                                     (a["sum"] + 2 * a["run"] + 1).alias("sum")))
        .otherwise(F.struct(x.alias("last"), F.lit(1.0).alias("run"), (a["sum"] + 1).alias("sum"))),
        lambda a: a["sum"])
    uniformity = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1))

    def kind(x: Column) -> Column:
        return F.when(x.rlike("[0-9]"), 0).when(x.rlike("[a-z]"), 1).when(x.rlike("[A-Z]"), 2).otherwise(3)

    kinds = F.transform(letters, kind)
    following = F.arrays_zip(F.slice(kinds, 1, F.size(kinds) - 1).alias("a"), F.slice(kinds, 2, F.size(kinds)).alias("b"))
    changes = F.size(F.filter(following, lambda x: x["a"] != x["b"])).cast("double")
    shares = F.transform(F.array(*map(F.lit, range(4))), lambda k: F.size(F.filter(kinds, lambda x: x == k)) / n)
    expected = 1 - F.aggregate(shares, F.lit(0.0), lambda a, x: a + x * x)
    runs = (changes - (n - 1) * expected) / F.sqrt((n - 1) * expected * (1 - expected) + 0.5)

    codes = F.transform(letters, lambda x: F.ascii(x).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda a, x: a + x) / n
    spread = F.aggregate(codes, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    neighbours = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes)).alias("b"))
    serial = F.sqrt(n) * F.aggregate(neighbours, F.lit(0.0), lambda a, x: a + (x["a"] - mean) * (x["b"] - mean)) / (
        spread + 1e-9)

    passes = (F.abs(uniformity) < WITHIN) & (F.abs(runs) < WITHIN) & (F.abs(serial) < WITHIN)
    costs, rows = F.split(F.lit(_COSTS), ",").cast("array<double>"), F.split(F.lit(_ROWS), ",").cast("array<int>")
    ordinary = F.aggregate(neighbours, F.lit(0.0), lambda a, x: a + F.get(
        costs, F.get(rows, x["a"].cast("int")) * 128 + x["b"].cast("int")))
    # With both cases a change has two kinds to go to. By Markov's inequality, an ordinary identifier is a
    # random string so many times likelier with at most the inverse probability, for each encoding.
    ordinary = ordinary + F.when(size >= 62, changes * math.log(2)).otherwise(0.0)
    tail = F.greatest((ordinary - (n - 1) * F.log(size) - math.log(ENCODINGS)) / math.log(10), F.lit(0.0))
    return F.when(passes, F.least(F.floor(tail * 20), F.lit(MAX_EVIDENCE)).cast("int")).otherwise(0)


def _random_looking(text: Column, least_evidence: int) -> Column:
    """Long tokens of letters and digits with so much evidence."""
    return _spans(text, _RANDOM, MIXED_TOKEN, lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]")
                  & (_battery(m) >= least_evidence))


def evidence_cutoff(texts: DataFrame) -> int:
    """The least evidence at which at most a hundredth of the tokens taken for random are ordinary.

    This is the Benjamini-Hochberg rule over every token of the corpus, on
    probabilities rounded up to twentieths of a power of ten.
    """
    tokens = (texts.select(F.explode(_random_looking(F.col("text"), 0)).alias("token"))
              .select(_battery(F.col("token.match")).alias("evidence")).groupBy("evidence").agg(F.count("*").alias("n")))
    # At most MAX_EVIDENCE + 1 rows.
    down = Window.orderBy(F.desc("evidence"))
    ranked = tokens.select("evidence", F.sum("n").over(down).alias("taken"),
                           F.sum("n").over(Window.partitionBy()).alias("all"))
    good = F.pow(F.lit(10.0), -F.col("evidence") / 20) <= FALSE_DISCOVERIES * F.col("taken") / F.col("all")
    found = ranked.filter(good & (F.col("evidence") > 0)).agg(F.min("evidence")).first()[0]
    return MAX_EVIDENCE + 1 if found is None else found


def _free_spans(spans: Column) -> Column:
    """Sorted spans without the random strings that overlap one of a known pattern."""
    def forward(reach: Column, x: Column) -> tuple[Column, Column]:
        is_random = x["rank"] == _RANDOM
        return (F.when(is_random, reach).otherwise(F.greatest(reach, x["end"])),
                F.struct(x.alias("span"), (~is_random | (reach <= x["start"])).alias("free")))

    def backward(next_start: Column, x: Column) -> tuple[Column, Column]:
        span, is_random = x["span"], x["span"]["rank"] == _RANDOM
        return (F.when(is_random, next_start).otherwise(span["start"]),
                F.struct(span.alias("span"), (x["free"] & (~is_random | (next_start >= span["end"]))).alias("free")))

    kind = f"struct<span:{_SPAN},free:boolean>"
    marked = F.reverse(_scan(spans, F.lit(0), forward, kind))
    marked = F.reverse(_scan(marked, F.lit(2**31 - 1), backward, kind))
    return F.transform(F.filter(marked, lambda x: x["free"]), lambda x: x["span"])


def _all_spans(text: Column, known: Column, cutoff: int) -> Column:
    """The known patterns' spans, and random strings that overlap none of them."""
    both = F.struct(known.alias("known"), _random_looking(text, cutoff).alias("extra"))
    return _with(both, lambda x: F.when(F.size(x["extra"]) == 0, x["known"]).otherwise(
        _free_spans(F.array_sort(F.concat(x["known"], x["extra"])))))


def _redacted(text: Column, spans: Column) -> Column:
    """The text with a placeholder for each of its (one or more) spans."""
    # Each piece of text before a placeholder; a span that starts inside the one before has none.
    pieces = F.filter(_scan(spans, F.lit(0), lambda at, x: (F.greatest(at, x["end"]), F.struct(
        at.alias("start"), x["start"].alias("stop"))), "struct<start:int,stop:int>"), lambda x: x["start"] <= x["stop"])

    def joined(chunk: Column) -> Column:
        # Finding a place in a text takes a walk from its start, so each chunk is cut out first.
        first = F.get(chunk, F.lit(0))["start"]
        part = F.substring(text, first + 1, F.element_at(chunk, -1)["stop"] - first)
        return _with(part, lambda own: F.array_join(F.transform(chunk, lambda x: F.concat(
            F.substring(own, x["start"] - first + 1, x["stop"] - x["start"]), F.lit(PLACEHOLDER))), ""))

    end = F.array_max(F.transform(spans, lambda x: x["end"]))
    return F.concat(F.array_join(_with(pieces, lambda x: F.transform(_chunks(x), joined)), ""),
                    F.substring(text, end + 1, F.length(text)))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, _KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["rank"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in the documents of ``docs`` (doc_id, text; other columns are ignored).

    One row for each row: doc_id, the number of spans of each known pattern
    (n_assign, n_access, n_hex), base_sha256 (the digest of the list of these
    spans) and spans: all spans as kind:start:end, in characters and with the
    end exclusive, by start and joined by commas. Null texts are empty, and
    texts without secrets have an empty list.
    """
    cutoff = evidence_cutoff(docs)
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", "text", _pattern_spans(F.col("text")).alias("known"))
             .select("doc_id", "known", _all_spans(F.col("text"), F.col("known"), cutoff).alias("spans")))
    ranks = F.transform("known", lambda x: x["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{kind}")
              for k, (kind, *_) in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, where "[secret]" stands in text for each secret; overlapping ones become one.

    Null texts stay null; an empty table gives an empty result.
    """
    text, order, found = F.col("text"), docs.columns, free_name(docs, "secret_spans")
    spans = _all_spans(text, _pattern_spans(text), evidence_cutoff(docs))
    return (docs.withColumn(found, spans)
            .withColumn("text", F.when(F.size(found) > 0, _redacted(text, F.col(found))).otherwise(text)).select(*order))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, folder, "documents"))
