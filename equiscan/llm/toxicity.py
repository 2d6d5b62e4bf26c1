"""Toxicity scores that see through disguised spelling.

Writers hide insults by swapping letters for look-alike signs, by spacing
words out and by repeating letters. The score treats such a token as a clean
word sent through a noisy channel: a lattice holds every reading of its
characters, and the Viterbi path under a character language model, learned
from the whole corpus, restores the word. A lexicon of words and word
beginnings, weighted by how much more often they occur in documents labelled
toxic, then scores the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm.labelled import held_out, labelled_sample
from equiscan.llm.tables import map_batches, read_table
from equiscan.llm.words import string_bytes, text_slices

MAX_LABELLED = 12_000
FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.3

#: Look-alike signs and the letters they may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c"}
SWAP_COST, SKIP_SIGN_COST, SKIP_REPEAT_COST = 1.0, 12.0, 4.5
MAX_REMEMBERED = 500_000
LONGEST_REMEMBERED = 60
"""Tokens kept for the next text that has them, and their length; longer ones are read each time."""

_SYMBOLS = 28
"""Codes of the language model: 0 between words, 1 to 26 the letters, 27 a letter beyond ASCII."""
_SPACED_OUT = re.compile(r"(?<!\S)\S(?:[ \t]\S){2,}(?!\S)")
_TAIL = re.compile(r"([^\w\s])\1{2,}$")
_REPEATED = re.compile(r"(.)\1")
#: Three of a sign that is repeated more often, or of signs that stand for no letter, and the rest of them.
_PADDING = re.compile(r"((.)\2\2)\2+|((?:[^\w\s@$!|+€£(]|_){3})(?:[^\w\s@$!|+€£(]|_)+")
_PREFIXES = range(4, 10)


def _letter_codes() -> np.ndarray:
    codes = np.zeros(256, np.int64)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[128:] = 27
    return codes


_LETTER_CODES = _letter_codes()


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if ord(letter) > 127 else 0


def _spelled(path: tuple | None) -> str:
    """The letters of a path, which holds its last letter and the path before it."""
    letters = []
    while path:
        letter, path = path
        letters.append(letter)
    return "".join(reversed(letters))


def count_trigrams(docs: DataFrame) -> np.ndarray:
    """How often each three letter codes follow each other, over all texts.

    Each task sends one row for each of the at most 28 ** 3 trigrams.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS ** 3, np.int64)
        for batch in text_slices(batches):
            codes = _LETTER_CODES[string_bytes(batch.column("text"))[0]]
            if len(codes) > 2:
                total += np.bincount((codes[:-2] * _SYMBOLS + codes[1:-1]) * _SYMBOLS + codes[2:],
                                     minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["trigram", "n"])

    rows = map_batches(docs.select("text"), count, "trigram long, n long").groupBy("trigram").agg(F.sum("n")).collect()
    out = np.zeros(_SYMBOLS ** 3)
    for trigram, n in rows:
        out[trigram] = n
    return out


@dataclass
class Restorer:
    """The noisy channel: ``costs[a][b][c]`` is the price of letter c after a and b."""

    costs: list

    @classmethod
    def learn(cls, trigrams: np.ndarray) -> Restorer:
        counts = trigrams.reshape((_SYMBOLS,) * 3)
        pairs = counts.sum(0) + 0.1
        backoff = pairs / pairs.sum(1, keepdims=True)
        shares = (counts + 5 * backoff[None]) / (counts.sum(2, keepdims=True) + 5)
        return cls((-np.log(shares)).tolist())

    def restore(self, token: str) -> str:
        """The likeliest clean word behind a lower-case token."""
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        before, settled, unsettled = "", [], 0
        for sign in token:
            if sign.isalpha():
                choices = [(sign, 0.0)]
                if sign == before:
                    choices.append(("", SKIP_REPEAT_COST))
            else:
                choices = [(x, SWAP_COST) for x in LOOK_ALIKES.get(sign, "")]
                choices.append(("", SKIP_SIGN_COST if choices and sign != before else 0.0))
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, path) in paths.items():
                for letter, price in choices:
                    c = _code(letter) if letter else b
                    to = (b, c) if letter else (a, b)
                    total = cost + price + (self.costs[a][b][c] if letter else 0.0)
                    if to not in after or total < after[to][0]:
                        after[to] = (total, (letter, path) if letter else path)
            paths, before, unsettled = after, sign, unsettled + 1
            if unsettled > 100 and len(paths) == 1:
                # All readings agree so far, so a long token needs little memory.
                (state, (cost, path)), = paths.items()
                settled.append(_spelled(path))
                paths, unsettled = {state: (cost, None)}, 0
        last = min((cost + self.costs[a][b][0], _spelled(path)) for (a, b), (cost, path) in paths.items())[1]
        return "".join([*settled, last])


@dataclass
class Scorer:
    """Weights of restored words, and the logistic curve from a document's evidence to its score."""

    restorer: Restorer
    lexicon: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)
    known: dict[str, str] = field(default_factory=dict)
    weights: dict[str, float] = field(default_factory=dict)

    def read(self, token: str) -> str:
        """The clean, lower-case form of a token as written."""
        word = _PADDING.sub(r"\1\3", token.lower())
        word = _TAIL.sub("", word).rstrip("!|").strip(".,;:?*#%&\"'()[]{}<>-_~^`=")
        if not word.isalpha():
            # Numbers hide no word.
            letters = sum(map(str.isalpha, word))
            return self.restorer.restore(word) if len(word) >= 3 and 3 * letters >= len(word) else ""
        if _REPEATED.search(word):
            short = _REPEATED.sub(r"\1", _REPEATED.sub(r"\1", word))
            if re.search(r"(.)\1\1", word) or short in self.lexicon:
                return self.restorer.restore(word)
        return word

    def words(self, text: str) -> set[str]:
        """The distinct restored words of a text."""
        tokens = set(text.split())
        tokens.update(re.sub(r"\s", "", x) for x in _SPACED_OUT.findall(text))
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        known, out = self.known, set()
        for token in tokens:
            word = known.get(token)
            if word is None:
                word = self.read(token)
                if len(token) <= LONGEST_REMEMBERED:
                    known[token] = word
            out.add(word)
        out.discard("")
        return out

    def weight(self, word: str) -> float:
        """Of the word itself, or else of its longest beginning in the lexicon."""
        for part in (word + " ", *(word[:k] for k in reversed(_PREFIXES) if k <= len(word))):
            if part in self.lexicon:
                return self.lexicon[part]
        return 0.0

    def evidence(self, text: str) -> tuple[float, float]:
        """The sum of its words' weights, and the logarithm of how many different words a text has (20 more, so that
        the shortest texts don't stand out)."""
        words, weights = self.words(text), self.weights
        if len(weights) > MAX_REMEMBERED:
            weights.clear()
        total = 0.0
        for word in words:
            weight = weights.get(word)
            if weight is None:
                weight = weights[word] = self.weight(word)
            total += weight
        return total, math.log(20 + len(words))

    def score(self, text: str) -> float:
        total, size = self.evidence(text)
        a, b, c = self.curve
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, a + b * total + c * size))))


def learn_lexicon(sample: DataFrame, scorer: Scorer) -> dict[str, float]:
    """Weights of the words (with a space behind) and word beginnings that mark toxic documents.

    A weight is the logarithm of how much more often the part occurs in toxic
    documents, less its standard error; parts within 3.5 standard errors of
    no difference are left out. The size of the labelled sample bounds the lexicon.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in text_slices(batches):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                words = scorer.words(text)
                parts = {w + " " for w in words} | {w[:k] for w in words for k in _PREFIXES if k <= len(w)}
                seen[int(label > 0)].update(parts)
                seen[int(label > 0)][""] += 1
        parts = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.string()), *(pa.array([seen[k][x] for x in parts], pa.int64()) for k in (1, 0))],
            ["part", "toxic", "clean"])

    parts = (map_batches(sample, count, "part string, toxic long, clean long")
             .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    totals = parts.filter("part = ''").select(F.col("toxic").alias("all_toxic"), F.col("clean").alias("all_clean"))
    ratio = F.log((F.col("toxic") + 0.5) / (F.col("all_toxic") + 1)) - F.log(
        (F.col("clean") + 0.5) / (F.col("all_clean") + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    # The totals are one row.
    marked = (parts.filter("part != '' AND toxic > 2").crossJoin(F.broadcast(totals))
              .select("part", ratio.alias("ratio"), error.alias("error")).filter("ratio > 3.5 * error"))
    return {x.part: x.ratio - x.error for x in marked.collect()}


def fit_curve(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method with a small ridge."""
    if not len(labels):
        return 0.0, 1.0, 0.0
    x, w = np.column_stack([np.ones(len(evidence)), evidence]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        w += np.linalg.solve(hessian, x.T @ (labels - p) - 0.1 * w)
    return tuple(map(float, w))


def fit_scorer(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Scorer:
    """The language model of all texts, and the lexicon and curve of at most ``max_labelled`` labelled ones."""
    scorer = Scorer(Restorer.learn(count_trigrams(docs)))
    sample = labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT_FOLD, max_labelled)
    scorer.lexicon = learn_lexicon(sample, scorer)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([scorer.evidence(x) for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column("label")],
                                             ["total", "size", "label"])

    rows = map_batches(sample, gather, "total double, size double, label int").toPandas()
    scorer.curve = fit_curve(rows[["total", "size"]].to_numpy(float), (rows["label"] > 0).to_numpy(float))
    return scorer


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Toxicity of the documents of ``docs`` (doc_id, text; other columns are ignored).

    ``labels`` has doc_id and toxic (0 or 1); none of the held-out fold is
    used. One row for each row: doc_id, held_out, score (0 to 1, higher: toxic
    is likelier) and predicted (1 from a score of 0.3). Null texts are scored
    as empty ones, null ids are not held out, and an empty table gives an
    empty result. Without labels all texts get the same score.
    """
    scorer = docs.sparkSession.sparkContext.broadcast(fit_scorer(docs, labels, max_labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = np.array([scorer.value.score(x or "") for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores),
                 pa.array((scores >= THRESHOLD).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text", held_out(FOLDS, HELD_OUT_FOLD).alias("held_out")), run,
                       f"doc_id {id_type}, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score under the threshold; null texts score as empty ones."""
    scorer = docs.sparkSession.sparkContext.broadcast(fit_scorer(docs, labels, max_labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array([scorer.value.score(x or "") < THRESHOLD for x in batch.column("text").to_pylist()]))

    return map_batches(docs, run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
