"""Text quality by a vote of the most similar labelled documents.

A text is described by how often kinds of characters follow each other and by
how often its words come again after a few places. Latent-semantic analysis of
a labelled sample turns that into a short vector. Each document is compared
with every labelled vector, and the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from equiscan.llm.labelled import held_out, labelled_sample
from equiscan.llm.tables import map_batches, read_table
from equiscan.llm.words import rows_of, string_bytes, text_slices, word_hashes, word_spans

MAX_LABELLED = 3000
DIMENSIONS = 64
NEIGHBOURS = 25
FOLDS, HELD_OUT_FOLD = 5, 0
THRESHOLD = 0.3

_KINDS = 16
_LAGS = (1, 2, 3, 4, 5, 6, 8, 12, 16)
_TERMS = _KINDS ** 3 + len(_LAGS) + 2


def _character_kinds() -> np.ndarray:
    """Lower case, upper case, digit, beyond ASCII, and the more telling white space and marks, by byte."""
    kinds = np.zeros(256, np.int64)
    groups = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", bytes(range(128, 256)),
              b" \t", b"\r\n", b".", b",", b"|", b"!?", b"\"'", b"*#", b"%&$", b"<>{}[]()", b"-_/\\@:;="]
    for kind, members in enumerate(groups, 1):
        kinds[list(members)] = kind
    return kinds


_KIND_OF = _character_kinds()


def term_frequencies(column: pa.Array) -> np.ndarray:
    """One row of weighted terms for each text: square roots of shares, so that common terms don't drown the others."""
    data, offsets = string_bytes(column)
    n = len(column)
    out = np.zeros((n, _TERMS), np.float32)
    if not len(data):
        return out
    sizes = np.diff(offsets)
    kinds = _KIND_OF[data]
    codes = kinds[:-2] * _KINDS ** 2 + kinds[1:-1] * _KINDS + kinds[2:]
    row = np.repeat(np.arange(n), sizes)
    inside = row[:-2] == row[2:]
    counts = np.bincount(row[:-2][inside] * _KINDS ** 3 + codes[inside], minlength=n * _KINDS ** 3)
    out[:, :_KINDS ** 3] = counts.reshape(n, -1) / np.maximum(sizes, 1)[:, None]
    starts, _, firsts = word_spans(data, offsets)
    words, of = word_hashes(data, starts), rows_of(firsts)
    n_words = np.maximum(np.diff(firsts), 1)
    for k, lag in enumerate(_LAGS):
        again = of[lag:][(words[lag:] == words[:-lag]) & (of[lag:] == of[:-lag])]
        out[:, _KINDS ** 3 + k] = np.bincount(again, minlength=n) / n_words
    order = np.lexsort((words, of))
    repeated = (words[order][1:] == words[order][:-1]) & (of[order][1:] == of[order][:-1])
    out[:, -2] = np.bincount(of[order][1:][repeated], minlength=n) / n_words
    out[:, -1] = 1 / (1 + np.diff(firsts)) * (sizes > 0)
    return np.sqrt(out)


@dataclass
class NeighbourVote:
    """Labelled unit vectors, their labels, and the projection that makes such vectors."""

    centre: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        """Latent-semantic vectors of the labelled texts (a truncated singular value decomposition)."""
        centre = terms.mean(0) if len(terms) else np.zeros(terms.shape[1], np.float32)
        centred = terms - centre
        size = min(DIMENSIONS, *centred.shape)
        basis = np.random.RandomState(3).normal(size=(centred.shape[1], size)).astype(np.float32)
        for _ in range(6 if size else 0):
            basis = np.linalg.qr(centred.T @ (centred @ basis))[0]
        model = cls(centre, basis, np.zeros((0, size), np.float32), labels.astype(np.float32))
        model.vectors = model.embed(terms)
        return model

    def embed(self, terms: np.ndarray) -> np.ndarray:
        vectors = (terms - self.centre) @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among each text's nearest labelled documents."""
        out = np.full(len(terms), self.labels.mean() if len(self.labels) else 0.5)
        k = min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(terms) if k else 0, 512):
            alike = self.embed(terms[start:start + 512]) @ self.vectors.T
            near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(alike, near, 1), 1e-6) ** 4
            out[start:start + 512] = (weight * self.labels[near]).sum(1) / weight.sum(1)
        return np.clip(out, 0, 1)


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Quality scores of the documents of ``docs`` (doc_id, text; other columns are ignored).

    ``labels`` has doc_id and quality (0 or 1); the vote uses at most
    ``max_labelled`` of them, none of the held-out fold. One row for each row:
    doc_id, held_out, score (0 to 1, higher: quality 1 is likelier) and
    predicted (1 from a score of 0.3). Null and empty texts are scored as
    empty texts; without labels every score is 0.5. Null ids are not held out.
    """
    spark = docs.sparkSession

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            terms = term_frequencies(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes() for x in terms], pa.binary()), batch.column("label")], ["terms", "label"])

    sample = labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT_FOLD, max_labelled)
    rows = map_batches(sample, describe, "terms binary, label int").toArrow()
    terms = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.float32).reshape(-1, _TERMS)
    model = spark.sparkContext.broadcast(NeighbourVote.fit(terms, np.array(rows["label"].to_pylist(), np.float32)))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = model.value.score(term_frequencies(batch.column("text"))).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores),
                 pa.array((scores >= THRESHOLD).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text", held_out(FOLDS, HELD_OUT_FOLD).alias("held_out")), vote,
                       f"doc_id {id_type}, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
