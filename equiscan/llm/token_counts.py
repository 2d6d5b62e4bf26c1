"""Exact token counts of documents, with the count at every prefix.

The count is built up from the left: the count at the end of a word is the
count at the end of the word before it plus the word's own tokens. Inside very
long words, such as text without spaces, the end of each token has a count. The
table of these counts answers how many tokens a shorter text has, or how much
text fits a budget, without encoding anything again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm.encoding import prefix_counter, read_vocabulary
from equiscan.llm.tables import map_batches, read_table
from equiscan.llm.words import string_bytes, text_slices

TOKEN_LIMIT = 2048


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text; other columns are ignored).

    n_bytes: UTF-8 length. n_tokens: tokens of the whole text. over_limit:
    whether they exceed ``limit``. fit_chars: the longest noted prefix, in
    characters, that has at most ``limit`` tokens. prefix_chars, prefix_tokens: the
    length of each noted prefix and how many tokens it has. Noted are those that
    end with a word or, in words of over 100 characters, with a token.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows and null ids
    are kept as they come. An empty table gives an empty result.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean, fit_chars long, "
              "prefix_chars array<int>, prefix_tokens array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(vocabulary.value)
        for batch in text_slices(batches):
            firsts, chars, tokens = counter.prefixes(batch.column("text").fill_null("").to_pylist())
            n_tokens = tokens[firsts[1:] - 1]
            fitting = np.concatenate([[0], np.cumsum(tokens <= limit)])
            n_fitting = fitting[firsts[1:]] - fitting[firsts[:-1]]
            fits = np.where(n_fitting > 0, chars[np.maximum(firsts[:-1] + n_fitting - 1, 0)], 0)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(string_bytes(batch.column("text"))[1])), pa.array(n_tokens),
                pa.array(n_tokens > limit), pa.array(fits),
                pa.ListArray.from_arrays(firsts.astype(np.int32), chars.astype(np.int32)),
                pa.ListArray.from_arrays(firsts.astype(np.int32), tokens.astype(np.int32)),
            ], ["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars", "prefix_chars", "prefix_tokens"])

    return map_batches(docs.select("doc_id", "text"), run, schema)


def chars_within(budget: Column | int) -> Column:
    """The longest noted prefix, in characters, within a token budget (0: none fits)."""
    both = F.arrays_zip("prefix_chars", "prefix_tokens")
    fitting = F.filter(both, lambda x: x["prefix_tokens"] <= budget)
    return F.coalesce(F.array_max(F.transform(fitting, lambda x: x["prefix_chars"])), F.lit(0))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents under the lower-case word vocabulary, and which exceed 2048 tokens."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(tokenizers, "word_bpe_49k.json"))
