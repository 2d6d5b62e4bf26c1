"""Tokenizer output for whole texts, put together from remembered words.

A text is cut at each single space that stands between two visible characters.
The splitting rules of word-based BPE vocabularies never join characters
across such a place, so the ids of a text are those of its parts in order.
Natural text repeats its words, so most parts are looked up.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np

MAX_REMEMBERED = 500_000
LONGEST_REMEMBERED = 40

#: Of longer parts, it is also noted where their single tokens end.
LONGEST_WHOLE = 100

_DOUBLE_SPACE = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S) (?=\S)")
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def split_words(text: str) -> list[str]:
    """The parts of a text between single spaces; at least one."""
    return _CUT.split(text) if _DOUBLE_SPACE.search(text) else text.split(" ")


class WordEncoder:
    """Ids of texts under one vocabulary (the content of a tokenizers ``.json`` file).

    Special strings inside a text are read as the library reads them by
    default; no begin, end or padding tokens are added.
    """

    def __init__(self, vocabulary: str):
        self.encode_parts = _byte_level(json.loads(vocabulary)) or _any_kind(vocabulary)
        self.known: dict[str, bytes] = {}

    def encode_words(self, text: str) -> tuple[list[str], list[bytes]]:
        """The text's parts, of which each but the first followed a space, and their little-endian 32-bit ids."""
        words = split_words(text)
        known = self.known
        ids = list(map(known.get, words))
        ids[0] = b""
        if None in ids:
            new = list({w for w, x in zip(words, ids, strict=True) if x is None})
            fresh = dict(zip(new, self.encode_parts([" " + w for w in new]), strict=True))
            ids = [fresh[w] if x is None else x for w, x in zip(words, ids, strict=True)]
            if len(known) > MAX_REMEMBERED:
                known.clear()
            known.update((w, x) for w, x in fresh.items() if len(w) <= LONGEST_REMEMBERED)
        ids[0] = self.encode_parts(words[:1])[0]
        return words, ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        return b"".join(self.encode_words(text)[1])


class PrefixCounter:
    """Token counts at the prefixes of texts, for many texts at a time.

    New words of all texts are encoded in one call, and their counts are
    remembered. The tokenizer uses a single thread, since each task has its core.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = _tokenizer(vocabulary)
        self.known: dict[str, int] = {}

    def _count(self, parts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _inside(self, part: str, at_start: bool) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens of a long part end, in characters, and how many end up to there."""
        space = "" if at_start else " "
        offsets = self.tokenizer.encode(space + part, add_special_tokens=False).offsets
        ends = np.maximum.accumulate(np.array([b for _, b in offsets], np.int64)) - len(space)
        last = np.append(ends[1:] > ends[:-1], True) & (ends > 0) if len(ends) else np.zeros(0, bool)
        chars, tokens = ends[last], np.flatnonzero(last) + 1
        if not len(chars) or chars[-1] < len(part):
            chars, tokens = np.append(chars, len(part)), np.append(tokens, len(ends))
        return chars, tokens

    def prefixes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The noted prefixes of all texts in a row: where each text's begin (and one more), their characters and tokens.

        A text's last prefix is the whole of it; an empty text has that one too.
        """
        words, firsts = [], [0]
        for text in texts:
            words += split_words(text)
            firsts.append(len(words))
        firsts = np.array(firsts)
        known = self.known
        new = list({w for w in words if w not in known})
        if len(known) > MAX_REMEMBERED:
            known.clear()
            new = list(set(words))
        known.update(zip(new, self._count([" " + w for w in new]), strict=True))
        tokens = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        for w in new:
            if len(w) > LONGEST_REMEMBERED:
                del known[w]
        # No space stands before the first word of a text.
        starts = list({words[i] for i in firsts[:-1]})
        at_start = dict(zip(starts, self._count(starts), strict=True))
        tokens[firsts[:-1]] = [at_start[words[i]] for i in firsts[:-1]]
        lengths = np.fromiter(map(len, words), np.int64, len(words))

        total = np.concatenate([[0], np.cumsum(tokens)])
        # Up to the end of each word, with one space after each word before it.
        ends = np.cumsum(lengths + 1) - 1
        rows = np.repeat(np.arange(len(texts)), np.diff(firsts))
        chars = ends - np.concatenate([[0], ends + 1])[firsts[:-1]][rows]
        counts = total[1:] - total[firsts[:-1]][rows]
        long = np.flatnonzero(lengths > LONGEST_WHOLE)
        if len(long):
            starting = set(firsts[:-1].tolist())
            inner = [self._inside(words[i], i in starting) for i in long.tolist()]
            # Each long word's entry is replaced by those of its tokens.
            places = np.repeat(long, [len(x[0]) - 1 for x in inner])
            before_chars, before_tokens = chars[long] - lengths[long], counts[long] - tokens[long]
            chars = np.insert(chars, places, np.concatenate([x[0][:-1] + c for x, c in zip(inner, before_chars, strict=True)]))
            counts = np.insert(counts, places, np.concatenate([x[1][:-1] + c for x, c in zip(inner, before_tokens, strict=True)]))
            firsts = firsts + np.searchsorted(places, firsts)
        return firsts, chars, counts


@functools.lru_cache(maxsize=2)
def prefix_counter(vocabulary: str) -> PrefixCounter:
    """One counter for all tasks of a worker process, so that it starts with the words it has seen."""
    return PrefixCounter(vocabulary)


def _tokenizer(vocabulary: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _any_kind(vocabulary: str) -> Callable[[list[str]], list[bytes]]:
    tokenizer = _tokenizer(vocabulary)

    def encode(parts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    return encode


def _byte_level(vocabulary: dict) -> Callable[[list[str]], list[bytes]] | None:
    """A faster encoder with the same ids, for byte-level vocabularies whose ids follow the order of merges."""
    model, splitter = vocabulary["model"], vocabulary.get("pre_tokenizer") or {}
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space")
    if not plain or vocabulary.get("normalizer") or model.get("end_of_word_suffix"):
        return None
    import tiktoken

    # The vocabulary file writes each byte as a visible character: itself, or else the next one from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {x["content"]: x["id"] for x in vocabulary["added_tokens"] if x["special"]}
    ranks = {bytes(byte_of[c] for c in k): i for k, i in model["vocab"].items() if k not in special}
    merged = [x if isinstance(x, str) else " ".join(x) for x in model["merges"]]
    if [model["vocab"][x.replace(" ", "")] for x in merged] != list(range(256, 256 + len(merged))):
        return None
    encoding = tiktoken.Encoding("vocabulary", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(parts: list[str]) -> list[bytes]:
        return [np.array(encoding.encode(x, allowed_special="all") if any(s in x for s in special)
                         else encoding.encode_ordinary(x), "<u4").tobytes() for x in parts]

    return encode


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text; jobs send it to their tasks, so executors need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")
