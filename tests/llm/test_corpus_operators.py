"""The corpus operators against plain statements of what they return, on small rows with odd ones among them."""

import base64
import collections
import hashlib
import os
import random
import string
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from equiscan.llm import (decontamination, near_duplicates, packing, quality, secrets,
                          substring_dedup, token_counts, toxicity, warc)

SCHEMA = "doc_id long, text string, n_tokens string, place string"


def _words(seed, n):
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abdeinorst") for _ in range(rnd.randint(2, 7))) for _ in range(n)]


BASE = _words(1, 120)
# Made-up texts: copies, an edited copy, shared passages, no words, odd white space and special strings.
TEXTS = [
    (1, " ".join(BASE)), (2, " ".join(BASE)), (3, " ".join([*BASE[:60], "changed", *BASE[61:]])),
    (4, " ".join([*_words(2, 40), *BASE[10:75], *_words(3, 30)])), (5, "\t\n".join(_words(4, 70))), (6, None), (7, ""),
    (8, "a  b \n c <|endoftext|> d"), (9, " ".join(_words(5, 6000))), (9, "again the same id"), (9, "again the same id"),
    (None, " ".join(BASE)), (10, "é" * 3000), (-4, " ".join(BASE[5:70])),
]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", "y") for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _key(row):
    return tuple((x is None, x or 0) for x in row)


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_are_the_library_s(docs, none):
    tokenizer = Tokenizer.from_file(_vocabulary("word_bpe_49k.json"))
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in TEXTS]
    rows = token_counts.count_tokens(docs, _vocabulary("word_bpe_49k.json")).collect()
    assert sorted((tuple(r[:3]) for r in rows), key=_key) == sorted(want, key=_key)
    long = next(r for r in rows if r.n_bytes > 20_000)
    text = next(t for _, t in TEXTS if t and len(t) > 20_000)
    assert long.over_limit and long.fit_chars < len(text)
    for chars, tokens in list(zip(long.prefix_chars, long.prefix_tokens, strict=True))[::500]:
        assert len(tokenizer.encode(text[:chars], add_special_tokens=False).ids) == tokens
    assert token_counts.count_tokens(none, _vocabulary("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_prefix_counts_inside_texts_without_spaces(spark, name):
    tokenizer = Tokenizer.from_file(_vocabulary(name))
    lines = "\n".join(_words(9, 4000))
    texts = [lines, "中文文本没有空格" * 900, "x" * 150 + " end", "a " + "ab1" * 60 + " b", "", " ", "é" * 3000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in token_counts.count_tokens(frame, _vocabulary(name)).withColumn("fit", token_counts.chars_within(2048)).collect():
        text = texts[r.doc_id]
        whole = tokenizer.encode(text, add_special_tokens=False)
        assert r.n_tokens == len(whole.ids) == r.prefix_tokens[-1] and r.prefix_chars[-1] == len(text)
        assert r.over_limit == (len(whole.ids) > 2048) and r.fit == r.fit_chars
        assert sorted(r.prefix_chars) == r.prefix_chars and sorted(r.prefix_tokens) == r.prefix_tokens
        # What fits is all that the library's own cut of the token list covers, but for part of a word or letter.
        covered = whole.offsets[2047][1] if r.over_limit else len(text)
        assert covered - 101 <= r.fit_chars <= covered
        if r.over_limit:
            ends = dict(zip(r.prefix_chars, r.prefix_tokens, strict=True))
            for n in range(200, len(whole.ids), 977):
                end = whole.offsets[n][1]
                assert end not in ends or ends[end] == sum(b <= end for _, b in whole.offsets)


def test_packing_is_an_exact_round_trip(docs, none):
    tokenizer = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs.coalesce(1), _vocabulary("byte_bpe_50k.json")).collect()
    places = collections.defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        places[r.sequence_id].append((r.offset, r.length))
    fills = []
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        fills.append(at)
    assert max(fills) <= 2048 and sum(x < 2048 for x in fills) <= 1
    by_doc = collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, r.ids))
    for i, text in TEXTS:
        if i != 9:
            ids = [x for _, piece in sorted(by_doc[i]) for x in piece]
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.pack_documents(none, _vocabulary("byte_bpe_50k.json")).count() == 0


def test_repeats_of_earlier_documents_go(docs, none):
    first = {}
    for i, text in TEXTS:
        words = (text or "").encode().split()
        for k in range(len(words) - 49 if i is not None else 0):
            window = tuple(words[k:k + 50])
            first[window] = min(first.get(window, i), i)
    want = []
    for i, text in TEXTS:
        words = (text or "").encode().split()
        covered = {k + j for k in range(len(words) - 49) if i is not None and first[tuple(words[k:k + 50])] < i
                   for j in range(50)}
        want.append((i, len(words), len(covered), b" ".join(w for k, w in enumerate(words) if k not in covered).decode()))
    got = [tuple(r) for r in substring_dedup.remove_repeats(docs).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)
    assert substring_dedup.remove_repeats(none).count() == 0


def test_near_duplicates_share_a_class(docs, none):
    got = collections.defaultdict(set)
    for r in near_duplicates.find_near_duplicates(docs).collect():
        got[r.doc_id].add(r.class_id)
    assert got[1] == got[2] == got[3] == got[None] == {1} and got[4] == {4} and got[-4] == {-4}
    assert got[6] == got[7] == {6} and got[9] == {9}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [-4, 1, 4, 5, 6, 8, 9, 9, 10]
    assert near_duplicates.find_near_duplicates(none).count() == 0


def test_dart_signatures_estimate_weighted_similarity():
    shingles = np.arange(400, dtype=np.uint64) * np.uint64(7919)
    weights = np.ones(400, np.int64)
    one = near_duplicates.dart_signature(shingles, weights, 2000)
    other = near_duplicates.dart_signature(shingles[40:], weights[40:] + (np.arange(40, 400) >= 360), 2000)
    # 360 units in common, 440 in all.
    assert abs((one == other).mean() - 360 / 440) < 0.04


def test_spanning_links_connect_what_any_links_connect():
    rnd = random.Random(3)
    for n in (2, 3, 9, 40):
        near = np.eye(n, dtype=bool)
        for _ in range(n // 2 + 1):
            a, b = rnd.randrange(n), rnd.randrange(n)
            near[a, b] = near[b, a] = True

        def groups(links, n=n):
            of = list(range(n))
            for a, b in links:
                of = [of[a] if x == of[b] else x for x in of]
            return [of.index(x) for x in of]

        assert groups(near_duplicates.spanning_links(n, near.__getitem__)) == groups(np.argwhere(near).tolist())


def test_benchmark_items_are_found(spark, docs, none):
    items = spark.createDataFrame([(1, " ".join(BASE[20:50])), (2, " ".join(_words(99, 30))), (3, None), (None, "x")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(i, 1) for i in (1, 2, 3, 4, None, -4)}
    clean = decontamination.drop_leaks(docs, items)
    assert clean.columns == docs.columns and clean.count() == len(TEXTS) - 6
    edited = " ".join([*BASE[20:34], "other", *BASE[35:50]]).upper()
    assert decontamination.find_leaks(spark.createDataFrame([(1, edited)], "doc_id long, text string"), items).count() == 1
    assert decontamination.find_leaks(none, items).count() == decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_secrets_and_redaction(spark, none):
    # Made-up credentials.
    random_looking = _random_token(1)
    texts = [(1, 'é Password: "abc123def" end'), (2, "token=key and secret=token = abcdefgh"), (3, "AKIA" + "A1" * 8),
             (4, "0123456789abcdef01234567 " * 2), (5, None), (6, "an ordinary_identifier_with_words_1 here"),
             (7, f"see {random_looking} there")]
    rows = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[1].spans == "assign:2:22" and rows[1].base_sha256 == hashlib.sha256(b"assign:2:22").hexdigest()
    assert (rows[2].n_assign, rows[3].spans, rows[4].spans) == (0, "access:0:20", "hex:0:24,hex:25:49")
    assert rows[5].spans == rows[6].spans == ""
    assert rows[7].spans == f"random:4:{4 + len(random_looking)}"
    clean = secrets.redact_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in clean}[7] == "see [secret] there"
    assert {r.doc_id: r.text for r in clean}[1] == 'é [secret]" end'
    assert secrets.find_secrets(none).count() == 0


def _random_token(seed):
    return "".join(random.Random(seed).choices(string.ascii_letters + string.digits, k=40))


def test_random_strings_are_told_from_identifiers(spark):
    # Made-up keys, and names as programs and links have them.
    keys = [(k, f"use {_random_token(k)} here") for k in range(100)]
    common = "order customer payment report value index server request handler table first list data user".split()
    picks = [random.Random(k).sample(common, 5) for k in range(100)]
    names = [(100 + k, " ".join(["_".join(x) + str(k), "".join(w.title() for w in x) + str(k), "/".join(x) + "/2024/05"]))
             for k, x in enumerate(picks)]
    found = [r.doc_id for r in secrets.find_secrets(spark.createDataFrame(keys + names, "doc_id long, text string")).collect()
             if r.spans]
    assert sum(k < 100 for k in found) >= 97 and sum(k >= 100 for k in found) <= 3


def test_random_strings_are_found_in_every_encoding(spark):
    # Made-up keys of 32 characters, each among ordinary words.
    upper, lower, digits = string.ascii_uppercase, string.ascii_lowercase, string.digits
    encodings = ["0123456789ABCDEF", upper + "234567", lower + digits, upper + digits, upper + lower + digits,
                 upper + lower + digits + "+/"]
    rnd = random.Random(6)
    rows = [(1000 * k + i, f"use {''.join(rnd.choices(x, k=32))} here") for k, x in enumerate(encodings) for i in range(300)]
    found = collections.Counter(r.doc_id // 1000 for r in secrets.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.spans)
    assert all(found[k] >= 0.85 * 300 for k in range(len(encodings))), found


def test_archives_are_an_exact_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    pages = [(3, "u", "same"), (1, None, "same"), (2, "http://x/ y", "é" * 5000), (4, "u", None), (5, "u", ""), (None, "u", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = warc.read_chunks(warc.write_archives(table, f"{scratch}/archives")).collect()
    found = collections.defaultdict(list)
    for r in chunks:
        found[r.page_id].append(r)
    for page, _, html in pages:
        rows, payload = sorted(found[page], key=lambda r: r.chunk), (html or "").encode()
        assert rows[-1].last and rows[-1].payload_bytes == len(payload)
        assert rows[-1].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if rows[-1].record_type == "response":
            assert b"".join(r.data for r in rows) == payload
    assert {k: v[0].refers_to for k, v in found.items()} == {1: None, 2: None, 3: 1, 4: None, 5: 4, None: None}


def _labelled(spark, bad):
    rows = [(k, " ".join([*_words(k, 60), *([bad] if k % 3 == 0 else [])]), k % 3 == 0) for k in range(900)]
    docs = spark.createDataFrame([x[:2] for x in rows] + [(None, None), (9999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(not y), int(y)) for k, _, y in rows] + [(None, 1, 1), (5, None, None)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels, {k: y for k, _, y in rows}


def _held_out_accuracy(rows, truth):
    rows = [r for r in rows if r.held_out and r.doc_id in truth]
    return sum(r.predicted == truth[r.doc_id] for r in rows) / len(rows)


def test_toxicity_on_held_out_documents(spark, none):
    docs, labels, truth = _labelled(spark, "stupid")
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == 902 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows if r.doc_id is not None)
    assert _held_out_accuracy(rows, truth) > 0.97
    scorer = toxicity.fit_scorer(docs, labels)
    # Made-up disguises of one word.
    assert all(scorer.score(f"they are so {x} again") > 0.5 for x in ("stupid", "5tup1d", "s.t.u.p.i.d", "stuuupid", "s t u p i d"))
    assert toxicity.score_toxicity(none, labels).count() == 0
    assert toxicity.drop_toxic(docs, labels).count() < 640


def test_quality_on_held_out_documents(spark, none):
    docs, labels, truth = _labelled(spark, "## | ** | ## | ** | ## | ** | ##")
    rows = quality.score_quality(docs, labels).collect()
    assert len(rows) == 902 and _held_out_accuracy(rows, {k: not y for k, y in truth.items()}) > 0.97
    assert quality.score_quality(none, labels).count() == 0
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
