"""Secrets in texts with very many matches, against a plain search. All credentials here are made up for the test."""

import random
import re
import string
import time

from equiscan.llm import secrets


def _plain_spans(text):
    """The known patterns' spans by start and kind, as find_secrets lists them."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(secrets.PATTERNS):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text)
                  if len(m.group(group)) >= least]
    return [x[2] for x in sorted(found)]


def _many(seed, n):
    rnd = random.Random(seed)
    def make(kind):
        value = "".join(rnd.choices("0123456789abcdef", k=rnd.randint(4, 40)))
        return {0: f"password = {value}", 1: f"tokén {value}", 2: "AKIA" + value.upper(), 3: f'api_key:"{value}"', 4: "plain wörds"}[kind]
    return " ".join(make(rnd.randrange(5)) for _ in range(n))


def _redact(text, spans):
    out, at = "", 0
    for start, end in sorted(spans):
        if start >= at:
            out += text[at:start] + secrets.PLACEHOLDER
        at = max(at, end)
    return out + text[at:]


def test_spans_and_redaction_match_a_plain_search(spark):
    texts = [_many(k, n) for k, n in enumerate((0, 1, 3, 255, 256, 257, 1500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    for row in secrets.find_secrets(docs).collect():
        text, spans = texts[row.doc_id], [x for x in row.spans.split(",") if x]
        known = [x for x in spans if not x.startswith("random")]
        assert known == _plain_spans(text)
        places = [tuple(map(int, x.split(":")[1:])) for x in spans]
        taken = [tuple(map(int, x.split(":")[1:])) for x in known]
        for start, end in (p for p, x in zip(places, spans, strict=True) if x.startswith("random")):
            assert not any(start < b and a < end for a, b in taken)
        assert clean[row.doc_id] == _redact(text, places)


def test_random_strings_that_touch_a_known_secret_are_left_to_it(spark):
    rnd = random.Random(3)
    value = "".join(rnd.choices(string.ascii_letters + string.digits, k=40))
    texts = [f"{value} password={value} {value}", f"{value}/AKIA{'A1' * 10} x", f"token={value[:9]} {value}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [x.split(":")[0] for x in r.spans.split(",")] for r in secrets.find_secrets(docs).collect()}
    assert kinds == {0: ["random", "assign", "random"], 1: ["access"], 2: ["assign", "random"]}


def test_fifty_thousand_matches_in_one_text(spark):
    text = "password=abc12345 " * 50_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begun = time.monotonic()
    assert secrets.find_secrets(docs).first().n_assign == 50_000
    assert secrets.redact_secrets(docs).first().text == "[secret] " * 50_000
    assert time.monotonic() - begun < 300
