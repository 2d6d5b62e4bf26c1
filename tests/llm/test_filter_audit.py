"""The filter audit against running the five filters in each order, one document at a time."""

import collections
import itertools
import random
import re

import pytest

from equiscan.llm import filter_audit

DOCS = "doc_id long, text string, source string, mask int, n long, digest string"


def _fails(text, seen_before):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": seen_before}


def _expected(docs, labels):
    """Each order is run over each document."""
    out, least = {}, {}
    for i, text, _ in docs:
        least[text or ""] = min(i, least.get(text or "", i))
    failed = [(source or "", i, _fails(text or "", least[text or ""] < i)) for i, text, source in docs]
    for part in {x[0] for x in failed}:
        shapley = collections.Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [x for x in failed if x[0] == part]
            for step, f in enumerate(order, 1):
                gone = [x for x in left if x[2][f]]
                here = [x for x in failed if x[0] == part and x[2][f]]
                left = [x for x in left if not x[2][f]]
                shapley[f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), len(here) - len(gone), sum(sum(x[2].values()) == 1 for x in here),
                    sum(labels.get(x[1], (0, 0))[0] == 1 for x in gone), sum(labels.get(x[1], (0, 0))[1] == 1 for x in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def _random_docs(seed, n):
    rnd = random.Random(seed)
    texts = [None, "", "\x0b \t", "É" * 60, "x" * 30_000]
    for _ in range(n):
        words = [rnd.choice("abcdefghij") * rnd.randint(1, 9) for _ in range(rnd.choice([10, 49, 50, 70, 300]))]
        words[0] = rnd.choice(["A" * rnd.randint(1, 40), "|", "plain"])
        texts.append(rnd.choice([" ", "\n", "  "]).join(words))
    texts += rnd.choices(texts, k=n // 2)
    docs = [(i, text, rnd.choice(["web", "news", "", None])) for i, text in enumerate(texts)]
    labels = {i: (rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i, *_ in docs if rnd.random() < 0.6}
    return docs, labels


@pytest.mark.parametrize("seed", [1, 2])
def test_audit_equals_running_every_order(spark, seed):
    docs, labels = _random_docs(seed, 60)
    rows = filter_audit.audit_documents(
        spark.createDataFrame([(*x, 1, 2, "z") for x in docs], DOCS).repartition(5),
        spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")).collect()
    want = _expected(docs, labels)
    assert len(rows) == len(want) == 600 * 3
    assert {tuple(r)[:3]: list(tuple(r)[3:]) for r in rows} == want


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "same", "a"), (1, "same", "a"), (None, "same", "b"), (None, None, "b")],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 0, 0), (1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_documents(docs, labels).filter("filter_order = 'EABCD' AND step = 1").collect()
    assert sorted((r.part, r.kept, r.removed, r.good_lost, r.toxic_lost) for r in rows) == [("a", 1, 1, 1, 0), ("b", 1, 1, 0, 0)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_documents(docs, labels).count() == 0


def test_each_order_removes_a_mask_once():
    covered = collections.Counter()
    for mask, _, start, end in filter_audit.removal_ranges():
        covered.update((mask, i) for i in range(start, end))
    assert covered == {(mask, i): 1 for mask in range(1, 32) for i in range(120)}
