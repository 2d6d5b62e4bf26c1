"""Results that must not depend on how much is handled at a time. The texts are made up for the test."""

import random

import numpy as np
import pytest

from equiscan.llm import decontamination, toxicity


def _words(rnd, n):
    return ["".join(rnd.choices("abdeinorst", k=rnd.randint(3, 7))) for _ in range(n)]


def test_leaks_do_not_depend_on_the_block_of_an_item(spark, monkeypatch):
    rnd = random.Random(1)
    common = [_words(rnd, 12) for _ in range(4)]
    items = [[*_words(rnd, 20), *common[k % 4], *_words(rnd, 10)] for k in range(60)]
    docs = []
    for k, item in enumerate(items):
        copy = list(item)
        # Changes in rare or in common shingles count differently, so many copies lie close to the limit.
        for at in rnd.sample(range(len(copy)), rnd.randint(0, 2)):
            copy[at] = "changed"
        docs.append((k, " ".join([*_words(rnd, 30), *copy, *_words(rnd, 30)])))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")

    def found():
        return {(r.doc_id, r.item_id): round(r.similarity, 9) for r in decontamination.find_leaks(docs, benchmark).collect()}

    whole = found()
    assert 20 < len(whole)
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 25)
    assert found() == whole
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 20_000)
    monkeypatch.setattr(decontamination, "CHARS_AT_ONCE", 4_000)
    assert found() == whole


@pytest.fixture(scope="module")
def scorer(spark):
    texts = ["that stupid person is a student of the old school and said so"] * 50
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    return toxicity.Scorer(toxicity.Restorer.learn(toxicity.count_trigrams(docs)))


@pytest.mark.parametrize("token", ["stupid", "stup1d", "st" + "u" * 90 + "pid", "s" + "_" * 80 + "tupid",
                                   "st" + "-_" * 50 + "upid", "$tupid" + "." * 100])
def test_padding_hides_no_word(scorer, token):
    assert scorer.read(token) == "stupid"


def test_long_tokens_are_read_whole(scorer):
    assert scorer.read("stup1d-" * 20_000) == "stupid" * 20_000
    assert scorer.read("1" * 5_000) == ""
    assert np.isfinite(scorer.score("x1" * 100_000))
