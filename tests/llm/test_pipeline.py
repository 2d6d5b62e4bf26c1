"""The corpus pipeline on a few made-up documents, and column names that its stages use themselves."""

import random

import corpus_pipeline
from equiscan.llm import near_duplicates, secrets


def _text(seed, n=80):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abdeinorst") for _ in range(rnd.randint(2, 7))) for _ in range(n))


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_takes_out_its_own(spark, scratch):
    folder = f"{scratch}/corpus"
    # Made-up labels, a made-up insult and a made-up key.
    docs = [(k, _text(k) + (" you stupid idiot" if k % 4 == 0 else ""), "en", "a", k) for k in range(400)]
    item, key = _text(5000, 40), "AKIA" + "Q7ZK2M9XW4T8R1VB"
    docs += [(1001, _text(1), "en", "b", 1), (1002, f"{_text(1002)} {item} {_text(1003)}", "en", "b", 1),
             (1003, f"{_text(1004)} password = hunter2secret {key}", "en", "b", 1), (1004, None, None, None, None), (1005, "", "", "", 0)]
    _write(spark, folder, "documents", docs, "doc_id long, text string, lang string, source string, n_chars long")
    _write(spark, folder, "labels", [(k, int(k % 4 > 0), int(k % 4 == 0)) for k in range(400)], "doc_id long, quality int, toxic int")
    _write(spark, folder, "benchmark", [(1, item)], "item_id long, text string")

    kept, stage_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = kept.columns
        kept = stage(spark, kept, folder).checkpoint()
        assert kept.columns == columns, name
        stage_ids.append({r.doc_id for r in kept.select("doc_id").collect()})
    clean, distinct, unseen, redacted = stage_ids
    assert sum(k in clean for k in range(0, 400, 4)) <= 5 and sum(k in clean for k in range(400) if k % 4) >= 295
    assert 1001 in clean and 1001 not in distinct and 1 in distinct
    assert 1002 in distinct and distinct - unseen == {1002} and redacted == unseen
    text = kept.filter("doc_id = 1003").first().text
    assert "hunter2secret" not in text and key not in text and text.startswith(_text(1004))
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == redacted


def test_stages_keep_columns_with_names_of_their_own(spark):
    rows = [(1, "token = abcdef123", "x", "y", "z"), (2, _text(1), "x", "y", "z"), (3, _text(1), "x", "y", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret_spans string, kept_key string, KEPT_ID string")
    for stage, left in ((secrets.redact_secrets, 3), (near_duplicates.drop_near_duplicates, 2)):
        got = stage(docs)
        assert got.columns == docs.columns and [tuple(r)[2:] for r in got.collect()] == [("x", "y", "z")] * left
