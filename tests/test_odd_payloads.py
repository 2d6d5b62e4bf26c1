"""Payloads that are almost what a feed promises. All of them are made up for the test."""

import datetime as dt

import pytest

from equiscan.operators import bars, quotes, report
from equiscan.schemas import FEED

AT = dt.datetime(2026, 1, 5, 10)


def _feed(spark, payloads):
    return spark.createDataFrame([(f"S{i}", AT, p) for i, p in enumerate(payloads)], FEED)


@pytest.mark.parametrize("payload, reason", [
    ('{"metaData":{"lastPrice":5}}', None), (' {"metaData":{"lastPrice":1,"lastPrice":5}}\n', None),
    ('{"metaData":{"lastPrice":5}} junk', "bad_json"), ('{"metaData":{"lastPrice":5}},{}', "bad_json"),
    ('{"metaData":{"lastPrice":5}}}', "bad_json"), ('{"metaData":', "bad_json"), ("", "bad_json"), ("null", "not_object"),
    ("[]", "not_object"), (None, "no_payload")])
def test_quotes_must_be_one_whole_object(spark, payload, reason):
    raw = _feed(spark, [payload])
    assert [r.reason for r in quotes.quote_rejects(raw).collect()] == [reason] * (reason is not None)
    assert [r.current_price for r in quotes.normalize_quotes(raw).collect()] == [5.0] * (reason is None)


def _bar(close):
    return f'{{"date":"2026-01-02","open":1,"high":1,"low":1,"close":{close},"volume":1}}'


def test_bars_must_be_one_whole_array(spark):
    good = _bar("2.5")
    payloads = [f"[{good}]", f"[{good}] junk", f"[{good}],[]", f"[{good}", f"[7,{good}]", "[]", good]
    raw = _feed(spark, payloads)
    assert sorted((r.symbol, r.pos) for r in bars.normalize_bars(raw).collect()) == [("S0", 0), ("S4", 1)]
    assert {r.symbol: (r.accepted, r.skipped) for r in bars.bar_quality(raw).collect()} == {
        "S0": (1, 0), "S4": (1, 1), "S5": (0, 0)}


def test_exponents_count_in_numbers_but_not_in_text(spark):
    closes = ["1e1", '"1e1"', '"10"', '"1E+1"', "1.5E1", '"1e1 "', '"e1"']
    raw = _feed(spark, [f"[{_bar(c)}]" for c in closes])
    assert {r.symbol: r.close_price for r in bars.normalize_bars(raw).collect()} == {"S0": 10.0, "S2": 10.0, "S4": 15.0}
    assert all(r.first_bad_keys == ["date", "open", "high", "low", "close", "volume"]
               for r in bars.bar_quality(raw).filter("skipped > 0").collect())


def test_report_files_keep_empty_and_null_apart(spark, scratch):
    rows = [(1, "", None), (2, None, ""), (3, 'a "b", c\n', " ")]
    frame = spark.createDataFrame(rows, "position int, company_name string, sector string")
    report.write_report_csv(frame, f"{scratch}/report")
    assert sorted(map(tuple, report.read_report_csv(spark, f"{scratch}/report", frame.schema).collect())) == rows
