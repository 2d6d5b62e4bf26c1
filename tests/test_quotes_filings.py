"""Quote and filing cleaning, on small payloads."""

import datetime as dt

import pytest

from equiscan.operators import quotes


def _feed(spark, rows):
    return spark.createDataFrame(rows, "symbol string, fetched_at timestamp_ntz, payload string")


T0 = dt.datetime(2026, 1, 5, 10, 0)


def test_quote_edge_rules(spark):
    # Made-up payloads for the test.
    rows = [
        ("A", T0, '{"metaData":{"lastPrice":0},"tradeInfo":{"lastPrice":150},"secInfo":{"pdSymbolPe":"20"}}'),
        ("B", T0, '{"metaData":{"lastPrice":10},"secInfo":{"pdSymbolPe":"-"}}'),
        ("C", T0, '{"metaData":{"lastPrice":10,"companyName":null},"secInfo":{"pdSymbolPe":"0","pdSectorPe":0}}'),
        ("D", T0, '[1,2]'),
        ("E", T0, '{"metaData":'),
        ("F", T0, None),
    ]
    raw = _feed(spark, rows)
    q = {r.symbol: r for r in quotes.normalize_quotes(raw).collect()}
    assert (q["A"].current_price, q["A"].eps, q["A"].pe_ratio) == (150.0, 7.5, 20.0)
    assert (q["C"].pe_ratio, q["C"].industry_pe, q["C"].eps, q["C"].company_name) == (0.0, None, None, "C")
    rej = {r.symbol: r.reason for r in quotes.quote_rejects(raw).collect()}
    assert rej == {"B": "bad_pe", "D": "not_object", "E": "bad_json", "F": "no_payload"}


def _results_payload(pairs):
    import json
    return json.dumps({"resCmpData": [{"re_to_dt": d, "re_total_inc": v, "re_net_profit": v} for d, v in pairs]})
