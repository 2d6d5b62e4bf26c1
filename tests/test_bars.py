"""Bar cleaning and the price store."""

import datetime as dt

import pytest

from equiscan import schemas
from equiscan.operators import bars
from equiscan.sources import read_landed


def _feed(spark, payload):
    return spark.createDataFrame([("A", dt.datetime(2026, 1, 5, 10), payload)],
                                 "symbol string, fetched_at timestamp_ntz, payload string")


# Made-up bars and what is read from them.
BAR_CASES = [
    ({"date": "2025-12-02T00:00:00Z", "open": 1, "high": 2, "low": 0.5, "close": 1.5, "volume": 7},
     ("2025-12-02", 1.0, 2.0, 0.5, 1.5, 7)),
    ({"date": "2025-12-03", "open": "NaN", "high": 2, "low": 0.5, "close": 1.5, "volume": 7}, None),
    ({"date": "", "open": 1, "high": 2, "low": 0.5, "close": 1.5, "volume": 7}, None),
    ({"date": "2024-12-03", "open": 1, "high": 2, "low": 0.5, "close": 1.5, "volume": 7}, None),
]


def test_bar_rules(spark):
    import json

    raw = _feed(spark, json.dumps([x for x, _ in BAR_CASES]))
    got = [(str(r.date), r.open_price, r.high_price, r.low_price, r.close_price, r.volume)
           for r in bars.normalize_bars(raw).collect()]
    assert got == [x for _, x in BAR_CASES if x]


def test_good_bars_of_a_mixed_array_are_kept(spark):
    import json

    good = BAR_CASES[0][0]
    rows = bars.normalize_bars(_feed(spark, json.dumps(["x", good, 3]))).collect()
    assert [(r.pos, r.close_price) for r in rows] == [(1, 1.5)]


def test_versions_with_one_close_count_it_once(spark):
    day, first, second = dt.date(2025, 4, 1), dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    landed = _landed(spark, [("A.NS", day, first, 0, 1.0, 1.0, 1.0, 5.0, 1), ("A.NS", day, second, 0, 1.0, 1.0, 1.0, 5.0, 2)])
    row = bars.bar_conflicts(spark.createDataFrame([], schemas.PRICE_HISTORY), landed).first()
    assert (row.versions, row.closes) == (2, [5.0])


def _history(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED["bar_history"])


def test_import_bar_history_rules(spark):
    rows = [("A.NS", "2025-04-01", 1.0, 1.0, 1.0, 10.0, 5),
            ("A.NS", "2025-04-01T00:00:00", 1.0, 1.0, 1.0, 11.0, 5),
            ("A.NS", "2025-04-02T00:00:00", 1.0, 1.0, 1.0, 12.0, None),
            ("A.NS", "2025-04-02T00:00:01", 1.0, 1.0, 1.0, 13.0, None),
            ("A.NS", None, 1.0, 1.0, 1.0, 14.0, 1), ("A.NS", "", 1.0, 1.0, 1.0, 15.0, 1),
            ("A.NS", "garbage", 1.0, 1.0, 1.0, 16.0, 1), ("B.NS", "2025-04-01", None, None, None, None, None)]
    got = {(r.ticker, r.date): r.close_price for r in bars.import_bar_history(_history(spark, rows)).collect()}
    assert got == {("A.NS", dt.date(2025, 4, 1)): 10.0, ("A.NS", dt.date(2025, 4, 2)): 12.0,
                   ("B.NS", dt.date(2025, 4, 1)): None}
    assert bars.purge_undated_bars(_history(spark, rows)).count() == 6


def _landed(spark, rows):
    return spark.createDataFrame(rows, "ticker string, date date, fetched_at timestamp_ntz, pos int, "
                                       "open_price double, high_price double, low_price double, "
                                       "close_price double, volume bigint")


def test_append_bars_stored_first_then_earliest_fetch(spark):
    d = dt.date(2025, 4, 1)
    current = spark.createDataFrame([("A.NS", d, 1.0, 1.0, 1.0, 10.0, 1)], schemas.PRICE_HISTORY)
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    landed = _landed(spark, [("A.NS", d, t1, 0, 1.0, 1.0, 1.0, 11.0, 1),
                             ("B.NS", d, t2, 0, 1.0, 1.0, 1.0, 20.0, 1),
                             ("B.NS", d, t1, 3, 1.0, 1.0, 1.0, 21.0, 1),
                             ("B.NS", d, t1, 2, 1.0, 1.0, 1.0, 22.0, 1)])
    out = bars.append_bars(current, landed)
    got = {r.ticker: r.close_price for r in out.collect()}
    assert got == {"A.NS": 10.0, "B.NS": 22.0}
    again = bars.append_bars(out, landed)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_bar_conflicts(spark):
    d = dt.date(2025, 4, 1)
    imported = spark.createDataFrame([("A.NS", d, 1.0, 1.0, 1.0, 10.0, None)], schemas.PRICE_HISTORY)
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    landed = _landed(spark, [("A.NS", d, t1, 0, 1.0, 1.0, 1.0, 11.0, 1),
                             ("A.NS", d, t2, 0, 1.0, 1.0, 1.0, 10.0, None),
                             ("B.NS", d, t2, 0, 1.0, 1.0, 1.0, None, 1),
                             ("B.NS", d, t1, 0, 1.0, 1.0, 1.0, 5.0, 1),
                             ("C.NS", d, t1, 0, 1.0, 1.0, 1.0, 5.0, 1),
                             ("C.NS", d, t2, 0, 1.0, 1.0, 1.0, 5.0, 1)])
    got = {r.ticker: (r.versions, r.kept_close, r.closes) for r in bars.bar_conflicts(imported, landed).collect()}
    assert got == {"A.NS": (2, 10.0, [10.0, 11.0]), "B.NS": (2, 5.0, [None, 5.0])}


def _brute_trend(rows, days, as_of):
    out = {}
    for t, d, c in rows:
        if d >= as_of - dt.timedelta(days=days):
            out.setdefault(t, []).append((d, c))
    res = {}
    for t, v in out.items():
        v.sort()
        first, last = v[0][1], v[-1][1]
        res[t] = (first, last, len(v), None if first is None or last is None else last >= first)
    return res


def test_windows_and_trends(spark, sf001):
    store = bars.append_bars(bars.import_bar_history(read_landed(spark, sf001, "bar_history")),
                             bars.normalize_bars(read_landed(spark, sf001, "raw_bars"))).cache()
    rows = [(r.ticker, r.date, r.close_price) for r in store.collect()]
    as_of = max(d for _, d, _ in rows)
    for period, days in bars.PERIODS.items():
        got = {r.ticker: (r.first_close, r.last_close, r.bars, r.up)
               for r in bars.period_trend(store, period).collect()}
        assert got == _brute_trend(rows, days, as_of)
    all_p = {(r.period, r.ticker): (r.first_close, r.last_close, r.bars, r.up)
             for r in bars.trend_all_periods(store).collect()}
    want = {(p, t): v for p, days in bars.PERIODS.items() for t, v in _brute_trend(rows, days, as_of).items()}
    assert all_p == want
    rets = {(r.period, r.ticker): r.return_pct for r in bars.price_returns(store).collect()}
    assert rets == {k: (round((v[1] / v[0] - 1) * 100, 2) if v[0] not in (None, 0) and v[1] is not None else None)
                    for k, v in want.items()}
    tickers = sorted({t for t, _, _ in rows})[:3] + ["NOPE.NS"]
    win = bars.price_window(store, [t.lower() for t in tickers], "1mo").collect()
    want_rows = sorted((t, d) for t, d, _ in rows if t in tickers and d >= as_of - dt.timedelta(days=31))
    assert [(r.ticker, r.date) for r in win] == want_rows
    with pytest.raises(ValueError):
        bars.price_window(store, tickers, "2y")


def test_missing_history(spark):
    universe = spark.createDataFrame([("A",), ("B",), ("C",)], "symbol string")
    hist = _history(spark, [("A.NS", "2025-04-01", 1.0, 1.0, 1.0, 1.0, 1), ("B.NS", "", 1.0, 1.0, 1.0, 1.0, 1),
                            ("c.NS", "2025-04-01", 1.0, 1.0, 1.0, 1.0, 1)])
    assert sorted(r.symbol for r in bars.missing_history(universe, hist).collect()) == ["B", "C"]
