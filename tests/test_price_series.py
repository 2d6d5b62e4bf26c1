"""Price series measures: against SQL over the same store, and on small series with the odd cases."""

import datetime as dt
import math

import duckdb
import pytest

from equiscan import jobs
from equiscan.operators import backtest

HISTORY = "ticker string, date date, close_price double"
DAY = dt.date(2025, 3, 3)


def _history(spark, series):
    """``series``: closes by ticker, one per day; None leaves the day out."""
    rows = [(t, DAY + dt.timedelta(i), float(c)) for t, closes in series.items() for i, c in enumerate(closes) if c is not None]
    return spark.createDataFrame(rows, HISTORY)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def store(spark, request):
    return jobs.append_bars(spark, request.getfixturevalue(request.param)).toPandas()


def test_backtest_exits_and_bands(spark):
    def at(day, hour=9):
        return dt.datetime(2025, 3, 3, hour) + dt.timedelta(day)

    rows = [("x", at(0), 5.0, 25.0, 0.1, 1.0), ("x", at(0, 18), 10.0, 25.0, 15.0, None), ("x", at(1), 10.0, None, 5.0, 2.0),
            ("x", at(40), 10.0, 1.0, 1.0, 1.0), ("y", at(0), 10.0, 1.0, 1.0, 1.0), ("x", at(2), 0.0, 1.0, 1.0, 1.0),
            ("x", at(3), None, 1.0, 1.0, 1.0)]
    snapshots = spark.createDataFrame(
        rows, "ticker string, fetched_at timestamp_ntz, current_price double, ev_ebitda double, roe double, debt_to_equity double")
    history = spark.createDataFrame([
        ("x", DAY + dt.timedelta(30), 1.0), ("x", DAY + dt.timedelta(31), 12.0), ("x", DAY + dt.timedelta(32), math.nan),
        ("x", DAY + dt.timedelta(35), 9.0), ("z", DAY + dt.timedelta(90), 9.0)], HISTORY)
    got = {(r.metric, r.band): (r.observations, round(r.mean_return_pct, 9), r.up_share)
           for r in backtest.band_backtest(snapshots, history).collect()}
    assert got == {
        ("ev_ebitda", "positive"): (1, 20.0, 1.0), ("ev_ebitda", "neutral"): (1, -10.0, 0.0),
        ("roe", "mid"): (1, 20.0, 1.0), ("roe", "negative"): (1, -10.0, 0.0),
        ("debt_to_equity", "neutral"): (1, 20.0, 1.0), ("debt_to_equity", "negative"): (1, -10.0, 0.0)}
    with pytest.raises(ValueError):
        backtest.band_backtest(snapshots, history, "2mo")


def test_backtest_matches_a_search_per_observation(spark, sf001):
    bars = {}
    for r in jobs.append_bars(spark, sf001).collect():
        if r.close_price and 0 < r.close_price < math.inf:
            bars.setdefault(r.ticker, []).append((r.date, r.close_price))
    latest = {}
    for r in jobs.merge_sources(spark, sf001).select("ticker", "fetched_at", "current_price").collect():
        key = r.ticker, r.fetched_at.date()
        latest[key] = max(latest.get(key, (r.fetched_at, r.current_price)), (r.fetched_at, r.current_price), key=lambda x: x[0])
    returns = []
    for (ticker, day), (_, entry) in latest.items():
        after = [b for b in bars.get(ticker, []) if b[0] >= day + dt.timedelta(31)]
        if entry and entry > 0 and after:
            returns.append((min(after)[1] / entry - 1) * 100)
    rows = jobs.band_backtest(spark, sf001).collect()
    for metric in ("ev_ebitda", "roe", "debt_to_equity"):
        own = [r for r in rows if r.metric == metric]
        assert sum(r.observations for r in own) == len(returns) > 0
        assert sum(r.observations * r.mean_return_pct for r in own) == pytest.approx(sum(returns))
