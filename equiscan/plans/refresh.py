"""Batch loads of the store: seed, refresh, snapshot-only refresh, backfill, request serving.

Each job is one lazy plan per written table: the landed feeds are cleaned,
merged per fetch, reduced to the latest valid fetch per ticker and written
once. Re-running on the same input writes the same content again (stocks) or
nothing (price history), so the jobs are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.operators import bars as bar_ops
from equiscan.operators import coverage, requests, snapshots
from equiscan.plans.feeds import Feeds, fetch_snapshots, latest_fetches, valid_fetch_bars, valid_quotes
from equiscan.plans.store import Store
from equiscan.session import new_run_dir


def _scope(feeds: Feeds, symbols) -> Feeds:
    return feeds if symbols is None else feeds.for_symbols(symbols)


def refresh_stocks(store: Store, feeds: Feeds, symbols=None) -> DataFrame:
    """Replace each scoped ticker's row by its latest fetch with a valid quote; write a new version."""
    updates = snapshots.latest_per_ticker(fetch_snapshots(latest_fetches(_scope(feeds, symbols))))
    return store.write_stocks(snapshots.replace_rows(store.stocks(), updates))


def unstored_bars(store: Store, landed: DataFrame) -> DataFrame:
    """Of cleaned bars, the first landed one for each (ticker, date) that the store does not hold yet.

    The landed bars are kept first. Their months, one number each, then limit
    which folders of the stored history are searched for the same keys.
    """
    path = new_run_dir(store.spark, "landed_bars")
    rows = bar_ops.first_landed(landed).withColumn("month", F.trunc("date", "month"))
    rows.write.parquet(path)
    rows = store.spark.read.schema(rows.schema).parquet(path)
    months = [r.month for r in rows.select("month").distinct().collect()]
    stored = store.price_history(with_month=True).filter(F.col("month").isin(months))
    return rows.join(stored.select("ticker", "date"), ["ticker", "date"], "left_anti")


def append_valid_bars(store: Store, feeds: Feeds, symbols=None) -> None:
    """Add bars of fetches with a valid quote for (ticker, date) keys not stored yet."""
    store.append_price_history(unstored_bars(store, valid_fetch_bars(_scope(feeds, symbols))))


def refresh_symbols(store: Store, feeds: Feeds, symbols=None, with_history: bool = True) -> DataFrame:
    """Refresh snapshots (and bars) of ``symbols``: a DataFrame with ``symbol``, one symbol, or all."""
    scoped = _scope(feeds, symbols)
    scoped = scoped if scoped.quotes is not None else scoped.with_quotes()
    if with_history:
        # Bars first: the stocks write must not be read back by the bar step.
        append_valid_bars(store, scoped)
    return refresh_stocks(store, scoped)


def seed_store(store: Store, feeds: Feeds, universe: DataFrame) -> DataFrame:
    """Seed an empty store from all landed feeds of the tracked symbols.

    Also writes the load report (loaded count, total, failed symbols).
    """
    scoped = feeds.for_symbols(universe).with_quotes()
    out = refresh_symbols(store, scoped)
    report = coverage.load_report(universe, valid_quotes(scoped))
    report.write.mode("overwrite").parquet(store.path("reports/load"))
    return out


def refresh_single_symbol(store: Store, feeds: Feeds, universe: DataFrame, symbol: str) -> DataFrame:
    """Refresh one requested symbol; an untracked symbol is an error and changes nothing."""
    wanted = symbol.upper()
    if universe.filter(F.col("symbol") == F.lit(wanted)).isEmpty():
        raise ValueError(f"symbol not tracked: {wanted!r}")
    refresh_symbols(store, feeds, wanted)
    return store.stocks().filter(F.col("ticker") == F.lit(wanted + ".NS"))


def backfill_missing(store: Store, feeds: Feeds, missing: DataFrame) -> DataFrame:
    """Add bars of every fetch (quote or not) for symbols with no stored bars at all."""
    landed = bar_ops.normalize_bars(feeds.for_symbols(missing).raw_bars)
    store.append_price_history(unstored_bars(store, landed))
    return store.price_history()


def startup(store: Store, feeds: Feeds, universe: DataFrame, missing: DataFrame) -> DataFrame:
    """Seed when the store has no stocks; otherwise backfill bars of ``missing`` symbols."""
    if store.stocks().isEmpty():
        seed_store(store, feeds, universe)
        return store.price_history()
    return backfill_missing(store, feeds, missing)


def refresh_from_requests(store: Store, feeds: Feeds, universe: DataFrame,
                          request_log: DataFrame) -> DataFrame:
    """Refresh every tracked symbol that was requested; quarantine the other requests."""
    store.write_quarantine("requests", requests.rejected_requests(request_log, universe))
    symbols = requests.tracked_requests(request_log, universe).select("symbol").distinct()
    return refresh_symbols(store, feeds, symbols)
