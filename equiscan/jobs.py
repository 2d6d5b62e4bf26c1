"""Runnable jobs over a folder of landed tables.

Each job takes a ``SparkSession`` and the folder that holds the landed tables
(``universe``, ``raw_quotes``, ``raw_results``, ``raw_shareholding``,
``raw_bars``, ``raw_pages``, ``refresh_requests``, ``stock_snapshots``,
``bar_history``), runs one operator over the whole of them and returns the
result as a DataFrame. Jobs that write (the store, quarantine tables, reports)
write under a fresh folder inside the session's shared work folder
(``spark.checkpoint.dir``).

Parameters that a user would type (a sector, a period, a ticker list) take
defaults here; where a job needs a list of tickers it takes them from the
data, e.g. the tickers asked for in the refresh request log.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan import session
from equiscan.operators import backtest, bars, coverage, filings, pages, price_series, quotes, report, requests
from equiscan.operators import screening, snapshots, summaries
from equiscan.plans import refresh
from equiscan.plans.feeds import Feeds, fetch_snapshots
from equiscan.plans.store import Store
from equiscan.sources.tables import read_landed, table_path
from equiscan.streaming import feeds as st


def job(fn):
    """A job applies the session settings it relies on before building its plan."""
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        session.configure(spark)
        return fn(spark, root, *args, **kwargs)
    return run


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_landed(spark, root, name)


def _stocks(spark, root) -> DataFrame:
    return _t(spark, root, "stock_snapshots")


def _new_store(spark: SparkSession, root: str, kind: str, with_snapshots: bool = True) -> Store:
    seed = table_path(root, "stock_snapshots") if with_snapshots else None
    return Store(spark, session.new_run_dir(spark, kind), stocks_seed=seed)


def _imported(spark, root) -> DataFrame:
    return bars.import_bar_history(_t(spark, root, "bar_history"))


def _filled_store(spark, root) -> Store:
    """A store with the imported bars plus every landed bar, first write winning."""
    store = _new_store(spark, root, "store", with_snapshots=False)
    store.append_price_history(_imported(spark, root))
    landed = bars.normalize_bars(_t(spark, root, "raw_bars"))
    store.append_price_history(refresh.unstored_bars(store, landed))
    return store


def _price_store(spark, root) -> DataFrame:
    """The price history as a written table, so that queries scan only the months they need."""
    return _filled_store(spark, root).price_history(with_month=True)


def _parsed_pages(spark, root) -> DataFrame:
    return pages.parse_pages(pages.select_pages(_t(spark, root, "raw_pages")))


def _requested(spark, root) -> DataFrame:
    """Tickers asked for in the request log, in order of first request."""
    log = requests.distinct_requests(_t(spark, root, "refresh_requests"))
    return screening.request_tickers(
        log.select("ticker", F.struct("requested_at", "request_id").alias("order")))


# ---- landed feed cleaning

@job
def load_store_table(spark, root, name: str = "stocks") -> DataFrame:
    return Store(spark, session.new_run_dir(spark, "read"),
                 stocks_seed=table_path(root, "stock_snapshots")).read(name)


@job
def normalize_quotes(spark, root) -> DataFrame:
    return quotes.normalize_quotes(_t(spark, root, "raw_quotes"))


@job
def quote_rejects(spark, root) -> DataFrame:
    rejected = quotes.quote_rejects(_t(spark, root, "raw_quotes"))
    return _new_store(spark, root, "quarantine").write_quarantine("quotes", rejected)


@job
def derive_eps(spark, root) -> DataFrame:
    return quotes.derive_eps(quotes.normalize_quotes(_t(spark, root, "raw_quotes")))


@job
def normalize_results(spark, root) -> DataFrame:
    return filings.normalize_results(_t(spark, root, "raw_results"))


@job
def normalize_shareholding(spark, root) -> DataFrame:
    return filings.normalize_shareholding(_t(spark, root, "raw_shareholding"))


@job
def yoy_growth(spark, root) -> DataFrame:
    return filings.yoy_growth(_t(spark, root, "raw_results"))


@job
def promoter_change(spark, root) -> DataFrame:
    return filings.promoter_change(_t(spark, root, "raw_shareholding"))


@job
def normalize_bars(spark, root) -> DataFrame:
    return bars.normalize_bars(_t(spark, root, "raw_bars"))


@job
def bar_quality(spark, root) -> DataFrame:
    return bars.bar_quality(_t(spark, root, "raw_bars"))


@job
def select_pages(spark, root) -> DataFrame:
    return pages.select_pages(_t(spark, root, "raw_pages"))


@job
def extract_top_ratios(spark, root) -> DataFrame:
    return pages.extract_top_ratios(_parsed_pages(spark, root))


@job
def extract_statements(spark, root) -> DataFrame:
    return pages.extract_statements(_parsed_pages(spark, root))


@job
def latest_statement_values(spark, root) -> DataFrame:
    return pages.latest_statement_values(_parsed_pages(spark, root))


@job
def derive_valuation(spark, root) -> DataFrame:
    return pages.derive_valuation(_parsed_pages(spark, root))


@job
def field_coverage(spark, root) -> DataFrame:
    return pages.field_coverage(pages.derive_valuation(_parsed_pages(spark, root)))


@job
def fundamentals_history(spark, root) -> DataFrame:
    """The stored yearly figures of every company with a landed page."""
    yearly = pages.fundamentals_by_year(_parsed_pages(spark, root))
    return _new_store(spark, root, "store").merge_period_history("fundamentals_history", yearly)


@job
def ownership_history(spark, root) -> DataFrame:
    """The stored holdings of every company with a landed shareholding filing."""
    quarterly = filings.ownership_by_quarter(_t(spark, root, "raw_shareholding"))
    return _new_store(spark, root, "store").merge_period_history("ownership_history", quarterly)


@job
def merge_sources(spark, root) -> DataFrame:
    return fetch_snapshots(Feeds.read(spark, root))


@job
def feed_bundles(spark, root) -> DataFrame:
    f = Feeds.read(spark, root)
    return coverage.feed_bundles(f.raw_quotes, f.raw_results, f.raw_shareholding, f.raw_bars, f.raw_pages)


@job
def feed_coverage(spark, root) -> DataFrame:
    f = Feeds.read(spark, root)
    return coverage.feed_coverage(
        _t(spark, root, "universe"), f.raw_quotes, quotes.normalize_quotes(f.raw_quotes),
        f.raw_results, f.raw_shareholding, f.raw_bars, pages.select_pages(f.raw_pages),
        bars.bar_quality(f.raw_bars))


@job
def feed_freshness(spark, root) -> DataFrame:
    f = Feeds.read(spark, root)
    results = filings.parse_results(f.raw_results).filter(F.size("quarters") > 0)
    holdings = filings.parse_shareholding(f.raw_shareholding).filter(F.size("filings") > 0)
    return coverage.feed_freshness(_t(spark, root, "universe"), quotes.normalize_quotes(f.raw_quotes),
                                   results.select("symbol", "fetched_at"), holdings.select("symbol", "fetched_at"),
                                   pages.select_pages(f.raw_pages))


@job
def load_report(spark, root) -> DataFrame:
    return coverage.load_report(_t(spark, root, "universe"),
                                quotes.normalize_quotes(_t(spark, root, "raw_quotes")))


# ---- price history

@job
def missing_history(spark, root) -> DataFrame:
    return bars.missing_history(_t(spark, root, "universe"), _t(spark, root, "bar_history"))


@job
def purge_undated_bars(spark, root) -> DataFrame:
    kept = bars.purge_undated_bars(_t(spark, root, "bar_history"))
    path = session.new_run_dir(spark, "bar_history")
    kept.write.parquet(path)
    return spark.read.schema(kept.schema).parquet(path)


@job
def import_bar_history(spark, root) -> DataFrame:
    store = _new_store(spark, root, "store", with_snapshots=False)
    store.append_price_history(_imported(spark, root))
    return store.price_history()


@job
def append_bars(spark, root) -> DataFrame:
    return _filled_store(spark, root).price_history()


@job
def bar_conflicts(spark, root) -> DataFrame:
    return bars.bar_conflicts(_imported(spark, root), bars.normalize_bars(_t(spark, root, "raw_bars")))


@job
def price_window(spark, root, period: str = "1y", tickers: list[str] | None = None, as_of=None) -> DataFrame:
    """Bars of ``tickers`` (by default all tracked ones) in the period up to ``as_of`` (by default the latest bar)."""
    if tickers is None:
        tickers = _t(spark, root, "universe").select(F.concat("symbol", F.lit(".NS")).alias("ticker"))
    return bars.price_window(_price_store(spark, root), tickers, period, as_of)


@job
def period_trend(spark, root, period: str = "3mo", as_of=None) -> DataFrame:
    return bars.period_trend(_price_store(spark, root), period, as_of)


@job
def trend_all_periods(spark, root) -> DataFrame:
    return bars.trend_all_periods(_price_store(spark, root))


@job
def price_returns(spark, root) -> DataFrame:
    return bars.price_returns(_price_store(spark, root))


@job
def market_movers(spark, root) -> DataFrame:
    return price_series.market_movers(_price_store(spark, root))


@job
def price_risk(spark, root, period: str = "1y", as_of=None) -> DataFrame:
    return price_series.price_risk(_price_store(spark, root), period, as_of)


@job
def price_gaps(spark, root) -> DataFrame:
    return price_series.price_gaps(_price_store(spark, root))


@job
def band_backtest(spark, root, period: str = "1mo") -> DataFrame:
    return backtest.band_backtest(fetch_snapshots(Feeds.read(spark, root)), _price_store(spark, root), period)


# ---- requests

@job
def tracked_requests(spark, root) -> DataFrame:
    return requests.tracked_requests(_t(spark, root, "refresh_requests"), _t(spark, root, "universe"))


@job
def rejected_requests(spark, root) -> DataFrame:
    rejected = requests.rejected_requests(_t(spark, root, "refresh_requests"), _t(spark, root, "universe"))
    return _new_store(spark, root, "quarantine").write_quarantine("requests", rejected)


@job
def requested_tickers_approx(spark, root) -> DataFrame:
    return requests.requested_tickers_approx(tracked_requests(spark, root))


# ---- snapshots and loading

@job
def upsert_stocks(spark, root) -> DataFrame:
    store = _new_store(spark, root, "store")
    updates = snapshots.quote_rows(quotes.normalize_quotes(_t(spark, root, "raw_quotes")))
    return store.write_stocks(snapshots.upsert_stocks(store.stocks(), updates))


@job
def snapshot_changes(spark, root) -> DataFrame:
    updates = snapshots.quote_rows(quotes.normalize_quotes(_t(spark, root, "raw_quotes")))
    return snapshots.snapshot_changes(_stocks(spark, root), updates)


@job
def seed_store(spark, root) -> DataFrame:
    store = _new_store(spark, root, "store", with_snapshots=False)
    return refresh.seed_store(store, Feeds.read(spark, root), _t(spark, root, "universe"))


def _loaded_store(spark, root) -> Store:
    """A store holding the stored snapshots and the imported bars."""
    store = _new_store(spark, root, "store")
    store.append_price_history(_imported(spark, root))
    return store


@job
def refresh_symbols(spark, root) -> DataFrame:
    return refresh.refresh_symbols(_loaded_store(spark, root), Feeds.read(spark, root),
                                   _t(spark, root, "universe"))


@job
def refresh_snapshots_only(spark, root) -> DataFrame:
    return refresh.refresh_symbols(_new_store(spark, root, "store"), Feeds.read(spark, root),
                                   _t(spark, root, "universe"), with_history=False)


def busiest_symbol(spark, root) -> str:
    """The tracked symbol with the most quote fetches (ties to the smallest)."""
    q = _t(spark, root, "raw_quotes").select("symbol", "fetched_at").distinct() \
        .join(_t(spark, root, "universe"), "symbol", "left_semi")
    row = q.groupBy("symbol").count().orderBy(F.desc("count"), "symbol").first()
    if row is None:
        row = _t(spark, root, "universe").orderBy("symbol").first()
    return row["symbol"]


@job
def refresh_single_symbol(spark, root, symbol: str | None = None) -> DataFrame:
    symbol = symbol or busiest_symbol(spark, root)
    return refresh.refresh_single_symbol(_loaded_store(spark, root), Feeds.read(spark, root),
                                         _t(spark, root, "universe"), symbol)


@job
def startup_backfill(spark, root) -> DataFrame:
    store = _loaded_store(spark, root) if not _stocks(spark, root).isEmpty() else \
        _new_store(spark, root, "store", with_snapshots=False)
    missing = bars.missing_history(_t(spark, root, "universe"), _t(spark, root, "bar_history"))
    return refresh.startup(store, Feeds.read(spark, root), _t(spark, root, "universe"), missing)


@job
def refresh_from_requests(spark, root) -> DataFrame:
    return refresh.refresh_from_requests(_loaded_store(spark, root), Feeds.read(spark, root),
                                         _t(spark, root, "universe"), _t(spark, root, "refresh_requests"))


# ---- screens over stored snapshots

@job
def screen_stocks(spark, root, **bounds) -> DataFrame:
    """``bounds``: sector, min_pe, max_pe and min_roe, each optional; the same in the screens below."""
    return screening.screen_stocks(_stocks(spark, root), **bounds)


@job
def sort_stocks(spark, root, sort_by: str = "market_cap", order: str = "desc") -> DataFrame:
    return screening.sort_stocks(_stocks(spark, root), sort_by, order)


@job
def screen_and_sort(spark, root, sort_by: str = "market_cap", order: str = "desc", **bounds) -> DataFrame:
    return screening.screen_and_sort(_stocks(spark, root), sort_by=sort_by, order=order, **bounds)


@job
def get_stock(spark, root, ticker: str | None = None) -> DataFrame:
    stocks = _stocks(spark, root)
    if ticker is None:
        first = stocks.select(F.min("ticker")).first()[0]
        ticker = first or ""
    return screening.get_stock(stocks, ticker)


@job
def rate_metrics(spark, root) -> DataFrame:
    return screening.rate_metrics(_stocks(spark, root))


@job
def heatmap_scores(spark, root, metric: str = "pe_ratio") -> DataFrame:
    return screening.heatmap_scores(_stocks(spark, root), metric)


@job
def screen_heatmap(spark, root, metric: str = "pe_ratio", **bounds) -> DataFrame:
    return screening.heatmap_scores(screening.screen_filter(_stocks(spark, root), **bounds), metric)


@job
def heatmap_all_metrics(spark, root) -> DataFrame:
    return screening.heatmap_all_metrics(_stocks(spark, root))


@job
def export_report(spark, root) -> DataFrame:
    return report.export_report(_stocks(spark, root))


@job
def screen_export(spark, root, sort_by: str = "market_cap", order: str = "desc", **bounds) -> DataFrame:
    screened = screening.screen_and_sort(_stocks(spark, root), sort_by=sort_by, order=order, **bounds)
    rows = report.render(screened, keep=("position",))
    path = session.new_run_dir(spark, "reports")
    report.write_report_csv(rows, path)
    return report.read_report_csv(spark, path, rows.schema).orderBy("position")


@job
def compare_stocks(spark, root, tickers: str | None = None, metrics: str | None = None) -> DataFrame:
    """``tickers``: a comma-separated list; without it, all tickers of the request log.

    ``metrics``: a comma-separated list of columns; one that no snapshot has gives NULLs.
    """
    wanted = _requested(spark, root) if tickers is None else screening.parse_ticker_list(spark, tickers)
    chosen = None if metrics is None else [m.strip() for m in metrics.split(",")]
    return screening.compare_stocks(_stocks(spark, root), wanted, chosen)


@job
def compare_matrix(spark, root, tickers: str | None = None) -> DataFrame:
    """``tickers`` as in ``compare_stocks``."""
    wanted = _requested(spark, root) if tickers is None else screening.parse_ticker_list(spark, tickers)
    return screening.compare_matrix(_stocks(spark, root), wanted)


# ---- summaries

@job
def market_summary(spark, root) -> DataFrame:
    return summaries.market_summary(_stocks(spark, root))


@job
def sector_breakdown(spark, root) -> DataFrame:
    return summaries.sector_breakdown(_stocks(spark, root))


@job
def sector_stats(spark, root) -> DataFrame:
    return summaries.sector_stats(_stocks(spark, root))


@job
def top_grower(spark, root) -> DataFrame:
    return summaries.top_grower(_stocks(spark, root))


@job
def most_leveraged(spark, root) -> DataFrame:
    return summaries.most_leveraged(_stocks(spark, root))


@job
def market_overview(spark, root) -> DataFrame:
    return summaries.market_overview(_stocks(spark, root))


@job
def sector_pe_quantiles_approx(spark, root) -> DataFrame:
    return summaries.sector_pe_quantiles_approx(_stocks(spark, root))


@job
def sector_valuation_bands(spark, root) -> DataFrame:
    return summaries.sector_valuation_bands(_stocks(spark, root))


# ---- streaming (run to completion over the landed files with an available-now trigger)

def _stream_state(spark) -> st.StreamState:
    return st.StreamState(spark, session.new_run_dir(spark, "stream"))


@job
def stream_append_bars(spark, root) -> DataFrame:
    state = _stream_state(spark)
    imported = _imported(spark, root)
    st.stream_append_bars(spark, root, state, imported)
    return st.prices_view(state, imported)


@job
def stream_latest_quotes(spark, root) -> DataFrame:
    state = _stream_state(spark)
    st.stream_latest_quotes(spark, root, state)
    return st.stocks_view(state, _stocks(spark, root))


@job
def stream_tracked_requests(spark, root) -> DataFrame:
    state = _stream_state(spark)
    st.stream_tracked_requests(spark, root, state, _t(spark, root, "universe"))
    return st.tracked_view(state)


@job
def stream_refresh(spark, root) -> DataFrame:
    state = _stream_state(spark)
    st.stream_refresh(spark, root, state, _t(spark, root, "universe"), _imported(spark, root))
    return st.stocks_view(state, _stocks(spark, root))
