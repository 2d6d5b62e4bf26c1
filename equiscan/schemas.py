"""Declared schemas of the curated tables and the landed feeds.

The curated tables are fixed: ``stocks`` keeps one snapshot row per ticker
with 53 columns in stored order, ``price_history`` one bar per ticker and day.
Landed feeds keep the response body as text, so nothing is inferred on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()

# The 53 columns of the stocks table, in stored order.
STOCK_COLUMNS: list[tuple[str, T.DataType]] = [
    ("ticker", _S), ("company_name", _S), ("sector", _S), ("industry", _S),
    ("current_price", _D), ("day_high", _D), ("day_low", _D),
    ("fifty_two_week_high", _D), ("fifty_two_week_low", _D), ("previous_close", _D),
    ("market_cap", _D), ("pe_ratio", _D), ("industry_pe", _D), ("peg_ratio", _D),
    ("price_to_book", _D), ("ev_ebitda", _D), ("enterprise_value", _D),
    ("eps", _D), ("book_value_per_share", _D), ("dividend_yield", _D), ("face_value", _D),
    ("roe", _D), ("roce", _D), ("roe_3yr", _D), ("opm", _D), ("opm_last_year", _D),
    ("npm", _D), ("npm_last_year", _D), ("gross_margin", _D), ("ebitda_margin", _D),
    ("sales_growth", _D), ("sales_growth_3yr", _D), ("profit_growth", _D),
    ("profit_growth_3yr", _D), ("earnings_growth_yoy", _D), ("revenue_growth_yoy", _D),
    ("debt_to_equity", _D), ("interest_coverage", _D), ("current_ratio", _D),
    ("quick_ratio", _D), ("total_debt", _D), ("cash_and_equivalents", _D),
    ("promoter_holding", _D), ("promoter_holding_change", _D), ("pledged_percentage", _D),
    ("fii_holding", _D), ("dii_holding", _D), ("free_cashflow", _D),
    ("operating_cashflow", _D), ("analyst_target_price", _D),
    ("analyst_recommendation", _S), ("beta", _D), ("last_updated", T.TimestampNTZType()),
]
STOCK_NAMES = [n for n, _ in STOCK_COLUMNS]

STOCKS = T.StructType([T.StructField(n, t, n not in ("ticker", "company_name"))
                       for n, t in STOCK_COLUMNS])

PRICE_HISTORY = T.StructType([
    T.StructField("ticker", _S, False),
    T.StructField("date", T.DateType(), False),
    T.StructField("open_price", _D), T.StructField("high_price", _D),
    T.StructField("low_price", _D), T.StructField("close_price", _D),
    T.StructField("volume", T.LongType()),
])
PRICE_NAMES = [f.name for f in PRICE_HISTORY.fields]

OWNERSHIP_HISTORY = T.StructType(
    [T.StructField("ticker", _S, False), T.StructField("quarter", _S, False)]
    + [T.StructField(n, _D) for n in ("promoter_holding", "fii_holding", "dii_holding",
                                       "public_holding", "pledged_percentage")])

FUNDAMENTALS_HISTORY = T.StructType(
    [T.StructField("ticker", _S, False), T.StructField("fiscal_year", _S, False)]
    + [T.StructField(n, _D) for n in ("revenue", "net_profit", "ebitda", "eps", "roe", "roce",
                                       "debt_to_equity", "opm", "npm")])

STORE_TABLES: dict[str, T.StructType] = {
    "stocks": STOCKS,
    "price_history": PRICE_HISTORY,
    "ownership_history": OWNERSHIP_HISTORY,
    "fundamentals_history": FUNDAMENTALS_HISTORY,
}

# Columns that only the quote fills (plus eps, derived from it).
QUOTE_COLUMNS = ["ticker", "company_name", "sector", "industry", "current_price", "day_high",
                 "day_low", "fifty_two_week_high", "fifty_two_week_low", "previous_close",
                 "market_cap", "pe_ratio", "industry_pe", "eps", "face_value"]

# Fields that a company page can fill, in reporting order.
PAGE_FIELDS = ["pe_ratio", "price_to_book", "ev_ebitda", "roe", "roce", "opm",
               "dividend_yield", "book_value_per_share", "debt_to_equity"]

# The key metrics that a screen returns.
SCREEN_COLUMNS = ["ticker", "company_name", "sector", "industry", "current_price", "day_high",
                  "day_low", "market_cap", "pe_ratio", "eps", "ev_ebitda", "price_to_book", "roe",
                  "debt_to_equity", "opm", "roce", "dividend_yield", "book_value_per_share",
                  "last_updated", "sales_growth_3yr", "profit_growth_3yr", "npm",
                  "analyst_recommendation"]

_TS = T.TimestampNTZType()

FEED = T.StructType([T.StructField("symbol", _S), T.StructField("fetched_at", _TS),
                     T.StructField("payload", _S)])

LANDED: dict[str, T.StructType] = {
    "universe": T.StructType([T.StructField("symbol", _S)]),
    "raw_quotes": FEED,
    "raw_results": FEED,
    "raw_shareholding": FEED,
    "raw_bars": FEED,
    "raw_pages": T.StructType([
        T.StructField("symbol", _S), T.StructField("fetched_at", _TS),
        T.StructField("page_view", _S), T.StructField("status", T.IntegerType()),
        T.StructField("html", _S)]),
    "refresh_requests": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("requested_at", _TS),
        T.StructField("ticker", _S), T.StructField("origin", _S)]),
    "stock_snapshots": T.StructType([T.StructField(n, t) for n, t in STOCK_COLUMNS]),
    "bar_history": T.StructType([
        T.StructField("ticker", _S), T.StructField("bar_date", _S),
        T.StructField("open_price", _D), T.StructField("high_price", _D),
        T.StructField("low_price", _D), T.StructField("close_price", _D),
        T.StructField("volume", T.LongType())]),
}
