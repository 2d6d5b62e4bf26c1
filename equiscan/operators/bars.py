"""Daily price bars: cleaning landed bar feeds and maintaining the price store.

Bar objects come in three key layouts depending on the feed version. Each
payload is read once into ``array<map<string,string>>``: the map keeps every
value as text and its keys in document order, so the first filled alias can
be picked with ``coalesce`` and the keys of a malformed object reported as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan import schemas
from equiscan.functions.cache import cached
from equiscan.functions.dates import bar_date, iso_day
from equiscan.functions.numbers import finite, r2
from equiscan.functions.text import to_ticker
from equiscan.operators.fetches import distinct_fetches, json_array_text, whole_json_array

WINDOW_DAYS = 365

# Field aliases of the bar feed versions, in priority order.
ALIASES = {
    "date": ["mtimestamp", "mTIMESTAMP", "CH_TIMESTAMP", "TIMESTAMP", "date"],
    "open_price": ["chOpeningPrice", "CH_OPENING_PRICE", "open"],
    "high_price": ["chTradeHighPrice", "CH_TRADE_HIGH_PRICE", "high"],
    "low_price": ["chTradeLowPrice", "CH_TRADE_LOW_PRICE", "low"],
    "close_price": ["chClosingPrice", "CH_CLOSING_PRICE", "close"],
    "volume": ["chTotTradedQty", "CH_TOT_TRADED_QTY", "volume"],
}

# Look-back periods and their length in days.
PERIODS = {"1mo": 31, "3mo": 92, "6mo": 183, "1y": 366}

# A number as sent: plain decimal, or a JSON number with an exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Text such as "1e5" is no number, but would look like one once its quotes are gone.
_EXPONENT_TEXT = r':\s*"([+-]?[0-9.]+[eE][+-]?[0-9]+)"'

BAR_ELEMENT = ("array<struct<pos:int,date:date,open_price:double,high_price:double,"
               "low_price:double,close_price:double,volume:bigint,ok:boolean,in_window:boolean>>")


def _first_filled(m: Column, keys: list[str]) -> Column:
    return F.coalesce(*[F.nullif(F.try_element_at(m, F.lit(k)), F.lit("")) for k in keys])


def _number(text: Column) -> Column:
    return finite(F.when(text.rlike(_NUMBER), text.try_cast("double")))


def parse_bars(raw_bars: DataFrame, with_keys: bool = False) -> DataFrame:
    """Per fetch row, every bar object typed, with ``ok`` (all fields read) and ``in_window``.

    Payloads that are not JSON arrays give a NULL ``bars`` column. With
    ``with_keys``, a ``first_bad_keys`` column holds the keys of the first
    malformed object. The work is three chained array passes (pick texts,
    read them, round), so every expression refers to a struct field of the
    previous pass instead of repeating the lookups it depends on.
    """
    df = raw_bars
    for cols in _bar_stages(with_keys):
        df = df.select(*cols)
    return df


@cached
def _bar_stages(with_keys: bool) -> list[list]:
    # An array that also holds something else than objects is read element by element.
    payload = F.regexp_replace("payload", _EXPONENT_TEXT, r': "text $1"')
    one_by_one = F.transform(whole_json_array(payload, "string"), lambda x: F.from_json(x, "map<string,string>"))
    items = F.when(json_array_text(F.col("payload")),
                   F.coalesce(whole_json_array(payload, "map<string,string>"), one_by_one))
    fetch_day = F.to_date(F.col("fetched_at"))
    prices = ["open_price", "high_price", "low_price", "close_price"]

    def pick(m: Column, i: Column) -> Column:
        return F.struct(i.alias("pos"), *[_first_filled(m, ALIASES[k]).alias(k) for k in ALIASES])

    def read(r: Column) -> Column:
        return F.struct(r["pos"].alias("pos"), bar_date(r["date"]).alias("date"),
                        *[_number(r[k]).alias(k) for k in prices + ["volume"]])

    def finish(r: Column) -> Column:
        vol = r["volume"]
        volume = F.when(F.abs(vol) < F.lit(9.2e18), vol.cast("bigint"))
        ok = r["date"].isNotNull() & volume.isNotNull()
        for k in prices:
            ok = ok & r[k].isNotNull()
        in_window = (r["date"] >= F.date_sub(fetch_day, WINDOW_DAYS)) & (r["date"] <= fetch_day)
        return F.struct(r["pos"].alias("pos"), r["date"].alias("date"),
                        *[r2(r[k]).alias(k) for k in prices], volume.alias("volume"),
                        ok.alias("ok"), in_window.alias("in_window"))

    extra = ["items"] if with_keys else []
    stages = [
        ["symbol", "fetched_at", items.alias("items")],
        ["symbol", "fetched_at", *extra, F.transform("items", pick).alias("bars")],
        ["symbol", "fetched_at", *extra, F.transform("bars", read).alias("bars")],
        ["symbol", "fetched_at", *extra, F.transform("bars", finish).cast(BAR_ELEMENT).alias("bars")],
    ]
    if with_keys:
        first_bad = F.try_element_at(F.filter("bars", lambda b: ~b["ok"]), F.lit(1))["pos"]
        stages.append(["symbol", "fetched_at", "bars", F.map_keys(
            F.try_element_at(F.col("items"), first_bad + 1)).alias("first_bad_keys")])
    return stages


def _distinct_parsed(raw_bars: DataFrame, with_keys: bool = False) -> DataFrame:
    # Filter on the payload text before parsing and on the result only after the
    # de-duplication: a filter on the parsed column would be pushed below the
    # projection and parse every payload twice.
    arrays = raw_bars.filter(json_array_text(F.col("payload")))
    return distinct_fetches(parse_bars(arrays, with_keys)).filter(F.col("bars").isNotNull())


def normalize_bars(raw_bars: DataFrame) -> DataFrame:
    """Typed OHLCV rows of every distinct bar fetch, malformed and out-of-window objects left out."""
    per_fetch = _distinct_parsed(raw_bars).select(
        "symbol", "fetched_at",
        F.filter("bars", lambda b: b["ok"] & b["in_window"]).alias("bars"))
    return per_fetch.select(
        "symbol", "fetched_at", F.inline("bars")).select(
        "symbol", "fetched_at", "pos", to_ticker(F.col("symbol")).alias("ticker"), "date",
        "open_price", "high_price", "low_price", "close_price", "volume")


def bar_quality(raw_bars: DataFrame) -> DataFrame:
    """Accepted and skipped bar objects per fetch, with the keys of the first malformed one."""
    per_fetch = _distinct_parsed(raw_bars, with_keys=True)
    return per_fetch.select(
        "symbol", "fetched_at",
        F.size(F.filter("bars", lambda b: b["ok"] & b["in_window"])).cast("bigint").alias("accepted"),
        F.size(F.filter("bars", lambda b: ~b["ok"])).cast("bigint").alias("skipped"),
        "first_bad_keys")


def purge_undated_bars(bar_history: DataFrame) -> DataFrame:
    """Stored bars whose date text is neither NULL nor empty."""
    return bar_history.filter(F.col("bar_date").isNotNull() & (F.col("bar_date") != ""))


def import_bar_history(bar_history: DataFrame) -> DataFrame:
    """Typed price_history rows from imported bars, one per ticker and day.

    Of several spellings of one day, the plain ten-character date wins, then
    the smallest text, then the smallest close.
    """
    dated = purge_undated_bars(bar_history).withColumn("date", iso_day(F.col("bar_date"))) \
        .filter(F.col("date").isNotNull())
    best = F.min(F.struct(
        (F.length("bar_date") != 10).alias("not_plain"), F.col("bar_date"), F.col("close_price"),
        F.col("open_price"), F.col("high_price"), F.col("low_price"), F.col("volume")))
    return dated.groupBy("ticker", "date").agg(best.alias("b")).select(
        "ticker", "date", "b.open_price", "b.high_price", "b.low_price", "b.close_price", "b.volume")


def first_landed(bars: DataFrame) -> DataFrame:
    """One landed bar per (ticker, date): the earliest fetch, then the earliest position."""
    best = F.min(F.struct("fetched_at", "pos", "open_price", "high_price", "low_price",
                          "close_price", "volume"))
    return bars.groupBy("ticker", "date").agg(best.alias("b")).select(
        "ticker", "date", "b.open_price", "b.high_price", "b.low_price", "b.close_price", "b.volume")


def unseen_bars(current: DataFrame, bars: DataFrame) -> DataFrame:
    """Landed bars for (ticker, date) keys the store does not hold yet, first write winning."""
    return first_landed(bars).join(current.select("ticker", "date"), ["ticker", "date"], "left_anti")


def append_bars(current: DataFrame, bars: DataFrame) -> DataFrame:
    """The price store after inserting unseen landed bars: stored rows always win."""
    return current.select(*schemas.PRICE_NAMES).unionByName(
        unseen_bars(current, bars).select(*schemas.PRICE_NAMES))


def bar_conflicts(imported: DataFrame, landed: DataFrame) -> DataFrame:
    """Days whose bar arrived with different values, and which version the store keeps."""
    tuple_cols = ["open_price", "high_price", "low_price", "close_price", "volume"]
    versions = imported.select(
        "ticker", "date", *tuple_cols,
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                 F.lit(None).cast("int").alias("pos")).alias("rank")
    ).unionByName(landed.select(
        "ticker", "date", *tuple_cols,
        F.struct(F.lit(1).alias("src"), F.col("fetched_at"), F.col("pos")).alias("rank")))
    # Collapse repeats of one version first, so a busy day costs one row per version.
    distinct_versions = versions.groupBy("ticker", "date", *tuple_cols).agg(F.min("rank").alias("rank"))
    per_day = distinct_versions.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("rank", "close_price")).alias("kept"),
        F.sort_array(F.collect_set(F.struct("close_price"))).alias("closes"))
    return per_day.filter(F.col("versions") >= 2).select(
        "ticker", "date", "versions", F.col("kept.close_price").alias("kept_close"),
        F.transform("closes", lambda c: c["close_price"]).alias("closes"))


def missing_history(universe: DataFrame, bar_history: DataFrame) -> DataFrame:
    """Tracked symbols whose ticker has no dated stored bar at all."""
    dated = purge_undated_bars(bar_history).select("ticker").distinct()
    return universe.select("symbol", to_ticker(F.col("symbol")).alias("ticker")) \
        .join(dated, "ticker", "left_anti").select("symbol")


def period_days(period: str) -> int:
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; expected one of {', '.join(PERIODS)}")
    return PERIODS[period]


def latest_date(history: DataFrame):
    """The latest bar's date; of a stored history with its ``month`` column only the last folder is read for it."""
    if "month" in history.columns:
        month = history.agg(F.max("month")).first()[0]
        history = history.filter(F.col("month") == F.lit(month))
    return history.agg(F.max("date")).first()[0]


def _with_as_of(rows: DataFrame, as_of, history: DataFrame | None = None) -> DataFrame:
    """``rows`` with the window's end date: given, or the latest date of ``history`` (by default of ``rows``).

    The date is looked up first and is a constant of the plan, so the window's
    start reaches the scan and old files are skipped.
    """
    if as_of is None:
        as_of = latest_date(rows if history is None else history)
    return rows.withColumn("as_of", F.lit(as_of).cast("date"))


def _since(rows: DataFrame, days: int) -> DataFrame:
    """Rows from ``days`` before ``as_of`` on; a stored history with its ``month`` column skips earlier folders."""
    start = F.date_sub("as_of", days)
    if "month" in rows.columns:
        rows = rows.filter(F.col("month") >= F.trunc(start, "month"))
    return rows.filter(F.col("date") >= start)


def in_period(history: DataFrame, period: str, as_of=None) -> DataFrame:
    """All bars on or after ``as_of`` (by default the latest bar's date) minus the period."""
    return _since(_with_as_of(history, as_of), period_days(period))


def price_window(history: DataFrame, tickers, period: str = "1y", as_of=None) -> DataFrame:
    """Bars of the requested tickers on or after ``as_of`` minus the period, oldest first.

    ``tickers`` is a list of texts or a DataFrame with a ``ticker`` column; each is
    upper-cased and matched exactly.
    """
    days = period_days(period)
    if isinstance(tickers, DataFrame):
        wanted = tickers.select(F.upper("ticker").alias("ticker")).distinct()
    else:
        wanted = history.sparkSession.createDataFrame(
            [(t.upper(),) for t in tickers], "ticker string").distinct()
    rows = _with_as_of(history.join(wanted, "ticker", "left_semi"), as_of, history)
    return _since(rows, days).select(*schemas.PRICE_NAMES).orderBy("ticker", "date")


def _trend(in_window: Column) -> list[Column]:
    date = F.when(in_window, F.col("date"))
    first = F.min_by("close_price", date)
    last = F.max_by("close_price", date)
    return [first, last, F.count(date)]


def period_trend(history: DataFrame, period: str = "1y", as_of=None) -> DataFrame:
    """Per ticker: first and last close in the window, bar count and whether it ended up."""
    rows = in_period(history, period, as_of)
    first, last, n = _trend(F.lit(True))
    return rows.groupBy("ticker").agg(first.alias("first_close"), last.alias("last_close"),
                                      n.alias("bars")) \
        .withColumn("up", F.col("last_close") >= F.col("first_close"))


def trend_all_periods(history: DataFrame, as_of=None) -> DataFrame:
    """``period_trend`` for all four periods in one aggregation pass."""
    rows = _since(_with_as_of(history, as_of), max(PERIODS.values()))
    aggs = []
    for name, days in PERIODS.items():
        first, last, n = _trend(F.col("date") >= F.date_sub("as_of", days))
        aggs.append(F.struct(F.lit(name).alias("period"), first.alias("first_close"),
                             last.alias("last_close"), n.alias("bars")).alias(name))
    per_ticker = rows.groupBy("ticker").agg(*aggs)
    return per_ticker.select("ticker", F.inline(F.array(*[F.col(p) for p in PERIODS]))) \
        .filter(F.col("bars") > 0) \
        .select("period", "ticker", "first_close", "last_close", "bars",
                (F.col("last_close") >= F.col("first_close")).alias("up"))


# Reference SQL (DuckDB dialect) over the landed tables, used to test the jobs above.
MISSING_HISTORY_SQL = """
SELECT u.symbol
FROM universe u
WHERE NOT EXISTS (
  SELECT 1 FROM bar_history b
  WHERE b.ticker = u.symbol || '.NS' AND b.bar_date IS NOT NULL AND b.bar_date <> '')
"""

PURGE_UNDATED_BARS_SQL = """
SELECT * FROM bar_history WHERE bar_date IS NOT NULL AND bar_date <> ''
"""

IMPORT_BAR_HISTORY_SQL = """
WITH dated AS (
  SELECT *, CAST(try_strptime(left(bar_date, 10), '%Y-%m-%d') AS DATE) AS d
  FROM bar_history
  WHERE bar_date IS NOT NULL AND bar_date <> ''
    AND regexp_full_match(left(bar_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, d
    ORDER BY length(bar_date) <> 10, bar_date, close_price NULLS FIRST, open_price NULLS FIRST,
             high_price NULLS FIRST, low_price NULLS FIRST, volume NULLS FIRST) AS rn
  FROM dated WHERE d IS NOT NULL)
SELECT ticker, d AS date, open_price, high_price, low_price, close_price, volume
FROM ranked WHERE rn = 1
"""


def price_returns(history: DataFrame, as_of=None) -> DataFrame:
    """Simple return of every ticker over each look-back period, in percent.

    The numeric form of the trend flag: ``r2((last_close / first_close - 1) * 100)``
    when the first close is known and non-zero, from the same single
    aggregation pass as ``trend_all_periods``.
    """
    t = trend_all_periods(history, as_of)
    ok = F.col("first_close").isNotNull() & (F.col("first_close") != 0) & F.col("last_close").isNotNull()
    raw = t.select("period", "ticker", "first_close", "last_close", "bars",
                   F.when(ok, (F.col("last_close") / F.col("first_close") - F.lit(1.0)) * F.lit(100.0))
                   .alias("raw_return"))
    return raw.select("period", "ticker", "first_close", "last_close", "bars",
                      r2(F.col("raw_return")).alias("return_pct"))
