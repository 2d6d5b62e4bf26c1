"""Screens over stored snapshots: filters, sorting, lookups, bands, heatmaps, comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan.functions.numbers import strip_space
from equiscan import schemas
from equiscan.functions.text import strip_suffix
from equiscan.session import work_dir

SORT_KEYS = ["market_cap", "pe_ratio", "roe", "roce", "current_price", "sales_growth_3yr",
             "profit_growth_3yr", "debt_to_equity", "ev_ebitda"]

# Metrics where a lower value is better, so the heatmap score is inverted.
LOWER_IS_BETTER = {"pe_ratio", "ev_ebitda", "price_to_book", "debt_to_equity"}
HEATMAP_METRICS = ["pe_ratio", "ev_ebitda", "price_to_book", "roe", "debt_to_equity"]

# The default comparison metrics.
COMPARE_METRICS = ["company_name", "sector", "current_price", "market_cap", "pe_ratio", "eps", "roe",
                   "roce", "sales_growth_3yr", "profit_growth_3yr", "debt_to_equity", "ev_ebitda",
                   "opm"]

# Rows of the comparison matrix, in display order.
MATRIX_METRICS = ["current_price", "market_cap_cr", "pe_ratio", "ev_ebitda", "price_to_book", "roe",
                  "debt_to_equity", "eps"]

CRORE = 1e7


def _bound(c: Column, lo=None, hi=None) -> Column:
    cond = c.isNotNull() & ~F.isnan(c)
    if lo is not None:
        cond = cond & (c >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (c <= F.lit(float(hi)))
    return cond


def screen_filter(stocks: DataFrame, sector: str | None = None, min_pe=None, max_pe=None,
                  min_roe=None) -> DataFrame:
    """Rows passing the optional filters, joined by AND; a NULL metric fails its bound."""
    df = stocks
    if sector:
        df = df.filter(F.lower(F.col("sector")) == F.lit(sector.lower()))
    if min_pe is not None or max_pe is not None:
        df = df.filter(_bound(F.col("pe_ratio"), min_pe, max_pe))
    if min_roe is not None:
        df = df.filter(_bound(F.col("roe"), min_roe))
    return df


def screen_stocks(stocks: DataFrame, sector=None, min_pe=None, max_pe=None, min_roe=None) -> DataFrame:
    """Filtered snapshots projected to the 23 key metrics."""
    return screen_filter(stocks, sector, min_pe, max_pe, min_roe).select(*schemas.SCREEN_COLUMNS)


def sort_order(sort_by: str = "market_cap", order: str = "desc") -> list[Column]:
    """Order for a sort key: descending only for exactly 'desc', NULLs last, ties by ticker."""
    if sort_by not in SORT_KEYS:
        return [F.col("ticker").asc()]
    key = F.col(sort_by).desc_nulls_last() if order == "desc" else F.col(sort_by).asc_nulls_last()
    return [key, F.col("ticker").asc()]


def number_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """Sort globally and add the 1-based position.

    Rows are range-partitioned on the sort keys into a fixed number of
    partitions (so adaptive execution does not re-layout them) and sorted
    inside each. A row's position is the number of rows in earlier partitions
    (a tiny per-partition count, broadcast back) plus its index inside its own
    partition, so no single task ever holds every row, as an unpartitioned
    window would. The sorted rows are kept in the checkpoint folder, so the
    counts and the rows come from one and the same layout.
    """
    work_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = df.repartitionByRange(parts, *order).sortWithinPartitions(*order) \
        .withColumn("_part", F.spark_partition_id()) \
        .withColumn("_index", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).checkpoint()
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per partition of the sort: bounded by the partition count, not the data.
    numbered = local.join(F.broadcast(offsets), "_part") \
        .withColumn("position", (F.col("_offset") + F.col("_index") + 1).cast("int"))
    return numbered.drop("_part", "_index", "_offset")


def sort_stocks(stocks: DataFrame, sort_by: str = "market_cap", order: str = "desc") -> DataFrame:
    """Every snapshot with the screen columns, ordered and numbered."""
    return number_rows(stocks.select(*schemas.SCREEN_COLUMNS), sort_order(sort_by, order))


def screen_and_sort(stocks: DataFrame, sector=None, min_pe=None, max_pe=None, min_roe=None,
                    sort_by: str = "market_cap", order: str = "desc") -> DataFrame:
    return number_rows(screen_stocks(stocks, sector, min_pe, max_pe, min_roe),
                       sort_order(sort_by, order))


def get_stock(stocks: DataFrame, ticker: str) -> DataFrame:
    """All stored columns of one ticker, upper-cased and matched exactly."""
    return stocks.filter(F.col("ticker") == F.upper(F.lit(ticker)))


def _band(c: Column, hi: float, lo: float, high_good: bool = True) -> Column:
    if high_good:
        return (F.when(c.isNull(), "neutral").when(c >= hi, "positive").when(c >= lo, "mid")
                .otherwise("negative"))
    return (F.when(c.isNull(), "neutral").when(c < lo, "positive").when(c < hi, "mid")
            .otherwise("negative"))


def rate_metrics(stocks: DataFrame, keep: tuple = ()) -> DataFrame:
    """Threshold bands of EV/EBITDA, ROE and debt-to-equity (a high EV/EBITDA bands positive), plus ``keep`` columns."""
    return stocks.select(
        "ticker", *keep,
        _band(F.col("ev_ebitda"), 20, 5).alias("ev_ebitda_band"),
        _band(F.col("roe"), 20, 10).alias("roe_band"),
        _band(F.col("debt_to_equity"), 1.5, 0.5, high_good=False).alias("debt_to_equity_band"))


def _js_round(x: Column) -> Column:
    return F.floor(x + F.lit(0.5)).cast("int")


def _score_columns(value: Column, lo: Column, hi: Column, metric: Column | str) -> list[Column]:
    span = F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
    t = F.when(value.isNull(), F.lit(0.0)).otherwise((value - lo) / span)
    inverted = metric.isin(*LOWER_IS_BETTER) if isinstance(metric, Column) else metric in LOWER_IS_BETTER
    score = (F.lit(1.0) - t) if inverted is True else (t if inverted is False else
                                                        F.when(inverted, F.lit(1.0) - t).otherwise(t))
    return [value.alias("value"), value.isNotNull().alias("has_value"), t.alias("t"), score.alias("score"),
            _js_round(F.lit(239.0) - F.lit(201.0) * score).alias("red"),
            _js_round(F.lit(83.0) + F.lit(83.0) * score).alias("green"),
            _js_round(F.lit(80.0) + F.lit(74.0) * score).alias("blue")]


def heatmap_scores(stocks: DataFrame, metric: str = "pe_ratio") -> DataFrame:
    """Min-max score of one metric over the given set, polarity applied, mapped to RGB.

    The range is a global two-value aggregate joined back as a broadcast of
    one row, so the scoring itself stays a narrow per-row projection.
    """
    if metric not in dict(schemas.STOCK_COLUMNS) or metric in ("ticker", "company_name", "sector",
                                                               "industry", "analyst_recommendation",
                                                               "last_updated"):
        raise ValueError(f"not a numeric stocks column: {metric}")
    rng = stocks.agg(F.min(metric).alias("_lo"), F.max(metric).alias("_hi"))
    df = stocks.crossJoin(F.broadcast(rng))
    return df.select("ticker", F.substring_index("company_name", " ", 1).alias("name_label"),
                     *_score_columns(F.col(metric), F.col("_lo"), F.col("_hi"), metric))


def heatmap_all_metrics(stocks: DataFrame) -> DataFrame:
    """Heatmap scores of every row for the five dashboard metrics in one pass."""
    long = stocks.select("ticker", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("x")) for m in HEATMAP_METRICS])))
    rng = long.groupBy("metric").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    # One row per metric: five rows, a bounded broadcast.
    df = long.join(F.broadcast(rng), "metric")
    return df.select("metric", "ticker",
                     *_score_columns(F.col("x"), F.col("_lo"), F.col("_hi"), F.col("metric")))


def parse_ticker_list(spark, tickers: str) -> DataFrame:
    """Requested tickers: pieces of a comma list, trimmed, upper-cased, first appearance kept."""
    pieces = [p.strip().upper() for p in tickers.split(",")]
    seen: dict[str, int] = {}
    for p in pieces:
        if p not in seen:
            seen[p] = len(seen) + 1
    return spark.createDataFrame(list(seen.items()), "ticker string, position int")


def request_tickers(requests: DataFrame) -> DataFrame:
    """Requested tickers from (ticker text, order): trimmed, upper-cased, first appearance kept,
    numbered 1.. in order of first appearance."""
    cleaned = requests.select(F.upper(strip_space(F.col("ticker"))).alias("ticker"), F.col("order"))
    first = cleaned.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.min("order").alias("order"))
    return number_rows(first, [F.col("order").asc()]).select("ticker", "position")


def compare_stocks(stocks: DataFrame, wanted: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """One row per requested ticker with the chosen metrics; unknown tickers are kept, not found."""
    metrics = metrics or COMPARE_METRICS
    known = dict(schemas.STOCK_COLUMNS)
    cols = [m for m in dict.fromkeys(metrics) if m in known]
    right = stocks.select("ticker", F.lit(True).alias("found"), *cols)
    j = wanted.join(right, "ticker", "left")
    out = [F.col("ticker"), F.col("position"), F.coalesce(F.col("found"), F.lit(False)).alias("found")]
    for m in metrics:
        out.append(F.col(m) if m in known else F.lit(None).alias(m))
    return j.select(*out).orderBy("position")


def compare_matrix(stocks: DataFrame, wanted: DataFrame) -> DataFrame:
    """Eight metrics of the requested tickers as (metric, ticker) rows."""
    right = stocks.select("ticker", *[m for m in MATRIX_METRICS if m != "market_cap_cr"],
                          (F.col("market_cap") / F.lit(CRORE)).alias("market_cap_cr"))
    j = wanted.join(right, "ticker", "left")
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(i + 1).alias("metric_order"),
                                 F.col(m).cast("double").alias("value"))
                        for i, m in enumerate(MATRIX_METRICS)])
    return j.select("ticker", "position", F.inline(entries)).select(
        "metric", "metric_order", "ticker", strip_suffix(F.col("ticker")).alias("label"), "value"
    ).orderBy("metric_order", "position")


# Reference SQL (DuckDB dialect) over the stored snapshot table, used to test the jobs above.
_SCREEN_SELECT = ", ".join(schemas.SCREEN_COLUMNS)

SCREEN_ALL_SQL = f"SELECT {_SCREEN_SELECT} FROM stock_snapshots"

SORT_BY_MARKET_CAP_SQL = f"""
SELECT {_SCREEN_SELECT},
       CAST(row_number() OVER (ORDER BY market_cap DESC NULLS LAST, ticker) AS INTEGER) AS position
FROM stock_snapshots
ORDER BY position
"""

RATE_METRICS_SQL = """
SELECT ticker,
       CASE WHEN ev_ebitda IS NULL THEN 'neutral' WHEN ev_ebitda >= 20 THEN 'positive'
            WHEN ev_ebitda >= 5 THEN 'mid' ELSE 'negative' END AS ev_ebitda_band,
       CASE WHEN roe IS NULL THEN 'neutral' WHEN roe >= 20 THEN 'positive'
            WHEN roe >= 10 THEN 'mid' ELSE 'negative' END AS roe_band,
       CASE WHEN debt_to_equity IS NULL THEN 'neutral' WHEN debt_to_equity < 0.5 THEN 'positive'
            WHEN debt_to_equity < 1.5 THEN 'mid' ELSE 'negative' END AS debt_to_equity_band
FROM stock_snapshots
"""

HEATMAP_PE_SQL = """
WITH r AS (SELECT min(pe_ratio) AS lo, max(pe_ratio) AS hi FROM stock_snapshots),
s AS (
  SELECT ticker, split_part(company_name, ' ', 1) AS name_label, pe_ratio AS value,
         pe_ratio IS NOT NULL AS has_value,
         CASE WHEN pe_ratio IS NULL THEN 0.0
              ELSE (pe_ratio - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END END AS t
  FROM stock_snapshots, r)
SELECT ticker, name_label, value, has_value, t, 1 - t AS score,
       CAST(floor(239 - 201 * (1 - t) + 0.5) AS INTEGER) AS red,
       CAST(floor(83 + 83 * (1 - t) + 0.5) AS INTEGER) AS green,
       CAST(floor(80 + 74 * (1 - t) + 0.5) AS INTEGER) AS blue
FROM s
"""

GET_SMALLEST_TICKER_SQL = """
SELECT * FROM stock_snapshots WHERE ticker = (SELECT min(ticker) FROM stock_snapshots)
"""

HEATMAP_ALL_METRICS_SQL = """
WITH long AS (
  SELECT 'pe_ratio' AS metric, ticker, pe_ratio AS x FROM stock_snapshots
  UNION ALL SELECT 'ev_ebitda', ticker, ev_ebitda FROM stock_snapshots
  UNION ALL SELECT 'price_to_book', ticker, price_to_book FROM stock_snapshots
  UNION ALL SELECT 'roe', ticker, roe FROM stock_snapshots
  UNION ALL SELECT 'debt_to_equity', ticker, debt_to_equity FROM stock_snapshots),
r AS (SELECT metric, min(x) AS lo, max(x) AS hi FROM long GROUP BY metric),
s AS (
  SELECT l.metric, ticker, x AS value, x IS NOT NULL AS has_value,
         CASE WHEN x IS NULL THEN 0.0 ELSE (x - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END END AS t
  FROM long l JOIN r USING (metric)),
sc AS (SELECT *, CASE WHEN metric = 'roe' THEN t ELSE 1 - t END AS score FROM s)
SELECT metric, ticker, value, has_value, t, score,
       CAST(floor(239 - 201 * score + 0.5) AS INTEGER) AS red,
       CAST(floor(83 + 83 * score + 0.5) AS INTEGER) AS green,
       CAST(floor(80 + 74 * score + 0.5) AS INTEGER) AS blue
FROM sc
"""
