"""Market and sector summaries over stored snapshots.

Every summary is a partial aggregate, one exchange and a final step; the
grouped ones are bounded by the number of sectors.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CRORE = 1e7


def _mean(c: str) -> Column:
    """Unweighted mean skipping NULLs, rounded half away from zero to 2 places."""
    return F.round(F.avg(F.col(c).cast("decimal(38,18)")), 2).cast("double")


def _crore_sum(c: str) -> Column:
    return F.round(F.sum((F.col(c) / F.lit(CRORE)).cast("decimal(38,18)")), 2).cast("double")


def market_summary(stocks: DataFrame) -> DataFrame:
    """One row over priced snapshots: counts, mean P/E, ROE and ROCE, total market cap in crore."""
    priced = stocks.filter(F.col("current_price").isNotNull())
    return priced.agg(
        F.count(F.lit(1)).alias("total_companies"),
        F.count_distinct("sector").alias("sectors_covered"),
        _mean("pe_ratio").alias("avg_pe_ratio"),
        _mean("roe").alias("avg_roe"),
        _mean("roce").alias("avg_roce"),
        _crore_sum("market_cap").alias("total_market_cap_cr"))


def _positioned(df: DataFrame, count_col: str) -> DataFrame:
    # One row per sector: the ordering window runs over a frame bounded by the sector count.
    return df.withColumn("position", F.row_number().over(
        Window.orderBy(F.col(count_col).desc(), F.col("sector").asc())).cast("int")).orderBy("position")


def sector_breakdown(stocks: DataFrame) -> DataFrame:
    """Per sector: count, mean P/E and mean ROE; largest first."""
    g = stocks.filter(F.col("sector").isNotNull()).groupBy("sector").agg(
        F.count(F.lit(1)).alias("count"), _mean("pe_ratio").alias("avg_pe"), _mean("roe").alias("avg_roe"))
    return _positioned(g, "count")


def sector_stats(stocks: DataFrame) -> DataFrame:
    """Per sector: size, mean valuation, returns and growth, market cap in crore; largest first."""
    g = stocks.filter(F.col("sector").isNotNull()).groupBy("sector").agg(
        F.count(F.lit(1)).alias("stock_count"),
        _mean("pe_ratio").alias("avg_pe"), _mean("roe").alias("avg_roe"), _mean("roce").alias("avg_roce"),
        _mean("sales_growth_3yr").alias("avg_sales_growth_3yr"),
        _crore_sum("market_cap").alias("total_market_cap_cr"))
    return _positioned(g, "stock_count")


def _top_one(stocks: DataFrame, metric: str) -> DataFrame:
    """The row with the greatest non-NULL metric, ties to the smallest ticker (a top-1 report)."""
    return stocks.filter(F.col(metric).isNotNull()) \
        .orderBy(F.col(metric).desc(), F.col("ticker").asc()).limit(1) \
        .select("ticker", "company_name", metric)


def top_grower(stocks: DataFrame) -> DataFrame:
    return _top_one(stocks, "sales_growth_3yr")


def most_leveraged(stocks: DataFrame) -> DataFrame:
    return _top_one(stocks, "debt_to_equity")


def market_overview(stocks: DataFrame) -> DataFrame:
    """The dashboard summary as one row over one version of the table."""
    summary = market_summary(stocks)
    grower = top_grower(stocks).select(F.struct("ticker", "company_name", "sales_growth_3yr").alias("top_grower"))
    leveraged = most_leveraged(stocks).select(
        F.struct("ticker", "company_name", "debt_to_equity").alias("most_leveraged"))
    sectors = sector_breakdown(stocks).agg(F.sort_array(F.collect_list(F.struct(
        "position", "sector", "count", "avg_pe", "avg_roe"))).alias("s")).select(
        F.transform("s", lambda x: F.struct(x["sector"].alias("sector"), x["count"].alias("count"),
                                            x["avg_pe"].alias("avg_pe"), x["avg_roe"].alias("avg_roe")))
        .alias("sector_breakdown"))
    # Each part is one row (or none): joining them is bounded, whatever the data size.
    one = summary.crossJoin(sectors)
    return one.join(grower, F.lit(True), "left").join(leveraged, F.lit(True), "left").select(
        "total_companies", "sectors_covered", "avg_pe_ratio", "avg_roe", "avg_roce", "total_market_cap_cr",
        "top_grower", "most_leveraged", "sector_breakdown")


def sector_pe_quantiles_approx(stocks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate P/E quartiles per sector (Greenwald-Khanna sketches, merged map-side)."""
    g = stocks.filter(F.col("sector").isNotNull()).groupBy("sector").agg(
        F.count("pe_ratio").alias("n"),
        F.percentile_approx("pe_ratio", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return g.select("sector", "n",
                    F.when(F.col("n") > 0, F.col("q")[0]).alias("p25"),
                    F.when(F.col("n") > 0, F.col("q")[1]).alias("p50"),
                    F.when(F.col("n") > 0, F.col("q")[2]).alias("p75"))


QUARTILES = [0.25, 0.5, 0.75]
# The approximate quantiles miss their rank by at most one part in this many.
SKETCH_ACCURACY = 10000


def _ranked_pe() -> Column:
    """P/E as a value that the sketch can order: NaN above infinity, both moved one step down."""
    pe = F.col("pe_ratio")
    return (F.when(F.isnan(pe), float("inf")).when(pe == float("inf"), sys.float_info.max).otherwise(pe))


def _unranked(value: Column) -> Column:
    return (F.when(value == float("inf"), float("nan")).when(value == sys.float_info.max, float("inf"))
            .otherwise(value))


def sector_valuation_bands(stocks: DataFrame) -> DataFrame:
    """Exact P/E quartiles per sector beside approximate ones, and how many ranks these are off.

    The exact value at rank ceil(q * n) is found without sorting a sector: a
    sketch gives the quartiles and, around each, two bounds that are sure to
    enclose it. Values below the lower bound are only counted, those above the
    upper one are left out, and only the few between them are put in order. So
    a sector that holds most rows is spread over all tasks.
    """
    rows = stocks.filter("sector IS NOT NULL").select("sector", _ranked_pe().alias("pe"))
    margin = 5 / SKETCH_ACCURACY
    asked = [p for q in QUARTILES for p in (q, q - margin, q + margin)]
    sketch = rows.groupBy("sector").agg(F.count("pe").alias("n"), F.percentile_approx("pe", asked, SKETCH_ACCURACY).alias("p"))
    targets = sketch.select("sector", "n", F.posexplode_outer(F.when(F.col("n") > 0, F.array(*[
        F.struct(F.ceil(F.col("n") * q).alias("rank"), F.col("p")[3 * i].alias("approx"),
                 F.col("p")[3 * i + 1].alias("low"), F.col("p")[3 * i + 2].alias("high"))
        for i, q in enumerate(QUARTILES)]))).alias("quartile", "t")).select("sector", "n", "quartile", "t.*")

    near = rows.filter("pe IS NOT NULL").join(targets, "sector").filter("pe <= high")
    # Null stands for everything below the lower bound and is sorted first.
    counts = near.groupBy("sector", "quartile", "rank", "approx", F.when(F.col("pe") >= F.col("low"), F.col("pe")).alias("pe")) \
        .agg(F.count("*").alias("count"))
    upwards = Window.partitionBy("sector", "quartile").orderBy(F.asc_nulls_first("pe"))
    ranked = counts.withColumn("last", F.sum("count").over(upwards)).withColumn("first", F.col("last") - F.col("count") + 1)
    off = F.greatest(F.col("first") - F.col("rank"), F.col("rank") - F.col("last"), F.lit(0))
    exact = ranked.groupBy("sector", "quartile").agg(
        F.min(F.when(F.col("last") >= F.col("rank"), F.col("pe"))).alias("exact"),
        F.min(F.when(F.col("pe") == F.col("approx"), off)).alias("off"))

    def pick(name: str, i: int) -> Column:
        return _unranked(F.max(F.when(F.col("quartile") == i, F.col(name))))

    return targets.join(exact, ["sector", "quartile"], "left").groupBy("sector", "n").agg(
        *[pick("exact", i).alias(f"p{round(q * 100)}") for i, q in enumerate(QUARTILES)],
        *[pick("approx", i).alias(f"approx_p{round(q * 100)}") for i, q in enumerate(QUARTILES)],
        F.try_divide(F.max("off"), F.max("n")).alias("rank_error"))


# Reference SQL (DuckDB dialect) over the stored snapshot table, used to test the jobs above.
SECTOR_PE_QUARTILES_SQL = """
WITH r AS (
  SELECT sector, pe_ratio, row_number() OVER (PARTITION BY sector ORDER BY pe_ratio NULLS LAST) AS rank,
         count(pe_ratio) OVER (PARTITION BY sector) AS n
  FROM stock_snapshots WHERE sector IS NOT NULL)
SELECT sector, any_value(n) AS n, max(pe_ratio) FILTER (rank = ceil(0.25 * n)) AS p25,
       max(pe_ratio) FILTER (rank = ceil(0.5 * n)) AS p50, max(pe_ratio) FILTER (rank = ceil(0.75 * n)) AS p75
FROM r GROUP BY sector
"""

MARKET_SUMMARY_SQL = """
SELECT count(*) AS total_companies,
       count(DISTINCT sector) AS sectors_covered,
       round(avg(pe_ratio), 2) AS avg_pe_ratio,
       round(avg(roe), 2) AS avg_roe,
       round(avg(roce), 2) AS avg_roce,
       round(sum(market_cap / 1e7), 2) AS total_market_cap_cr
FROM stock_snapshots
WHERE current_price IS NOT NULL
"""

SECTOR_BREAKDOWN_SQL = """
SELECT sector, count(*) AS count,
       round(avg(pe_ratio), 2) AS avg_pe,
       round(avg(roe), 2) AS avg_roe,
       CAST(row_number() OVER (ORDER BY count(*) DESC, sector) AS INTEGER) AS position
FROM stock_snapshots
WHERE sector IS NOT NULL
GROUP BY sector
ORDER BY position
"""

SECTOR_STATS_SQL = """
SELECT sector, count(*) AS stock_count,
       round(avg(pe_ratio), 2) AS avg_pe,
       round(avg(roe), 2) AS avg_roe,
       round(avg(roce), 2) AS avg_roce,
       round(avg(sales_growth_3yr), 2) AS avg_sales_growth_3yr,
       round(sum(market_cap / 1e7), 2) AS total_market_cap_cr,
       CAST(row_number() OVER (ORDER BY count(*) DESC, sector) AS INTEGER) AS position
FROM stock_snapshots
WHERE sector IS NOT NULL
GROUP BY sector
ORDER BY position
"""

TOP_GROWER_SQL = """
SELECT ticker, company_name, sales_growth_3yr
FROM stock_snapshots
WHERE sales_growth_3yr IS NOT NULL
ORDER BY sales_growth_3yr DESC, ticker
LIMIT 1
"""

MOST_LEVERAGED_SQL = """
SELECT ticker, company_name, debt_to_equity
FROM stock_snapshots
WHERE debt_to_equity IS NOT NULL
ORDER BY debt_to_equity DESC, ticker
LIMIT 1
"""
