"""Load and feed coverage reports over the tracked universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.operators.fetches import FETCH_KEY


def load_report(universe: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row: symbols loaded (with an accepted quote), the total, and the failed ones."""
    loaded = quotes.select("symbol").distinct().withColumn("_loaded", F.lit(True))
    u = universe.select("symbol").distinct().join(loaded, "symbol", "left")
    return u.agg(
        F.count_if(F.col("_loaded").isNotNull()).alias("loaded"),
        F.count(F.lit(1)).alias("total"),
        F.sort_array(F.collect_list(F.when(F.col("_loaded").isNull(), F.col("symbol")))).alias("failed"))


def _fetch_counts(df: DataFrame, name: str) -> DataFrame:
    return df.select(*FETCH_KEY).distinct().groupBy("symbol").agg(F.count(F.lit(1)).alias(name))


def feed_coverage(universe: DataFrame, raw_quotes: DataFrame, quotes: DataFrame, raw_results: DataFrame,
                  raw_shareholding: DataFrame, raw_bars: DataFrame, pages: DataFrame,
                  quality: DataFrame) -> DataFrame:
    """Per tracked symbol: fetch counts per feed, valid quotes, usable pages, bars and last valid quote."""
    parts = [
        _fetch_counts(raw_quotes, "quote_fetches"),
        quotes.groupBy("symbol").agg(F.count(F.lit(1)).alias("valid_quotes"),
                                     F.max("fetched_at").alias("last_valid_quote_at")),
        _fetch_counts(raw_results, "result_fetches"),
        _fetch_counts(raw_shareholding, "holding_fetches"),
        _fetch_counts(raw_bars, "bar_fetches"),
        pages.groupBy("symbol").agg(F.count(F.lit(1)).alias("usable_pages")),
        quality.groupBy("symbol").agg(F.sum("accepted").alias("bars_accepted"),
                                      F.sum("skipped").alias("bars_skipped")),
    ]
    out = universe.select("symbol").distinct()
    for p in parts:
        out = out.join(p, "symbol", "left")
    counts = ["quote_fetches", "valid_quotes", "result_fetches", "holding_fetches", "bar_fetches",
              "usable_pages", "bars_accepted", "bars_skipped"]
    return out.select("symbol", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                      "last_valid_quote_at")


def feed_bundles(raw_quotes: DataFrame, raw_results: DataFrame, raw_shareholding: DataFrame,
                 raw_bars: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """One bundle row per fetch: the four payloads and the sorted distinct page rows.

    The five feeds are unioned into one long frame and grouped once on the
    fetch key, so the bundle costs a single shuffle rather than four joins.
    """
    def feed(df: DataFrame, kind: str) -> DataFrame:
        return df.select(*FETCH_KEY, F.lit(kind).alias("kind"), F.col("payload"),
                         F.lit(None).cast("struct<page_view:string,status:int,html:string>").alias("page"))

    pages = raw_pages.select(*FETCH_KEY, F.lit("page").alias("kind"), F.lit(None).cast("string").alias("payload"),
                             F.struct("page_view", "status", "html").alias("page"))
    long = feed(raw_quotes, "quote").unionByName(feed(raw_results, "results")) \
        .unionByName(feed(raw_shareholding, "shareholding")).unionByName(feed(raw_bars, "bars")) \
        .unionByName(pages)

    def payload(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.col("payload")))

    g = long.groupBy(*FETCH_KEY).agg(
        payload("quote").alias("quote"), payload("results").alias("results"),
        payload("shareholding").alias("shareholding"), payload("bars").alias("bars"),
        F.sort_array(F.array_distinct(F.collect_list(F.col("page")))).alias("pages"))
    return g


STALE_AFTER_HOURS = 7 * 24


def feed_freshness(universe: DataFrame, quotes: DataFrame, result_quarters: DataFrame,
                   holding_filings: DataFrame, pages: DataFrame, as_of=None) -> DataFrame:
    """Per tracked symbol, hours since its latest usable quote, results, holdings and page.

    ``as_of`` defaults to the latest fetch time seen in any of the inputs. A
    symbol is ``stale`` when any feed is missing or older than a week, so a
    screen can flag snapshots built from old data.
    """
    latest = [
        quotes.groupBy("symbol").agg(F.max("fetched_at").alias("quote_at")),
        result_quarters.groupBy("symbol").agg(F.max("fetched_at").alias("results_at")),
        holding_filings.groupBy("symbol").agg(F.max("fetched_at").alias("holdings_at")),
        pages.groupBy("symbol").agg(F.max("fetched_at").alias("page_at")),
    ]
    out = universe.select("symbol").distinct()
    for part in latest:
        out = out.join(part, "symbol", "left")
    stamps = ["quote_at", "results_at", "holdings_at", "page_at"]
    if as_of is None:
        end = out.agg(F.greatest(*[F.max(c) for c in stamps]).alias("as_of"))
    else:
        end = out.sparkSession.range(1).select(F.lit(as_of).cast("timestamp_ntz").alias("as_of"))
    # The end time is one row: broadcasting it is bounded whatever the data size.
    df = out.crossJoin(F.broadcast(end))

    def hours(c: str):
        return ((F.unix_micros(F.col("as_of").cast("timestamp")) - F.unix_micros(F.col(c).cast("timestamp")))
                / F.lit(3.6e9)).alias(c.replace("_at", "_age_hours"))

    ages = [hours(c) for c in stamps]
    stale = F.lit(False)
    for c in stamps:
        stale = stale | F.col(c).isNull() | (
            (F.unix_micros(F.col("as_of").cast("timestamp")) - F.unix_micros(F.col(c).cast("timestamp")))
            > F.lit(STALE_AFTER_HOURS * 3.6e9))
    return df.select("symbol", *stamps, *ages, stale.alias("stale"))
