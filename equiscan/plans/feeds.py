"""The landed feeds of one run, and the fetch-level tables derived from them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.operators import bars as bar_ops
from equiscan.operators import filings, pages, quotes, snapshots
from equiscan.operators.fetches import FETCH_KEY
from equiscan.session import new_run_dir
from equiscan.sources.tables import read_landed

FEED_TABLES = ["raw_quotes", "raw_results", "raw_shareholding", "raw_pages", "raw_bars"]


@dataclass
class Feeds:
    """Landed feed tables, optionally narrowed to a set of symbols, and the usable quotes once they have been read."""

    raw_quotes: DataFrame
    raw_results: DataFrame
    raw_shareholding: DataFrame
    raw_pages: DataFrame
    raw_bars: DataFrame
    quotes: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(*[read_landed(spark, root, t) for t in FEED_TABLES])

    def narrow(self, keep: Callable[[DataFrame], DataFrame]) -> "Feeds":
        """The same feeds with ``keep`` applied to each table."""
        tables = [self.raw_quotes, self.raw_results, self.raw_shareholding, self.raw_pages, self.raw_bars]
        return Feeds(*[keep(t) for t in tables], None if self.quotes is None else keep(self.quotes))

    def for_symbols(self, symbols: DataFrame | str) -> "Feeds":
        """Only fetches of the given symbols: a literal filter for one symbol (pushed into
        the Parquet scan), a semi-join for a set."""
        if isinstance(symbols, str):
            return self.narrow(lambda t: t.filter(F.col("symbol") == F.lit(symbols)))
        keys = symbols.select("symbol").distinct()
        return self.narrow(lambda t: t.join(keys, "symbol", "left_semi"))

    def with_quotes(self) -> "Feeds":
        """The same feeds with the usable quotes written out, so that a load of several steps reads the payloads once."""
        path = new_run_dir(self.raw_quotes.sparkSession, "quotes")
        rows = valid_quotes(self)
        rows.write.parquet(path)
        return replace(self, quotes=rows.sparkSession.read.schema(rows.schema).parquet(path))


def latest_fetches(feeds: Feeds) -> Feeds:
    """Only each symbol's latest fetch with a valid quote, chosen before any other payload is read."""
    latest = valid_quotes(feeds).groupBy("symbol").agg(F.max("fetched_at").alias("fetched_at"))
    return feeds.narrow(lambda t: t.join(latest, FETCH_KEY, "left_semi"))


def valid_quotes(feeds: Feeds) -> DataFrame:
    return quotes.normalize_quotes(feeds.raw_quotes) if feeds.quotes is None else feeds.quotes


def fetch_snapshots(feeds: Feeds) -> DataFrame:
    """The merged snapshot row of every fetch with a valid quote (``merge_sources``).

    Only pages of fetches with a valid quote are parsed: the semi-join runs on
    two frames already partitioned by the fetch key, so it adds no exchange.
    """
    q = valid_quotes(feeds)
    growth = filings.yoy_growth(feeds.raw_results)
    holdings = filings.promoter_change(feeds.raw_shareholding)
    chosen = pages.select_pages(feeds.raw_pages).join(q.select(*FETCH_KEY), FETCH_KEY, "left_semi")
    valuation = pages.derive_valuation(pages.parse_pages(chosen))
    return snapshots.merge_sources(q, growth, holdings, valuation)


def valid_fetch_bars(feeds: Feeds) -> DataFrame:
    """Cleaned bars of fetches that also carry a valid quote."""
    q = valid_quotes(feeds).select(*FETCH_KEY)
    return bar_ops.normalize_bars(feeds.raw_bars).join(q, FETCH_KEY, "left_semi")
