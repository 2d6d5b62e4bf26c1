"""Equity screening and fundamentals analytics on Spark.

Landed market data (quotes, quarterly results, shareholding filings, daily
bars and company pages) becomes typed tables; snapshots, valuation, growth and
ownership metrics are derived as DataFrame jobs; screening, summaries, price
history and comparison queries read the curated tables.
"""

__version__ = "0.1.0"
