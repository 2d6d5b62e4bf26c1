"""Text helpers: case folding, ticker suffixes and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUFFIX = ".NS"


def to_ticker(symbol: Column) -> Column:
    """Exchange ticker of a bare symbol."""
    return F.concat(symbol, F.lit(SUFFIX))


def strip_suffix(ticker: Column) -> Column:
    """Bare label of a ticker: a trailing '.NS' removed."""
    return F.when(ticker.endswith(SUFFIX),
                  F.substring(ticker, F.lit(1), F.length(ticker) - F.lit(len(SUFFIX)))) \
        .otherwise(ticker)


def indian_grouping(digits: Column) -> Column:
    """Group an integer digit string the Indian way: 12,34,56,789."""
    return F.regexp_replace(digits, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
