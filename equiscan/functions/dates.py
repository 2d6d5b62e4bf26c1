"""Date parsing for the exchange feeds.

Filings and bars spell dates in several ways. Each format is checked with a
strict pattern first, so that a lenient parser cannot accept stray text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings, tried in this order: 31-Mar-2025, 2025-03-31, 31-03-2025.
_DAY_MON_YEAR = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"
_YEAR_MONTH_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_DAY_MONTH_YEAR = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _try(c: Column, pattern: str, fmt: str) -> Column:
    # try_to_date alone accepts looser spellings; the pattern keeps each format strict.
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


def filing_date(text: Column) -> Column:
    """Date of a filing: the first white-space separated token, in one of three formats."""
    token = F.regexp_extract(text, r"^\s*(\S+)", 1)
    return F.coalesce(_try(token, _DAY_MON_YEAR, "d-MMM-yyyy"),
                      _try(token, _YEAR_MONTH_DAY, "yyyy-M-d"),
                      _try(token, _DAY_MONTH_YEAR, "d-M-yyyy"))


def bar_date(text: Column) -> Column:
    """Trade date of a bar: 10 characters when the fifth is '-', else 11."""
    part = F.when(F.substring(text, 5, 1) == "-", F.substring(text, 1, 10)) \
        .otherwise(F.substring(text, 1, 11))
    return F.coalesce(_try(part, _YEAR_MONTH_DAY, "yyyy-M-d"),
                      _try(part, _DAY_MON_YEAR, "d-MMM-yyyy"),
                      _try(part, _DAY_MONTH_YEAR, "d-M-yyyy"))


def iso_day(text: Column) -> Column:
    """The ISO date yyyy-mm-dd held in the first ten characters of a text."""
    part = F.substring(text, 1, 10)
    return F.when(part.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(part, "yyyy-MM-dd"))
