"""Yearly and quarterly history tables: against plain Python over the landed feeds, and repeated or late loads."""

import datetime as dt
import json
import re

import pytest

from equiscan import jobs
from equiscan.operators import pages


def _number(cell):
    text = (cell or "").replace(",", "").replace("%", "").strip()
    return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text) else None


def _filled(cell):
    return (cell or "").replace(",", "").replace("%", "").strip() not in ("", "-", "—")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fundamentals_match_plain_python(spark, request, which):
    root = request.getfixturevalue(which)
    statements = {}
    for r in jobs.extract_statements(spark, root).collect():
        statements.setdefault((r.fetched_at, r.symbol), {})[r.section, r.label] = r.cells
    want = {}
    for (_, symbol), rows in sorted(statements.items()):
        for column, year in enumerate(rows.get(("profit-loss", ""), [])):
            if not re.fullmatch("(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}", year):
                continue
            dates = rows.get(("balance-sheet", ""), [])

            def cell(section, label):
                places = {"profit-loss": [column], "balance-sheet": [i for i, d in enumerate(dates) if d == year]}[section]
                cells = rows.get((section, label), [])
                return cells[places[-1]] if places and places[-1] < len(cells) else None

            def first(section, a, b):
                return cell(section, a) if _filled(cell(section, a)) else cell(section, b)

            revenue, profit = _number(first("profit-loss", "Sales+", "Revenue+")), _number(cell("profit-loss", "Net Profit+"))
            debt = _number(first("balance-sheet", "Borrowings+", "Borrowings"))
            own = [_number(cell("balance-sheet", x)) for x in ("Equity Capital", "Reserves")]
            equity = sum(own) if None not in own else 0
            want[symbol + ".NS", year] = (
                revenue, profit, _number(cell("profit-loss", "Operating Profit")), _number(cell("profit-loss", "EPS in Rs")),
                None, None, round(debt / equity, 2) if debt is not None and equity > 0 else None,
                _number(cell("profit-loss", "OPM %")),
                round(profit / revenue * 100, 2) if revenue and profit is not None else None)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.fundamentals_history(spark, root).collect()}
    assert got == want and got


def test_years_of_a_page(spark):
    def row(label, *cells, section="profit-loss"):
        return section, [label, *cells]

    rows = [row("", "Mar 2023", "Mar 2024", "TTM", "Mar 2024", "mar 2025", "March 2025"), row("Sales+", "1,000", "1", "1", "-"),
            row("Revenue+", "9", "9", "9", "0"), row("Net Profit+", "x", "2", "3", "4%"),
            row("", "Mar 2024", "Mar 2024", section="balance-sheet"), row("Borrowings+", "1", "", section="balance-sheet"),
            row("Borrowings", "1", "5", section="balance-sheet"), row("Equity Capital", "1", "4", section="balance-sheet"),
            row("Reserves", "1", "-2", section="balance-sheet")]
    parsed = spark.createDataFrame([("A", dt.datetime(2026, 1, 1), "standalone", [], rows)], pages.PARSED_SCHEMA)
    got = {r.fiscal_year: r for r in pages.fundamentals_by_year(parsed).collect()}
    assert sorted(got) == ["Mar 2023", "Mar 2024"]
    assert (got["Mar 2023"].revenue, got["Mar 2023"].net_profit, got["Mar 2023"].debt_to_equity) == (1000.0, None, None)
    later = got["Mar 2024"]
    assert (later.revenue, later.net_profit, later.npm, later.debt_to_equity, later.eps) == (0.0, 4.0, None, 2.5, None)


def _filing(symbol, day, *items):
    payload = json.dumps([{"date": d, "pr_and_prgrp": h, "public_val": p} for d, h, p in items])
    return symbol, dt.datetime(2026, 1, day), payload


OLD = _filing("A", 1, ("31-Mar-2025", "40.5", "59.5"), ("2024-12-31", 41, None), ("bad", 1, 1), ("30-Jun-2024", "-", 1))
NEW = _filing("A", 2, ("31-MAR-2025", 30, "x"), ("31-Mar-2025", "42", "58"), ("31-Mar-2025", "42.0", "1"))


def _rows(df):
    return sorted((r.ticker, r.quarter, r.promoter_holding, r.public_holding) for r in df.collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ownership_matches_normalized_filings(spark, request, which):
    root = request.getfixturevalue(which)
    want = {}
    for r in sorted(jobs.normalize_shareholding(spark, root).collect(), key=lambda r: (r.fetched_at, r.holding, -r.pos)):
        want[r.symbol + ".NS", str(r.date)] = r.holding
    got = {(r.ticker, r.quarter): r.promoter_holding for r in jobs.ownership_history(spark, root).collect()}
    assert got == want and got
