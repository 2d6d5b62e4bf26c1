"""Company pages: page choice, ratio and statement extraction, valuation."""

import datetime as dt

from equiscan.operators import pages

T0 = dt.datetime(2026, 1, 5, 10, 0)

# A made-up company page in the documented layout.
PAGE = """<ul id="top-ratios">
  <li><span class="name">Market Cap</span><span class="number">10,000</span></li>
  <li><span class="name">Current Price</span><span class="number">1,500</span></li>
  <li><span class="name">Book Value</span><span class="number">300</span></li>
  <li><span class="name">Stock P/E</span><span class="number">25</span></li>
  <li><span class="name">ROE #note</span><span class="number">21.5</span></li>
  <li><span class="name">ROCE</span><span class="number">24</span></li>
  <li><span class="name">Dividend Yield</span><span class="number"></span></li>
</ul>
<section id="balance-sheet"><table>
  <tr><td>Equity Capital</td><td>100</td><td>100</td></tr>
  <tr><td>Reserves</td><td>800</td><td>900</td></tr>
  <tr><td>Borrowings&nbsp;<span>+</span></td><td>500</td><td></td></tr>
  <tr><td>Investments</td><td>1,200</td><td>1,500</td></tr>
</table></section>
<section id="profit-loss"><table>
  <tr><td>Operating Profit</td><td>700</td><td>750</td></tr>
  <tr><td>OPM %</td><td>17%</td><td>18%</td></tr>
</table></section>"""

# An older layout: only span.value, a repeated label, a bank without operating profit.
OLD_PAGE = """<div><ul id="top-ratios">
  <li><span class="name">ROE</span><span class="nowrap value">5 %</span></li>
  <li><span class="name">ROE</span><span class="nowrap value">7 %</span></li>
  <li><span class="name">Current Price</span><span class="value">₹ 1,234.5</span></li>
  <li><span class="name">Book Value</span><span class="value">0</span></li>
  <li><span class="name">No number</span></li>
</ul></div>
<section id="balance-sheet"><table>
  <tr><th></th><th>Mar 2024</th><th>Mar 2025</th></tr>
  <tr><td>Borrowings <span>+</span></td><td>5</td><td>—</td></tr>
  <tr><td>Borrowing</td><td>9</td></tr>
  <tr><td>Equity Capital</td><td>10</td><td>-</td><td></td></tr>
  <tr><td>Reserves</td><td>10</td><td>N/A</td></tr>
  <tr><td>Reserves</td><td>-30</td><td></td></tr>
</table></section>
<section id="profit-loss"><table><tr><td>Financing Profit</td><td>3</td></tr></table></section>"""


def _pages(spark, rows):
    return spark.createDataFrame(rows, "symbol string, fetched_at timestamp_ntz, page_view string, "
                                       "status int, html string")


def _parsed(spark, rows):
    return pages.parse_pages(pages.select_pages(_pages(spark, rows)))


def test_select_pages_prefers_consolidated(spark):
    rows = [("A", T0, "consolidated", 200, PAGE), ("A", T0, "standalone", 200, OLD_PAGE),
            ("B", T0, "consolidated", 500, PAGE), ("B", T0, "standalone", 200, OLD_PAGE),
            ("C", T0, "consolidated", 200, "<html>challenge</html>"), ("C", T0, "standalone", 404, None),
            ("D", T0, "standalone", 200, PAGE), ("D", T0, "standalone", 200, PAGE)]
    got = {r.symbol: r.page_view for r in pages.select_pages(_pages(spark, rows)).collect()}
    assert got == {"A": "consolidated", "B": "standalone", "D": "standalone"}


def test_valuation_of_documented_page(spark):
    v = pages.derive_valuation(_parsed(spark, [("A", T0, "consolidated", 200, PAGE)])).collect()[0]
    assert (v.price_to_book, v.debt_to_equity, v.ev_ebitda, v.pe_ratio, v.roe, v.roce, v.opm,
            v.book_value_per_share, v.dividend_yield) == (5.0, 0.5, 12.0, 25.0, 21.5, 24.0, 18.0, 300.0, None)
    cov = pages.field_coverage(pages.derive_valuation(_parsed(spark, [("A", T0, "consolidated", 200, PAGE)])))
    row = cov.collect()[0]
    assert row.missing == ["dividend_yield"] and len(row.found) == 8


def test_old_layout_and_statement_rules(spark):
    parsed = _parsed(spark, [("B", T0, "standalone", 200, OLD_PAGE)]).cache()
    ratios = {r.label: r.value for r in pages.extract_top_ratios(parsed).collect()}
    assert ratios == {"ROE": 7.0, "Current Price": 1234.5, "Book Value": 0.0}
    stmts = {(r.section, r.label): r.cells for r in pages.extract_statements(parsed).collect()}
    assert stmts[("balance-sheet", "")] == ["Mar 2024", "Mar 2025"]
    assert stmts[("balance-sheet", "Borrowings+")] == ["5", "—"]
    assert stmts[("balance-sheet", "Reserves")] == ["-30", ""]
    latest = pages.latest_statement_values(parsed).collect()[0]
    assert (latest.borrowings, latest.equity_capital, latest.reserves, latest.investments,
            latest.operating_profit, latest.opm) == (5.0, 10.0, -30.0, None, None, None)
    v = pages.derive_valuation(parsed).collect()[0]
    assert (v.roe, v.price_to_book, v.debt_to_equity, v.ev_ebitda) == (7.0, None, None, None)


def test_na_cell_stops_the_scan(spark):
    html = PAGE.replace("<td>1,200</td><td>1,500</td>", "<td>1,200</td><td>N/A</td><td></td>")
    v = pages.latest_statement_values(_parsed(spark, [("A", T0, "consolidated", 200, html)])).collect()[0]
    assert v.investments is None and v.borrowings == 500.0


def test_deeply_nested_page_is_read(spark):
    html = PAGE + "<div>" * 3000
    assert pages.derive_valuation(_parsed(spark, [("A", T0, "consolidated", 200, html)])).first().pe_ratio == 25.0
