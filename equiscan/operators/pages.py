"""Company pages: pick one usable page per fetch and derive valuation from it.

The page is parsed once per selected page in an Arrow-batched Python pass (the
only Python on the data path). Everything after that - label cleaning, the
right-most filled statement cell and the valuation ratios - is array
expressions inside the row, so a page never needs a second shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.functions.cache import cached
from equiscan.functions.numbers import PLAIN_DECIMAL, r2, strip_space
from equiscan.functions.text import to_ticker
from equiscan.operators.html_parse import page_figures
from equiscan.schemas import FUNDAMENTALS_HISTORY, PAGE_FIELDS
from equiscan.session import ship_package

VIEW_PRIORITY = {"consolidated": 0, "standalone": 1}
USABLE_MARKER = "top-ratios"

PARSED_SCHEMA = ("symbol string, fetched_at timestamp_ntz, page_view string, "
                 "ratios array<struct<name:string,number:string>>, "
                 "rows array<struct<section:string,cells:array<string>>>")

_ARROW_SCHEMA = pa.schema([
    ("symbol", pa.string()), ("fetched_at", pa.timestamp("us")), ("page_view", pa.string()),
    ("ratios", pa.list_(pa.struct([("name", pa.string()), ("number", pa.string())]))),
    ("rows", pa.list_(pa.struct([("section", pa.string()), ("cells", pa.list_(pa.string()))]))),
])

# Texts that mean "no figure" in a page cell.
EMPTY_MARKS = ["", "-", "—"]


def select_pages(raw_pages: DataFrame) -> DataFrame:
    """One usable page per fetch: status 200 and the ratio list present, consolidated first."""
    prio = F.when(F.col("page_view") == "consolidated", 0).when(F.col("page_view") == "standalone", 1)
    usable = raw_pages.filter((F.col("status") == 200) & F.col("html").contains(USABLE_MARKER)
                              & prio.isNotNull()).withColumn("prio", prio)
    # An explicit hash partitioning on the fetch key serves the grouping below
    # (no second exchange) and keeps its partition count: adaptive execution
    # would otherwise merge the small shuffle into one task, and the page
    # parser that follows is CPU-bound Python.
    parts = int(raw_pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    usable = usable.repartition(parts, "symbol", "fetched_at")
    best = usable.groupBy("symbol", "fetched_at").agg(
        F.min_by(F.struct("page_view", "html"), F.col("prio")).alias("p"))
    return best.select("symbol", "fetched_at", "p.page_view", "p.html")


def _parse_batches(batches):
    for batch in batches:
        cols = batch.to_pydict()
        ratios, rows = [], []
        for html in cols["html"]:
            r, s = page_figures(html)
            ratios.append(r)
            rows.append(s)
        yield pa.RecordBatch.from_pydict(
            {"symbol": cols["symbol"], "fetched_at": cols["fetched_at"],
             "page_view": cols["page_view"], "ratios": ratios, "rows": rows},
            schema=_ARROW_SCHEMA)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Raw ratio items and statement rows of each selected page."""
    ship_package(pages.sparkSession)
    return pages.select("symbol", "fetched_at", "page_view", "html") \
        .mapInArrow(_parse_batches, PARSED_SCHEMA)


def _last_per_key(arr: Column, key) -> Column:
    """Keep the last element of each key, in the original order (``arr`` should be a column)."""
    return F.filter(arr, lambda x, i: F.size(F.filter(
        F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))), lambda y: key(y) == key(x))) == 0)


def page_number(text: Column) -> Column:
    """A headline figure: commas, '%' and '₹' dropped; anything but a plain decimal is NULL."""
    t = strip_space(F.regexp_replace(text, "[,%₹]", ""))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def _items(parsed: DataFrame, keep: tuple = ()) -> DataFrame:
    """Cleaned ``ratio_items`` (label, value) and ``statement_items`` (section, label, cells).

    Each is de-duplicated on its key keeping the last occurrence. The steps are
    separate projections so that no large array expression is repeated.
    """
    first, second = _item_stages(tuple(keep))
    return parsed.select(*first).select(*second)


@cached
def _item_stages(keep: tuple) -> tuple[list, list]:
    first = [
        "symbol", "fetched_at", *keep,
        F.transform("ratios", lambda r: F.struct(
            strip_space(F.substring_index(r["name"], "#", 1)).alias("label"),
            page_number(r["number"]).alias("value"))).alias("ratio_items"),
        F.transform("rows", lambda r: F.struct(
            r["section"].alias("section"),
            F.try_element_at(r["cells"], F.lit(1)).alias("label"),
            F.slice(r["cells"], 2, F.greatest(F.size(r["cells"]), F.lit(1))).alias("cells")))
        .alias("statement_items")]
    second = [
        "symbol", "fetched_at", *keep,
        _last_per_key(F.col("ratio_items"), lambda x: x["label"]).alias("ratio_items"),
        _last_per_key(F.col("statement_items"), lambda x: F.struct(x["section"], x["label"]))
        .alias("statement_items")]
    return first, second


def extract_top_ratios(parsed: DataFrame) -> DataFrame:
    return _items(parsed).select("symbol", "fetched_at", F.inline("ratio_items"))


def extract_statements(parsed: DataFrame) -> DataFrame:
    return _items(parsed).select("symbol", "fetched_at", F.inline("statement_items"))


def _clean_cell(c: Column) -> Column:
    return strip_space(F.regexp_replace(c, "[,%]", ""))


def _deciding_cell(items: Column, section: str, label: str) -> Column:
    """The right-most cell of a row that is not empty or a dash (NULL when none)."""
    row = F.try_element_at(F.filter(items, lambda x: (x["section"] == section) & (x["label"] == label)),
                           F.lit(-1))
    filled = F.filter(F.reverse(row["cells"]), lambda c: ~_clean_cell(c).isin(*EMPTY_MARKS))
    return F.try_element_at(filled, F.lit(1))


def _cell_value(cell: Column) -> Column:
    t = _clean_cell(cell)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


# Statement line items: (output, section, row label).
STATEMENT_ITEMS = [
    ("borrowings_plus", "balance-sheet", "Borrowings+"),
    ("borrowings_plain", "balance-sheet", "Borrowings"),
    ("equity_capital", "balance-sheet", "Equity Capital"),
    ("reserves", "balance-sheet", "Reserves"),
    ("investments", "balance-sheet", "Investments"),
    ("operating_profit", "profit-loss", "Operating Profit"),
    ("opm", "profit-loss", "OPM %"),
]
LATEST_COLUMNS = ["borrowings", "equity_capital", "reserves", "investments", "operating_profit", "opm"]

# Headline ratios: (output, label).
RATIO_LABELS = [("stock_pe", "Stock P/E"), ("current_price", "Current Price"), ("book_value", "Book Value"),
                ("market_cap", "Market Cap"), ("roe", "ROE"), ("roce", "ROCE"),
                ("dividend_yield", "Dividend Yield")]


def _with_statement_values(items: DataFrame, keep: list[str]) -> DataFrame:
    """The six latest line items, computed in steps: deciding cells first, then values."""
    first, second = _statement_stages(tuple(keep))
    return items.select(*first).select(*second)


@cached
def _statement_stages(keep: tuple) -> tuple[list, list]:
    first = ["symbol", "fetched_at", *keep, *[
        _deciding_cell(F.col("statement_items"), sec, label).alias(f"{name}_cell")
        for name, sec, label in STATEMENT_ITEMS]]
    values = {name: _cell_value(F.col(f"{name}_cell")) for name, _, _ in STATEMENT_ITEMS}
    values["borrowings"] = F.when(F.col("borrowings_plus_cell").isNotNull(), values["borrowings_plus"]) \
        .otherwise(values["borrowings_plain"])
    second = ["symbol", "fetched_at", *keep, *[values[c].alias(c) for c in LATEST_COLUMNS]]
    return first, second


def latest_statement_values(parsed: DataFrame) -> DataFrame:
    return _with_statement_values(_items(parsed), [])


def _ratio(items: Column, label: str) -> Column:
    return F.try_element_at(F.filter(items, lambda x: x["label"] == label), F.lit(-1))["value"]


def derive_valuation(parsed: DataFrame, keep: tuple = ()) -> DataFrame:
    """Valuation and return ratios of each selected page (plus ``keep`` columns)."""
    keep = tuple(keep)
    ratio_cols, raw_cols, final_cols = _valuation_stages(keep)
    ratios = _items(parsed, keep).select(*ratio_cols)
    v = _with_statement_values(ratios, [*keep, *[n for n, _ in RATIO_LABELS]])
    return v.select(*raw_cols).select(*final_cols)


@cached
def _valuation_stages(keep: tuple) -> tuple[list, list, list]:
    ratio_cols = ["symbol", "fetched_at", *keep, "statement_items", *[
        _ratio(F.col("ratio_items"), label).alias(name) for name, label in RATIO_LABELS]]
    price, book, cap = F.col("current_price"), F.col("book_value"), F.col("market_cap")
    borrow, op = F.col("borrowings"), F.col("operating_profit")
    equity = F.col("equity_capital") + F.col("reserves")
    raw_cols = [
        "symbol", "fetched_at", *keep,
        F.col("stock_pe").alias("pe_ratio"),
        F.when(price.isNotNull() & book.isNotNull() & (price != 0) & (book != 0), price / book)
        .alias("pb_raw"),
        F.when(cap.isNotNull() & borrow.isNotNull() & (op > 0),
               (cap + borrow - F.coalesce(F.col("investments"), F.lit(0.0))) / op).alias("ev_raw"),
        "roe", "roce", "opm", "dividend_yield", book.alias("book_value_per_share"),
        F.when(borrow.isNotNull() & equity.isNotNull() & (equity > 0), borrow / equity).alias("de_raw")]
    out = {"price_to_book": r2(F.col("pb_raw")), "ev_ebitda": r2(F.col("ev_raw")),
           "debt_to_equity": r2(F.col("de_raw"))}
    final_cols = ["symbol", "fetched_at", *keep, *[out.get(n, F.col(n)).alias(n) for n in PAGE_FIELDS]]
    return ratio_cols, raw_cols, final_cols


# Columns of the yearly figures: (output, section, row label).
YEARLY_ROWS = [
    ("sales", "profit-loss", "Sales+"), ("revenue", "profit-loss", "Revenue+"),
    ("net_profit", "profit-loss", "Net Profit+"), ("ebitda", "profit-loss", "Operating Profit"),
    ("eps", "profit-loss", "EPS in Rs"), ("opm", "profit-loss", "OPM %"),
    ("borrowings_plus", "balance-sheet", "Borrowings+"), ("borrowings", "balance-sheet", "Borrowings"),
    ("equity_capital", "balance-sheet", "Equity Capital"), ("reserves", "balance-sheet", "Reserves"),
]
# A column heading that names a fiscal year, e.g. "Mar 2025".
FISCAL_YEAR = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}$"


def fundamentals_by_year(parsed: DataFrame) -> DataFrame:
    """One ``fundamentals_history`` row per ticker and fiscal year, with the ``fetched_at`` it is from.

    Both statements carry a row without a label that holds the column headings.
    A figure is the cell of its row under the year's heading. The whole row comes
    from the latest page that names the year; of repeated headings the right-most
    one counts.
    """
    df = _items(parsed)
    for cols in _yearly_stages():
        df = df.select(*cols)
    latest = df.filter("fiscal_year IS NOT NULL").groupBy("ticker", "fiscal_year").agg(
        F.max_by(F.struct(*[c for c in df.columns if c not in ("ticker", "fiscal_year", "column")]),
                 F.struct("fetched_at", "column")).alias("y"))
    return latest.select("ticker", "fiscal_year", *[
        F.col(f"y.{c}") for c in [*FUNDAMENTALS_HISTORY.names[2:], "fetched_at"]])


@cached
def _yearly_stages() -> list[list]:
    def cells(section: str, label: str) -> Column:
        found = F.filter("statement_items", lambda x: (x["section"] == section) & (x["label"] == label))
        return F.try_element_at(found, F.lit(-1))["cells"]

    names = [name for name, _, _ in YEARLY_ROWS]
    rows = ["symbol", "fetched_at", cells("profit-loss", "").alias("headings"), cells("balance-sheet", "").alias("dates"),
            *[cells(section, label).alias(name) for name, section, label in YEARLY_ROWS]]
    years = ["symbol", "fetched_at", "dates", *names, F.posexplode("headings").alias("column", "fiscal_year")]
    # The same heading in the other statement, again the right-most one; its cells start at 1.
    from_right = F.array_position(F.reverse("dates"), F.col("fiscal_year"))
    place = {"profit-loss": F.col("column") + 1,
             "balance-sheet": F.when(from_right > 0, F.size("dates") - from_right + 1).cast("int")}
    at_year = [to_ticker(F.col("symbol")).alias("ticker"), "fetched_at", "column",
               F.when(F.col("fiscal_year").rlike(FISCAL_YEAR), F.col("fiscal_year")).alias("fiscal_year"),
               *[F.try_element_at(F.col(name), place[section]).alias(name) for name, section, _ in YEARLY_ROWS]]

    def either(first: str, second: str) -> Column:
        blank = F.coalesce(_clean_cell(F.col(first)).isin(*EMPTY_MARKS), F.lit(True))
        return F.when(blank, F.col(second)).otherwise(F.col(first))

    texts = {"revenue": either("sales", "revenue"), "borrowings": either("borrowings_plus", "borrowings")}
    kept = ["revenue", "net_profit", "ebitda", "eps", "opm", "borrowings", "equity_capital", "reserves"]
    values = ["ticker", "fetched_at", "column", "fiscal_year",
              *[_cell_value(texts.get(name, F.col(name))).alias(name) for name in kept]]
    equity = F.col("equity_capital") + F.col("reserves")
    unknown = F.lit(None).cast("double")
    final = ["ticker", "fetched_at", "column", "fiscal_year", "revenue", "net_profit", "ebitda", "eps",
             unknown.alias("roe"), unknown.alias("roce"),
             r2(F.when(equity > 0, F.col("borrowings") / equity)).alias("debt_to_equity"), "opm",
             r2(F.when(F.col("revenue") != 0, F.col("net_profit") / F.col("revenue") * 100)).alias("npm")]
    return [rows, years, at_year, values, final]


def field_coverage(valuation: DataFrame) -> DataFrame:
    """Names of the page fields found and missing for each page, in field order."""
    flags = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).isNotNull().alias("found"))
                      for n in PAGE_FIELDS])
    return valuation.select(
        "symbol", "fetched_at",
        F.transform(F.filter(flags, lambda x: x["found"]), lambda x: x["name"]).alias("found"),
        F.transform(F.filter(flags, lambda x: ~x["found"]), lambda x: x["name"]).alias("missing"))


# Reference SQL (DuckDB dialect) over the landed tables, used to test ``select_pages``.
SELECT_PAGES_SQL = """
SELECT symbol, fetched_at, arg_min(page_view, prio) AS page_view, arg_min(html, prio) AS html
FROM (
  SELECT DISTINCT symbol, fetched_at, page_view, html,
         CASE page_view WHEN 'consolidated' THEN 0 ELSE 1 END AS prio
  FROM raw_pages
  WHERE status = 200 AND contains(html, 'top-ratios') AND page_view IN ('consolidated', 'standalone'))
GROUP BY symbol, fetched_at
"""
