"""Display report of snapshots: crore scaling, lakh/thousand abbreviations, Indian grouping.

Formatting runs in two projections: the first rounds every figure to an
integer count of its last shown digit, the second turns those integers into
text. Keeping the steps apart keeps each generated expression small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.functions.cache import cached
from equiscan.functions.numbers import scaled_round_half_up
from equiscan.functions.text import indian_grouping

DASH = "—"
RUPEE = "₹"
CRORE = 1e7
LAKH = 1e5
REPORT_COLUMNS = ["ticker", "company_name", "sector", "price", "market_cap_cr", "pe", "ev_ebitda",
                  "price_to_book", "roe", "debt_to_equity", "eps"]

# (output, source column, decimals, drop trailing zeros and group digits, prefix, suffix)
_FIGURES = [
    ("price", "current_price", 2, True, RUPEE, ""),
    ("pe", "pe_ratio", 2, True, "", ""),
    ("ev_ebitda", "ev_ebitda", 1, False, "", "x"),
    ("price_to_book", "price_to_book", 1, False, "", "x"),
    ("roe", "roe", 1, False, "", "%"),
    ("debt_to_equity", "debt_to_equity", 2, False, "", ""),
    ("eps", "eps", 2, True, "", ""),
]


def digits_text(n: Column, negative: Column, digits: int, display: bool = False) -> Column:
    """Text of ``n / 10**digits`` for a non-negative integer ``n``.

    ``display`` drops trailing fraction zeros and groups the whole part the
    Indian way (12,34,56,789).
    """
    s = n.cast("string")
    padded = F.when(F.length(s) <= digits, F.lpad(s, digits + 1, "0")).otherwise(s) if digits else s
    size = F.length(padded)
    whole = F.substring(padded, F.lit(1), size - F.lit(digits)) if digits else padded
    if display:
        whole = indian_grouping(whole)
    text = whole
    if digits:
        frac = F.substring(padded, size - F.lit(digits - 1), F.lit(digits))
        if display:
            frac = F.regexp_replace(frac, "0+$", "")
            text = F.when(frac == "", whole).otherwise(F.concat(whole, F.lit("."), frac))
        else:
            text = F.concat(whole, F.lit("."), frac)
    return F.when(n.isNotNull(), F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), text))


def render(df: DataFrame, keep: tuple = ()) -> DataFrame:
    """The report columns (plus ``keep``) of snapshot rows."""
    first, second = _render_stages(tuple(keep))
    return df.select(*first).select(*second)


@cached
def _render_stages(keep: tuple) -> tuple[list, list]:
    v = F.col("market_cap") / F.lit(CRORE)
    cap_n = (F.when(v >= LAKH, scaled_round_half_up(v / F.lit(LAKH), 1))
             .when(v >= 1000, scaled_round_half_up(v / F.lit(1000.0), 1))
             .otherwise(scaled_round_half_up(v, 0)))
    cap_unit = F.when(v >= LAKH, "L").when(v >= 1000, "K").otherwise("")
    first = [
        "ticker", "company_name", "sector", *keep,
        *[scaled_round_half_up(F.col(src), d).alias(f"{out}_n") for out, src, d, _, _, _ in _FIGURES],
        *[(F.col(src) < 0).alias(f"{out}_neg") for out, src, _, _, _, _ in _FIGURES],
        cap_n.alias("cap_n"), cap_unit.alias("cap_unit"), (v < 0).alias("cap_neg"),
        (F.col("market_cap").isNull() | (F.col("market_cap") == 0)).alias("cap_none")]
    texts = []
    for out, _, d, display, prefix, suffix in _FIGURES:
        t = digits_text(F.col(f"{out}_n"), F.col(f"{out}_neg"), d, display)
        texts.append(F.coalesce(F.concat(F.lit(prefix), t, F.lit(suffix)), F.lit(DASH)).alias(out))
    cap_digits = F.when(F.col("cap_unit") == "", digits_text(F.col("cap_n"), F.col("cap_neg"), 0)) \
        .otherwise(F.concat(digits_text(F.col("cap_n"), F.col("cap_neg"), 1), F.col("cap_unit")))
    cap = F.when(F.col("cap_none"), F.lit(DASH)).otherwise(
        F.coalesce(F.concat(F.lit(RUPEE), cap_digits), F.lit(DASH)))
    out_cols = {"market_cap_cr": cap.alias("market_cap_cr")}
    for (out, *_), t in zip(_FIGURES, texts):
        out_cols[out] = t
    second = ["ticker", "company_name", F.coalesce(F.col("sector"), F.lit(DASH)).alias("sector"),
              *[out_cols[c] for c in REPORT_COLUMNS[3:]], *keep]
    return first, second


def export_report(stocks: DataFrame) -> DataFrame:
    """One display row per snapshot."""
    return render(stocks)


# Quotes double inside quotes, and white space at the ends of a value belongs to it.
_CSV = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False}


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write report rows as CSV with a header, UTF-8, in ``position`` order.

    A global sort feeds the writer, so part files follow position order.
    """
    report.orderBy("position").write.mode("errorifexists") \
        .options(**_CSV).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of a written report, each value as it was."""
    # Only a field without quotes is null; the mark for it must be a text that no field has.
    return spark.read.options(**_CSV, multiLine=True, nullValue="\0").schema(schema).csv(path)
