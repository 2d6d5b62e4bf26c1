"""Exchange quotes: flatten each landed quote into typed snapshot fields.

A quote payload has four sections (``metaData``, ``tradeInfo``, ``priceInfo``
and ``secInfo``). It is parsed once into a VARIANT and every field is read by
path, so a value that is sometimes a number and sometimes text is handled
without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.functions.cache import cached
from equiscan.functions.numbers import is_numeric_type, r2, strip_space
from equiscan.functions.text import to_ticker
from equiscan.operators.fetches import distinct_fetches, json_object_text, whole_json

# Text that reads as a number once white space at the ends is removed.
_NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

QUOTE_FIELDS = ["symbol", "fetched_at", "ticker", "company_name", "sector", "industry",
                "current_price", "day_high", "day_low", "fifty_two_week_high",
                "fifty_two_week_low", "previous_close", "market_cap", "pe_ratio",
                "industry_pe", "eps", "face_value"]


def _at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def numeric_text(text: Column) -> Column:
    t = strip_space(text)
    return F.when(t.rlike(_NUMERIC_TEXT), t.try_cast("double"))


def _number(v: Column) -> Column:
    """A JSON number, or text that reads as one; anything else is NULL."""
    kind = _kind(v)
    return (F.when(is_numeric_type(kind), F.try_variant_get(v, "$", "double"))
            .when(kind == "STRING", numeric_text(_text(v))))


def _filled(v: Column) -> Column:
    """Present, not null, not empty text and not numeric zero."""
    kind = _kind(v)
    return (v.isNotNull() & (kind != "VOID")
            & ~((kind == "STRING") & (_text(v) == ""))
            & ~(is_numeric_type(kind) & (F.try_variant_get(v, "$", "double") == 0)))


def _ratio(v: Column) -> tuple[Column, Column]:
    """(value, is_bad) for an exchange P/E field.

    Missing, null, empty or numeric zero gives NULL; text must read as a number
    (so '0' gives 0.0); other text marks the whole quote as unusable.
    """
    kind = _kind(v)
    filled = _filled(v)
    text_value = numeric_text(_text(v))
    value = F.when(filled & is_numeric_type(kind), F.try_variant_get(v, "$", "double")) \
        .when(filled & (kind == "STRING"), text_value)
    bad = filled & (kind == "STRING") & text_value.isNull()
    return value, bad


# Quote fields read from the payload: (output, JSON path).
_PATHS = [
    ("meta_price", "$.metaData.lastPrice"), ("trade_price", "$.tradeInfo.lastPrice"),
    ("pe_v", "$.secInfo.pdSymbolPe"), ("ipe_v", "$.secInfo.pdSectorPe"),
    ("name_v", "$.metaData.companyName"), ("sector_v", "$.secInfo.sector"),
    ("industry_v", "$.secInfo.basicIndustry"), ("day_high", "$.metaData.dayHigh"),
    ("day_low", "$.metaData.dayLow"), ("fifty_two_week_high", "$.priceInfo.yearHigh"),
    ("fifty_two_week_low", "$.priceInfo.yearLow"), ("previous_close", "$.metaData.previousClose"),
    ("market_cap", "$.tradeInfo.totalMarketCap"), ("face_value", "$.tradeInfo.faceValue"),
]
_PLAIN_NUMBERS = ["day_high", "day_low", "fifty_two_week_high", "fifty_two_week_low", "previous_close",
                  "market_cap", "face_value"]


@cached
def _quote_stages() -> tuple[list, list, list]:
    parsed = ["symbol", "fetched_at", "payload", whole_json(F.col("payload")).alias("v")]
    fields = ["symbol", "fetched_at", "payload", "v",
              *[_at(F.col("v"), path).alias(name) for name, path in _PATHS]]
    pe, pe_bad = _ratio(F.col("pe_v"))
    ipe, ipe_bad = _ratio(F.col("ipe_v"))
    meta = F.col("meta_price")
    price = F.when(_filled(meta), _number(meta)).otherwise(_number(F.col("trade_price")))
    name = F.col("name_v")
    reason = (F.when(F.col("payload").isNull(), "no_payload")
              .when(F.col("v").isNull(), "bad_json")
              .when(~json_object_text(F.col("payload")), "not_object")
              .when(pe_bad | ipe_bad, "bad_pe"))
    out = [
        "symbol", "fetched_at",
        reason.alias("reason"),
        to_ticker(F.col("symbol")).alias("ticker"),
        F.coalesce(F.when(_kind(name) == "STRING", _text(name)), F.col("symbol")).alias("company_name"),
        _text(F.col("sector_v")).alias("sector"),
        _text(F.col("industry_v")).alias("industry"),
        price.alias("current_price"),
        *[_number(F.col(n)).alias(n) for n in _PLAIN_NUMBERS],
        pe.alias("pe_ratio"),
        ipe.alias("industry_pe")]
    return parsed, fields, out


@cached
def _eps_column() -> Column:
    return eps_expr(F.col("current_price"), F.col("pe_ratio"))


def parse_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Every landed quote row with its typed fields and a reject reason (NULL when usable).

    The payload is parsed once; the fields are pulled out as variants in one
    projection and typed in the next.
    """
    parsed, fields, out = _quote_stages()
    df = raw_quotes.select(*parsed).select(*fields).select(*out)
    return df.withColumn("eps", _eps_column())


def eps_expr(price: Column, pe: Column) -> Column:
    """EPS = r2(price / P/E) when both are non-NULL and non-zero."""
    return F.when(price.isNotNull() & pe.isNotNull() & (price != 0) & (pe != 0), r2(price / pe))


def normalize_quotes(raw_quotes: DataFrame) -> DataFrame:
    """One typed row per distinct usable quote fetch."""
    # De-duplicate before filtering: a filter on the parsed reason would be pushed
    # below the projection and parse each payload twice.
    parsed = distinct_fetches(parse_quotes(raw_quotes).drop("payload", "v"))
    return parsed.filter(F.col("reason").isNull()).select(*QUOTE_FIELDS)


def quote_rejects(raw_quotes: DataFrame) -> DataFrame:
    """One row per distinct quote fetch that cannot update a snapshot, with the reason."""
    parsed = distinct_fetches(parse_quotes(raw_quotes).select("symbol", "fetched_at", "reason"))
    return parsed.filter(F.col("reason").isNotNull())


def derive_eps(quotes: DataFrame) -> DataFrame:
    """Price, P/E and EPS of each accepted quote."""
    return quotes.select("symbol", "fetched_at", "current_price", "pe_ratio", "eps")
