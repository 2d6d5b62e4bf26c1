"""Shared helpers for landed feeds: one fetch is one (symbol, fetched_at)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FETCH_KEY = ["symbol", "fetched_at"]


def distinct_fetches(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Collapse re-delivered copies of a fetch to one row.

    Copies are equal in every column, so which one survives does not matter.
    Call this on compact parsed rows rather than on raw payloads, so the
    shuffle moves numbers instead of response bodies.
    """
    return df.dropDuplicates(keys or FETCH_KEY)


def json_object_text(payload: Column) -> Column:
    """Whether a JSON text starts as an object."""
    return payload.rlike(r"^\s*\{")


def json_array_text(payload: Column) -> Column:
    """Whether a JSON text starts as an array."""
    return payload.rlike(r"^\s*\[")


def whole_json(payload: Column) -> Column:
    """The payload as a VARIANT; NULL unless all of the text is one JSON value.

    The parser stops after the first value. So the payload is read as the first
    element of an array with a known second one, which other text would spoil.
    """
    read = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"end"]'))), "$", "array<variant>")
    complete = F.filter(F.array(read), lambda x: (F.size(x) == 2) & (F.try_variant_get(x[1], "$", "string") == "end"))
    return F.try_element_at(complete, F.lit(1))[0]


def whole_json_array(payload: Column, element: str) -> Column:
    """The payload as an array of ``element``; NULL unless all of the text is one JSON array of such elements."""
    wrapped = F.concat(F.lit('{"items":'), payload, F.lit(',"end":true}'))
    return F.from_json(wrapped, f"items array<{element}>, end boolean")["items"]
