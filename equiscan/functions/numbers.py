"""Number parsing and rounding as column expressions.

All helpers return ``Column`` objects, so they stay inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The textual form of a JSON number, which may carry an exponent.
JSON_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# White space at either end, Unicode aware (no-break space included).
EDGE_SPACE = r"(?U)^\s+|\s+$"

NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def strip_space(c: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def decimal_text(c: Column) -> Column:
    """Read text as a plain decimal number; anything else gives NULL."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def finite(c: Column) -> Column:
    """NULL unless the double is finite."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def r2(x: Column) -> Column:
    """Round to 0.01 on the exact binary value of ``x``; exact ties go to even.

    ``100 * x`` is computed in floating point and its exact rounding error is
    recovered with a Veltkamp split (Dekker's product). The error decides the
    direction whenever the rounded product lands exactly on a half.
    """
    y = x * F.lit(100.0)
    c = x * F.lit(134217729.0)
    h = c - (c - x)
    err = (h * F.lit(100.0) - y) + (x - h) * F.lit(100.0)
    lo = F.floor(y).cast("double")
    on_half = (y - lo) == F.lit(0.5)
    rounded = (F.when(on_half & (err > 0), lo + F.lit(1.0))
               .when(on_half & (err < 0), lo)
               .otherwise(F.rint(y)))
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), x) \
        .otherwise(rounded / F.lit(100.0))




def is_numeric_type(type_name: Column) -> Column:
    return type_name.isin(*NUMERIC_VARIANT_TYPES) | type_name.startswith("DECIMAL")



def scaled_round_half_up(x: Column, digits: int) -> Column:
    """``|x| * 10**digits`` rounded to an integer on the exact binary value, ties away from zero.

    Returns a bigint (the sign is left to the caller), as a display formatter
    needs the digits, not a double.
    """
    a = F.abs(x)
    scale = float(10 ** digits)
    y = a * F.lit(scale)
    c = a * F.lit(134217729.0)
    h = c - (c - a)
    err = (h * F.lit(scale) - y) + (a - h) * F.lit(scale)
    lo = F.floor(y).cast("double")
    on_half = (y - lo) == F.lit(0.5)
    n = (F.when(on_half & (err < 0), lo)
         .when(on_half, lo + F.lit(1.0))
         .otherwise(F.rint(y)))
    return F.when(y < F.lit(9.0e18), n.cast("bigint"))
