"""Column expressions: exact rounding, number reading, dates and grouping."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from equiscan.functions.dates import bar_date, filing_date, iso_day
from equiscan.functions.numbers import decimal_text, r2, scaled_round_half_up
from equiscan.functions.text import indian_grouping, strip_suffix


def _values():
    rnd = random.Random(7)
    vals = [2.675, 1.005, -2.675, 0.125, 0.375, 2.5, -0.005, 1e-9, 123456.785, 0.0, -0.0, 1.115, 8.345]
    vals += [rnd.randint(-10 ** 7, 10 ** 7) / 1000.0 for _ in range(3000)]
    vals += [rnd.randint(-10 ** 6, 10 ** 6) / 200.0 for _ in range(3000)]
    vals += [rnd.uniform(-1e5, 1e5) for _ in range(1000)]
    return vals


def test_r2_matches_exact_binary_rounding(spark):
    vals = _values()
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(r2(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in vals]


def test_r2_keeps_null_and_non_finite(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "x double")
    got = [r[0] for r in df.select(r2(F.col("x"))).collect()]
    assert got[0] is None and got[1] != got[1] and got[2] == float("inf")


def test_scaled_round_half_up_is_exact_and_ties_away(spark):
    vals = [abs(v) for v in _values()]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for digits in (0, 1, 2):
        got = [r[0] for r in df.select(scaled_round_half_up(F.col("x"), digits)).collect()]
        want = [int((Decimal(v) * (10 ** digits)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for v in vals]
        assert got == want


def test_decimal_text(spark):
    texts = ["12", "-1.5", "+3.", ".5", "1e5", "1,000", "", "-", "nan", "Infinity", " 1", "1d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decimal_text(F.col("t"))).collect()]
    assert got == [12.0, -1.5, 3.0, 0.5, None, None, None, None, None, None, None, None]


def test_filing_dates(spark):
    texts = ["31-MAR-2025", "31-Mar-2025", "1-apr-2025", "2025-03-31", "31-03-2025", "31-03-2025 10:00:00",
             "2025-03-31T00:00", "", "   ", None, "31-02-2025", "March 31", "2025/03/31", "31-Sept-2025"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(filing_date(F.col("t"))).collect()]
    d = dt.date
    assert got == [d(2025, 3, 31), d(2025, 3, 31), d(2025, 4, 1), d(2025, 3, 31), d(2025, 3, 31),
                   d(2025, 3, 31), None, None, None, None, None, None, None, None]


def test_bar_dates(spark):
    texts = ["2025-04-01", "2025-04-01T09:15:00+05:30", "01-Apr-2025", "1-Apr-2025", "01-04-2025",
             "01-04-2025 09:15", "2026-02-03T18:30:00.000Z", "", "2025-13-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(bar_date(F.col("t"))).collect()]
    d = dt.date
    assert got == [d(2025, 4, 1), d(2025, 4, 1), d(2025, 4, 1), d(2025, 4, 1), d(2025, 4, 1), None,
                   d(2026, 2, 3), None, None]


def test_iso_day_and_text_helpers(spark):
    df = spark.createDataFrame([("2025-04-01T00:00:00", "AAA.NS", "123456789"),
                                ("2025-4-1", "BBB", "999"), ("garbage", "C.NSX", "1000")], "a string, b string, c string")
    got = df.select(iso_day(F.col("a")), strip_suffix(F.col("b")), indian_grouping(F.col("c"))).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 4, 1), "AAA", "12,34,56,789"), (None, "BBB", "999"),
                                       (None, "C.NSX", "1,000")]
