"""Exact sector quartiles against SQL and against sorting, with one sector that holds most rows."""

import math
import random

import duckdb
import pytest

from equiscan import jobs
from equiscan.operators import summaries


def _same(a, b):
    return a == b or (a is not None and b is not None and math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exact_quartiles_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    db = duckdb.connect()
    db.execute(f"CREATE VIEW stock_snapshots AS SELECT * FROM read_parquet('{root}/stock_snapshots.parquet')")
    want = {r[0]: r[1:] for r in db.execute(summaries.SECTOR_PE_QUARTILES_SQL).fetchall()}
    got = {r.sector: (r.n, r.p25, r.p50, r.p75) for r in jobs.sector_valuation_bands(spark, root).collect()}
    assert got.keys() == want.keys() and got
    assert all(_same(x, y) for k in want for x, y in zip(got[k], want[k]))


def test_large_sector_repeats_and_odd_values(spark):
    rnd = random.Random(1)
    values = {
        "large": [rnd.lognormvariate(3, 1) for _ in range(60_000)] + [12.5] * 20_000 + [math.nan] * 3000 + [math.inf] * 3000,
        "mostly nan": [1.0, math.nan, math.nan, math.inf], "one": [7.0], "even": [4.0, 3.0, 2.0, 1.0], "none": [None, None],
        "": [5.0, 5.0], None: [1.0]}
    rows = [(s, v) for s, part in values.items() for v in part]
    rnd.shuffle(rows)
    frame = spark.createDataFrame(rows, "sector string, pe_ratio double").repartition(7)
    got = {r.sector: r for r in summaries.sector_valuation_bands(frame).collect()}
    assert got.keys() == values.keys() - {None}
    assert tuple(got.pop("none"))[1:] == (0, *[None] * 7)
    for sector, r in got.items():
        ordered = sorted(values[sector], key=lambda x: (math.isnan(x), x))
        n, errors = len(ordered), []
        for q, exact, approx in ((0.25, r.p25, r.approx_p25), (0.5, r.p50, r.approx_p50), (0.75, r.p75, r.approx_p75)):
            rank = math.ceil(q * n)
            assert _same(exact, ordered[rank - 1]), (sector, q)
            errors.append(min(abs(i - rank) for i, x in enumerate(ordered, 1) if _same(x, approx)))
        assert r.n == n and r.rank_error == max(errors) / n <= max(0.01, 1 / n)
