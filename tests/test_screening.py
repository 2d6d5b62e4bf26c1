"""Screens, summaries, comparison, heatmap, bands and the display report."""


import pytest
from pyspark.sql import functions as F

from equiscan import jobs, schemas
from equiscan.operators import report, screening, summaries

COLS = ["ticker", "sector", "current_price", "market_cap", "pe_ratio", "roe", "debt_to_equity",
        "sales_growth_3yr"]
ROWS = [("AAA.NS", "Tech", 100.0, 2e12, 20.0, 25.0, 0.1, 12.0),
        ("BBB.NS", "Tech", 50.0, 1e12, 30.0, 10.0, 0.5, None),
        ("CCC.NS", "Energy", None, 5e11, 10.0, None, 1.5, 30.0),
        ("DDD.NS", None, 10.0, None, None, 5.0, None, None),
        ("EEE.NS", "tech", 20.0, 1e10, 40.0, 20.0, 2.0, 8.0)]


@pytest.fixture(scope="module")
def stocks(spark):
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} {'string' if c in ('ticker', 'sector') else 'double'}"
                                               for c in COLS))
    full = [F.col(n) if n in COLS else F.lit(None).cast(t).alias(n) for n, t in schemas.STOCK_COLUMNS]
    return df.withColumn("company_name", F.concat(F.lit("Co "), F.col("ticker"))).select(*full).cache()


def test_screen_filters(spark, stocks):
    got = sorted(r.ticker for r in screening.screen_stocks(stocks, sector="TECH", max_pe=30).collect())
    assert got == ["AAA.NS", "BBB.NS"]
    assert screening.screen_stocks(stocks, min_roe=0).count() == 4
    assert screening.screen_stocks(stocks, sector="").count() == 5
    assert len(screening.screen_stocks(stocks).columns) == 23


def test_sort_orders(spark, stocks):
    asc = [r.ticker for r in screening.sort_stocks(stocks, "market_cap", "DESC").collect()]
    assert asc == ["EEE.NS", "CCC.NS", "BBB.NS", "AAA.NS", "DDD.NS"]
    desc = screening.sort_stocks(stocks).collect()
    assert [r.ticker for r in desc] == ["AAA.NS", "BBB.NS", "CCC.NS", "EEE.NS", "DDD.NS"]
    assert [r.position for r in desc] == [1, 2, 3, 4, 5]
    assert [r.ticker for r in screening.sort_stocks(stocks, "nope").collect()] == sorted(r[0] for r in ROWS)


def test_positions_are_contiguous_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select(F.format_string("T%05d", "id").alias("ticker"),
                                                      (F.col("id") % 97).cast("double").alias("v"))
    rows = screening.number_rows(df, [F.col("v").desc(), F.col("ticker")]).collect()
    assert [r.position for r in rows] == list(range(1, 5001))
    assert [(r.v, r.ticker) for r in rows] == sorted(((r.v, r.ticker) for r in rows), key=lambda x: (-x[0], x[1]))


def test_summaries(spark, stocks):
    m = summaries.market_summary(stocks).collect()[0]
    assert (m.total_companies, m.sectors_covered, m.avg_pe_ratio, m.avg_roe, m.total_market_cap_cr) == \
        (4, 2, 30.0, 15.0, 301000.0)
    stats = [(r.sector, r.stock_count, r.avg_pe, r.total_market_cap_cr, r.position)
             for r in summaries.sector_stats(stocks).collect()]
    assert stats == [("Tech", 2, 25.0, 300000.0, 1), ("Energy", 1, 10.0, 50000.0, 2), ("tech", 1, 40.0, 1000.0, 3)]
    assert summaries.top_grower(stocks).collect()[0].ticker == "CCC.NS"
    assert summaries.most_leveraged(stocks).collect()[0].ticker == "EEE.NS"
    o = summaries.market_overview(stocks).collect()[0]
    assert o.top_grower.ticker == "CCC.NS" and o.most_leveraged.ticker == "EEE.NS"
    assert [s.sector for s in o.sector_breakdown] == ["Tech", "Energy", "tech"]
    q = {r.sector: (r.n, r.p25, r.p50, r.p75) for r in summaries.sector_pe_quantiles_approx(stocks).collect()}
    assert q["Tech"] == (2, 20.0, 20.0, 30.0)


def test_compare(spark, stocks):
    wanted = screening.parse_ticker_list(spark, " aaa.ns,ZZZ.NS,AAA.NS")
    rows = screening.compare_stocks(stocks, wanted, ["pe_ratio", "nope"]).collect()
    assert [(r.ticker, r.position, r.found, r.pe_ratio, r.nope) for r in rows] == \
        [("AAA.NS", 1, True, 20.0, None), ("ZZZ.NS", 2, False, None, None)]
    m = screening.compare_matrix(stocks, wanted).collect()
    assert len(m) == 16 and m[0].metric == "current_price" and m[0].label == "AAA"
    cap = [r for r in m if r.metric == "market_cap_cr" and r.ticker == "AAA.NS"][0]
    assert cap.value == 200000.0


def test_heatmap_and_bands(spark, stocks):
    got = {r.ticker: (r.red, r.green, r.blue) for r in screening.heatmap_scores(stocks, "pe_ratio").collect()}
    assert got["AAA.NS"] == (105, 138, 129)
    assert got["CCC.NS"] == got["DDD.NS"] == (38, 166, 154)
    assert got["EEE.NS"] == (239, 83, 80)
    allm = screening.heatmap_all_metrics(stocks).collect()
    assert len(allm) == 25 and all(0 <= r.score <= 1 for r in allm)
    bands = {r.ticker: r.debt_to_equity_band for r in screening.rate_metrics(stocks).collect()}
    assert bands == {"AAA.NS": "positive", "BBB.NS": "mid", "CCC.NS": "negative", "DDD.NS": "neutral",
                     "EEE.NS": "negative"}
    with pytest.raises(ValueError):
        screening.heatmap_scores(stocks, "sector")


def test_get_stock(spark, stocks):
    assert screening.get_stock(stocks, "aaa.ns").count() == 1
    assert screening.get_stock(stocks, "AAA").count() == 0


def test_report_formatting(spark):
    rows = [("A.NS", "A", "Tech", 123456.789, 1.5e15, 1234.5, 12.25, 0.05, 12.25, 1.005, -3.0),
            ("B.NS", "B", None, None, 0.0, None, None, None, None, None, 1234567.0),
            ("C.NS", "C", "X", 2.675, 5e11, 7.0, -1.25, 10.0, 0.04, 0.125, 0.1),
            ("D.NS", "D", "X", 1.0, 9.999e9, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "ticker string, company_name string, sector string, current_price double, "
                                     "market_cap double, pe_ratio double, ev_ebitda double, price_to_book double, "
                                     "roe double, debt_to_equity double, eps double")
    got = {r.ticker: tuple(r)[2:] for r in report.export_report(df).collect()}
    assert got["A.NS"] == ("Tech", "₹1,23,456.79", "₹1500.0L", "1,234.5", "12.3x", "0.1x", "12.3%", "1.00", "-3")
    assert got["B.NS"] == ("—", "—", "—", "—", "—", "—", "—", "—", "12,34,567")
    assert got["C.NS"] == ("X", "₹2.67", "₹50.0K", "7", "-1.3x", "10.0x", "0.0%", "0.13", "0.1")
    assert got["D.NS"][2] == "₹1000"


def test_positions_count_up_on_many_rows(spark):
    from pyspark.sql import functions as F

    rows = spark.range(0, 150_000, 1, 40).select(
        F.concat(F.lit("T"), "id").alias("ticker"), F.rand(5).alias("market_cap"), F.repeat(F.lit("x"), 20).alias("name"))
    got = screening.number_rows(rows, screening.sort_order()).agg(
        F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (150_000, 150_000, 1, 150_000)


def test_requested_tickers_lose_every_kind_of_space(spark):
    asked = spark.createDataFrame([("a.ns\u00a0", 1), (" A.NS", 2), ("b.ns", 3)], "ticker string, order int")
    assert [tuple(r) for r in screening.request_tickers(asked).orderBy("position").collect()] == [("A.NS", 1), ("B.NS", 2)]


def test_report_survives_its_csv(spark, scratch):
    from equiscan.operators import report

    rows = spark.createDataFrame([(1, 'Line\nbreak "quoted"', "Energy "), (2, " x, y", None)],
                                 "position int, name string, sector string")
    report.write_report_csv(rows, f"{scratch}/report")
    back = report.read_report_csv(spark, f"{scratch}/report", rows.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_jobs_pass_their_parameters_on(spark, sf001):
    stocks = jobs.screen_and_sort(spark, sf001).collect()
    cheap = jobs.screen_and_sort(spark, sf001, sort_by="roe", order="asc", max_pe=20).collect()
    want = sorted(((r.roe is None, r.roe or 0, r.ticker) for r in stocks if r.pe_ratio is not None and r.pe_ratio <= 20))
    assert [r.ticker for r in cheap] == [x[2] for x in want]
    assert {r.ticker for r in jobs.screen_stocks(spark, sf001, max_pe=20).collect()} == {r.ticker for r in cheap}
    assert {r.position for r in jobs.screen_export(spark, sf001, max_pe=20).collect()} == set(range(1, len(cheap) + 1))
    first, second = stocks[1].ticker, stocks[0].ticker
    compared = jobs.compare_stocks(spark, sf001, f" {first.lower()}, {second},{first}").collect()
    assert {r.ticker for r in compared} == {first, second}


def test_sorted_queries_leave_nothing_cached(spark, sf001):
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    rows = jobs.sort_stocks(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached


def test_compare_takes_a_list_of_metrics(spark, sf001):
    known = jobs.get_stock(spark, sf001).first()
    rows = jobs.compare_stocks(spark, sf001, f" {known.ticker.lower()} ,NONE", "roe, no_such, sector").collect()
    assert rows[0].asDict() == {"ticker": known.ticker, "position": 1, "found": True, "roe": known.roe, "no_such": None,
                                "sector": known.sector}
    assert tuple(rows[1]) == ("NONE", 2, False, None, None, None)
