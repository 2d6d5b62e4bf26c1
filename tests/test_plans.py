"""Plan checks: Python runs only in the page reader, filters reach the scan, pruning applies."""

import re

import pytest

from equiscan import jobs
from equiscan.operators import bars, screening
from equiscan.plans import refresh
from equiscan.plans.store import Store
from equiscan.sources import read_landed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
PAGE_JOBS = {"extract_top_ratios", "extract_statements", "latest_statement_values", "derive_valuation",
             "field_coverage", "merge_sources"}
READ_ONLY_JOBS = ["normalize_quotes", "derive_eps", "normalize_results", "normalize_shareholding",
                  "normalize_bars", "bar_quality", "select_pages", "yoy_growth", "promoter_change",
                  "feed_bundles", "feed_coverage", "missing_history", "load_report", "bar_conflicts",
                  "snapshot_changes", "tracked_requests", "screen_stocks", "sort_stocks", "rate_metrics",
                  "heatmap_scores", "heatmap_all_metrics", "export_report", "compare_stocks", "compare_matrix",
                  "market_summary", "sector_stats", "market_overview", "sector_pe_quantiles_approx",
                  *sorted(PAGE_JOBS)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_python_only_in_page_reader(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    has_python = any(node in plan for node in PYTHON_NODES)
    assert has_python == (name in PAGE_JOBS)


def test_screen_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = screening.screen_stocks(read_landed(spark, sf001, "stock_snapshots"), min_pe=10, max_pe=30, min_roe=5)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(pe_ratio), GreaterThanOrEqual(pe_ratio,10.0)" in plan
    assert "LessThanOrEqual(pe_ratio,30.0)" in plan and "GreaterThanOrEqual(roe,5.0)" in plan


def test_column_pruning_at_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(jobs.market_summary(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<sector:string,current_price:double,market_cap:double,pe_ratio:double," \
           "roe:double,roce:double>" in scan


def test_price_windows_skip_the_folders_of_earlier_months(spark, sf001, scratch):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    store = Store(spark, f"{scratch}/months")
    store.append_price_history(bars.import_bar_history(read_landed(spark, sf001, "bar_history")))
    history = store.price_history(with_month=True)
    for df in (bars.price_window(history, ["X.NS"], "1mo"), bars.period_trend(history, "1mo"),
               bars.trend_all_periods(history)):
        assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ >= \d", _plan(df))


def test_appending_searches_only_the_months_of_the_new_bars(spark, sf001, scratch):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    store = Store(spark, f"{scratch}/appending")
    imported = bars.import_bar_history(read_landed(spark, sf001, "bar_history"))
    store.append_price_history(imported)
    landed = bars.normalize_bars(read_landed(spark, sf001, "raw_bars"))
    recent = refresh.unstored_bars(store, landed.filter("date >= DATE'2026-02-01' AND date < DATE'2026-04-01'"))
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ IN \(2026-0[23]-01,2026-0[23]-01\)", _plan(recent))
    want = bars.unseen_bars(imported, landed)
    assert refresh.unstored_bars(store, landed).select("ticker", "date").exceptAll(want.select("ticker", "date")).isEmpty()
    assert refresh.unstored_bars(store, landed).count() == want.count()
    assert refresh.unstored_bars(store, landed.limit(0)).count() == 0
