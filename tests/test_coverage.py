"""Feed bundles, feed coverage, load report and page choice, checked against plain Python."""

import pytest

from equiscan.operators import bars, coverage, pages, quotes
from equiscan.sources import read_landed

FEEDS = ["raw_quotes", "raw_results", "raw_shareholding", "raw_bars"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def landed(request, spark):
    root = request.getfixturevalue(request.param)
    tables = {t: read_landed(spark, root, t) for t in FEEDS + ["raw_pages", "universe"]}
    rows = {t: [r.asDict() for r in df.collect()] for t, df in tables.items()}
    return tables, rows


def _usable(p):
    return p["status"] == 200 and p["html"] is not None and "top-ratios" in p["html"] \
        and p["page_view"] in ("consolidated", "standalone")


def _chosen(page_rows):
    best = {}
    for p in page_rows:
        if not _usable(p):
            continue
        k = (p["symbol"], p["fetched_at"])
        if k not in best or (p["page_view"] == "consolidated" and best[k] != "consolidated"):
            best[k] = p["page_view"]
    return best


def test_select_pages(spark, landed):
    tables, rows = landed
    got = {(r.symbol, r.fetched_at): r.page_view for r in pages.select_pages(tables["raw_pages"]).collect()}
    assert got == _chosen(rows["raw_pages"])


def test_feed_bundles(spark, landed):
    tables, rows = landed
    want = {}
    for t, kind in zip(FEEDS, ["quote", "results", "shareholding", "bars"]):
        for r in rows[t]:
            want.setdefault((r["symbol"], r["fetched_at"]), {})[kind] = r["payload"]
    pages_by = {}
    for p in rows["raw_pages"]:
        want.setdefault((p["symbol"], p["fetched_at"]), {})
        pages_by.setdefault((p["symbol"], p["fetched_at"]), set()).add((p["page_view"], p["status"], p["html"]))
    got = coverage.feed_bundles(*[tables[t] for t in FEEDS], tables["raw_pages"]).collect()
    assert len(got) == len(want)
    for r in got:
        k = (r.symbol, r.fetched_at)
        assert (r.quote, r.results, r.shareholding, r.bars) == tuple(
            want[k].get(x) for x in ("quote", "results", "shareholding", "bars"))
        page_rows = [tuple(p) for p in r.pages]
        assert page_rows == sorted(pages_by.get(k, set()), key=lambda x: (x[0], x[1], x[2] or ""))


def test_feed_coverage_and_load_report(spark, landed):
    tables, rows = landed
    universe = [r["symbol"] for r in rows["universe"]]
    valid = {(r.symbol, r.fetched_at) for r in quotes.normalize_quotes(tables["raw_quotes"]).collect()}
    chosen = _chosen(rows["raw_pages"])
    quality = {(r.symbol, r.fetched_at): (r.accepted, r.skipped)
               for r in bars.bar_quality(tables["raw_bars"]).collect()}

    def fetches(t, s):
        return len({r["fetched_at"] for r in rows[t] if r["symbol"] == s})

    want = {}
    for s in universe:
        vq = [k for k in valid if k[0] == s]
        want[s] = (fetches("raw_quotes", s), len(vq), fetches("raw_results", s), fetches("raw_shareholding", s),
                   fetches("raw_bars", s), len([k for k in chosen if k[0] == s]),
                   sum(v[0] for k, v in quality.items() if k[0] == s),
                   sum(v[1] for k, v in quality.items() if k[0] == s),
                   max((k[1] for k in vq), default=None))
    got = coverage.feed_coverage(
        tables["universe"], tables["raw_quotes"], quotes.normalize_quotes(tables["raw_quotes"]),
        tables["raw_results"], tables["raw_shareholding"], tables["raw_bars"],
        pages.select_pages(tables["raw_pages"]), bars.bar_quality(tables["raw_bars"])).collect()
    assert {r.symbol: tuple(r)[1:] for r in got} == want
    report = coverage.load_report(tables["universe"], quotes.normalize_quotes(tables["raw_quotes"])).collect()[0]
    loaded = {s for s in universe if any(k[0] == s for k in valid)}
    assert (report.loaded, report.total) == (len(loaded), len(universe))
    assert report.failed == sorted(set(universe) - loaded)
