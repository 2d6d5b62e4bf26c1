"""Verdicts on page URLs: the site rules against SQL, the list against a plain set of spellings."""

import random

import duckdb
import pytest

from equiscan.llm import bloom, url_filters
from equiscan.llm.url_filters import Rule

PAGES = "page_id long, url string, block int, bits0 long, verdict string, listed string"


def _pages(spark, rows):
    # The extra columns have names that the operator uses itself.
    return spark.createDataFrame([(i, url, 1, 2, "x", "y") for i, url in rows], PAGES)


def _urls(spark, urls):
    return spark.createDataFrame([(x,) for x in urls], "url string")


def test_site_rules_match_sql(spark, sf001):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{sf001}/pages.parquet')")
    want = db.execute(url_filters.PAGE_URL_VERDICTS_SQL).fetchall()
    assert sorted(map(tuple, url_filters.page_url_verdicts(spark, sf001).collect())) == sorted(want)


def test_listed_pages_are_blocked_in_any_spelling(spark):
    same = ["http://bad.org/x?a=1&b=2", "https://user@WWW.Bad.org.:443//x/?b=2&utm_source=feed&a=1#top"]
    other = ["http://bad.org/x", "http://bad.org/y?a=1&b=2", "http://not-bad.org/x?a=1&b=2", "bad.org/x?a=1&b=2", "", None]
    pages = _pages(spark, [*enumerate(same + other), (None, same[0]), (0, same[0])])
    got = url_filters.judge_urls(pages, _urls(spark, [same[0], None, same[0], "no url"])).collect()
    assert sorted((r.page_id is None, r.page_id, r.verdict) for r in got) == sorted(
        [(i is None, i, "block" if i in (0, 1, None) else "allow") for i in [*range(8), None, 0]])
    assert all(r.rule is None for r in got)


def test_the_longest_rule_wins_and_needs_its_path(spark):
    rules = [Rule("block", "org", "/"), Rule("allow", "good.org", "/en/")]
    urls = ["http://org/", "http://a.GOOD.org/en/x", "http://good.org/de/", "http://good.org", "http://notgood.org/en/", "http://xorg/"]
    got = url_filters.judge_urls(_pages(spark, enumerate(urls)), _urls(spark, []), rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [
        ("org/", "block"), ("good.org/en/", "allow"), ("org/", "block"), (None, "allow"), ("org/", "block"), (None, "allow")]


def test_the_filter_has_no_false_negatives_and_the_join_no_false_positives(spark, monkeypatch):
    # So few blocks that the filter lets most URLs pass.
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 2)
    rnd = random.Random(3)
    urls = [f"http://s{rnd.randrange(40)}.com/{rnd.randrange(100)}" for _ in range(2000)]
    listed = set(rnd.sample(urls, 300))
    got = url_filters.judge_urls(_pages(spark, enumerate(urls)), _urls(spark, sorted(listed))).collect()
    assert len(got) == len(urls)
    assert all((r.verdict == "block") == (urls[r.page_id] in listed) for r in got)


@pytest.mark.parametrize("listed", [[], ["http://a.org/"]])
def test_no_pages(spark, listed):
    assert url_filters.judge_urls(_pages(spark, []), _urls(spark, listed)).count() == 0
