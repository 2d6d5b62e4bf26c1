"""Which web pages to keep by their URL: a few rules for whole sites, and a long list of single URLs.

A URL that no rule fits is blocked if it is on the list in any spelling. The
list can have more URLs than fit in memory, so a blocked Bloom filter of it goes
to every task first: all bits of one URL lie in one block of 512 bits. The
few URLs that the filter can't rule out are joined with the list itself.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm.bloom import with_possible
from equiscan.llm.tables import read_table
from equiscan.session import new_run_dir


class Rule(NamedTuple):
    """A verdict, ``allow`` or ``block``, for a host with its subdomains, below one path."""

    verdict: str
    host: str
    path: str


SITE_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
              Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

#: Query parameters that say where a reader came from, not what the page is.
TRACKING = r"^(utm_[^=]*|gclid|fbclid)(=|$)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that lead to the same page; null for a text without ``://``.

    Left out are the scheme, user name, usual port, ``www.``, a dot after the
    host, repeated and final slashes, the fragment and tracking parameters. The
    other parameters are sorted.
    """
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^.*@|:(80|443)?$", ""), r"^www\.|\.+$", "")
    path = F.regexp_replace(F.regexp_replace(path_of(url), "/+", "/"), "/$", "")
    query = F.split(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.array_sort(F.filter(query, lambda x: (x != "") & ~x.rlike(TRACKING))), "&")
    return F.when(url.contains("://"), F.concat(host, path, F.lit("?"), query))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The rule and verdict of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda x: len(x.host + x.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _write(rows: DataFrame) -> DataFrame:
    path = new_run_dir(rows.sparkSession, "urls")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = SITE_RULES) -> DataFrame:
    """One row for each row of ``pages`` (page_id, url; other columns are ignored).

    host, path: as in the URL, the host in lower case; both empty for a null
    URL or one without ``://``. rule: the longest of the few ``rules`` that fits,
    or null. verdict: that rule's, else ``block`` if the page's URL is one of
    ``listed`` (column url) in any spelling (see ``canonical_url``), else
    ``allow``.

    Null and repeated page ids are kept as they come. The list may be empty and
    may hold nulls, which match nothing, and repeated URLs.
    """
    urls = _write(listed.select(canonical_url(F.col("url")).alias("url")).filter("url IS NOT NULL").distinct())

    url = F.col("url")
    read = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                        canonical_url(url).alias("url"))
    read = read.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = read.filter("fit IS NOT NULL").select("page_id", "host", "path", "fit.rule", "fit.verdict")

    probed = with_possible(read.filter("fit IS NULL"), "url", urls, urls.count())
    columns = ["page_id", "host", "path", F.lit(None).cast("string").alias("rule")]
    absent = probed.filter("NOT possible").select(*columns, F.lit("allow").alias("verdict"))
    checked = (probed.filter("possible").select("page_id", "host", "path", "url")
               .join(urls.withColumn("listed", F.lit(True)), "url", "left")
               .select(*columns, F.when(F.col("listed"), "block").otherwise("allow").alias("verdict")))
    return ruled.unionByName(absent).unionByName(checked)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages by the site rules; the list is every URL that the rules block.

    So a blocked page is also blocked under spellings that the rules don't fit,
    such as one with a port.
    """
    pages = read_table(spark, folder, "pages")
    url = F.col("url")
    blocked = pages.select("url").filter(longest_rule(host_of(url), path_of(url), SITE_RULES)["verdict"] == "block")
    return judge_urls(pages, blocked)


PAGE_URL_VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id, coalesce(regexp_extract(url, '://([^/?#]*)', 1), '') AS raw_host,
         coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages),
hosts AS (
  SELECT page_id, translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path
  FROM parts),
rules(verdict, host, path) AS (VALUES
  ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
fits AS (
  SELECT h.page_id, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
         arg_max(r.verdict, length(r.host || r.path)) AS verdict
  FROM hosts h JOIN rules r
    ON (h.host = r.host OR ends_with(h.host, '.' || r.host)) AND starts_with(h.path, r.path)
  GROUP BY h.page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM hosts LEFT JOIN fits USING (page_id)
"""
