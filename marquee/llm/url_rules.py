"""Allow and block rules for page URLs, carried over to aliases of a page.

A rule names a host, which stands for its subdomains too, and the beginning of a
path; the longest fitting rule decides. A page without a rule takes the decision
of its aliases: addresses tied to it by redirects or canonical links, over any number
of steps, also those without a page of their own. An allowed alias outweighs blocked ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.sources.tables import read_table

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Host of a URL in lower case; empty without ``://``."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """What identifies a page: the URL without scheme and fragment."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(url_host(url), rest))


def _relative(path: Column, target: Column) -> Column:
    """Path and query of a target that is relative to the page at ``path``."""
    folder = F.regexp_extract(path, r"(?s)^(.*/)", 1)
    whole = F.concat(F.when(folder == "", "/").otherwise(folder), F.regexp_extract(target, r"(?s)^([^?#]*)", 1))
    steps = F.split(F.regexp_replace(whole, r"/(\.\.?)$", "/$1/"), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done).when(
        step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(
        F.concat(done, F.array(step))))
    return F.when(target.rlike("^[?#]"), F.concat(path, target)).otherwise(
        F.concat(F.array_join(walked, "/"), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(from_url, to_url)`` of the canonical links and refresh redirects in the pages' HTML."""
    html, url = F.col(html_col), F.col(url_col)
    told = pages.filter(_lower(html).rlike("canonical|http-equiv"))
    target = F.explode(F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1)))
    root = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    to = F.col("to_url")
    return (told.select(url.alias("from_url"), root.alias("root"), url_path(url).alias("path"), target.alias("to_url")).filter("to_url <> ''")
            .select("from_url", F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(to.contains("://"), to))
                    .when(to.startswith("//"), F.concat(F.lit("http:"), to))
                    .when(to.startswith("/"), F.concat("root", to))
                    .otherwise(F.concat("root", _relative(F.col("path"), to))).alias("to_url")).filter("to_url is not null"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None,
               url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` is ``(host, path, verdict)`` with verdict ``allow`` or ``block``; of equal
    rules ``allow`` wins. ``links`` is ``(from_url, to_url)``. Pages without rule and
    without a judged alias are allowed, null and malformed URLs among them. Columns
    named like the new ones are replaced, others pass through.
    """
    # The caller's columns travel as one, so their names cannot clash with those used here.
    url = F.col(url_col)
    judged = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("row"), url_host(url).alias("host"), url_path(url).alias("path"), _address(url).alias("address"))
    # Rules by host: few rows for each of the distinct hosts, whatever the number of pages.
    parts = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    rules = rules.toDF("rule_host", "rule_path", "rule_verdict")
    own = (judged.select("host").distinct().withColumn("rule_host", F.explode(endings)).join(rules, "rule_host")
           .withColumn("rule", F.concat("rule_host", "rule_path"))
           .groupBy("host").agg(F.collect_list(F.struct(
               F.length("rule").alias("size"), (F.col("rule_verdict") == "allow").alias("allow"), "rule",
               "rule_path", "rule_verdict")).alias("rules")))
    judged = judged.join(own, "host", "left").withColumn(
        "best", F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["rule_path"]))))
    judged = judged.withColumns({"rule": F.col("best.rule"), "verdict": F.col("best.rule_verdict")})
    names = ["row.*", "host", "path", "rule"]
    if links is None:
        return judged.select(*names, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    groups = connected_components(links.select(_address(F.col("from_url")), _address(F.col("to_url"))).toDF("a", "b"))
    judged = judged.join(groups.toDF("address", "component"), "address", "left")
    # Every linked address is judged, whether or not it has a page here.
    linked = judge_urls(groups.select(F.concat(F.lit("http://"), "node").alias("url"), "component"), rules)
    told = (linked.filter("rule is not null").groupBy("component")
            .agg(F.min("verdict").alias("alias")))  # "allow" comes before "block"
    return judged.join(told, "component", "left").select(
        *names, F.coalesce("verdict", "alias", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the sample rules and the links between pages."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages.select("page_id", "url"), rules, page_links(pages)).drop("url")
