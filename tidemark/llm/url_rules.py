"""Decide which pages to keep by URL rules that follow redirects.

A rule allows or blocks a host with its subdomains, from a path on. Pages often
answer at several URLs: one redirects to another, or names another as its
canonical address. Such URLs are one page, so they are joined into groups, and
a decision on one holds for all that no rule names. An explicit allow of any
alias comes before a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import table
from tidemark.llm.components import connected_components

#: (host, path, verdict)
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to the path, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1), _UPPER, _LOWER)


def path_of(url: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def usual_target(url: str) -> Column:
    """The URL that the usual redirects of a web server lead to: ``https``, no
    ``www.`` or ``m.`` before a full domain, no closing slash or ``.html``, and no query or fragment
    that only tracks the visit. Null for a URL without a host."""
    host = F.regexp_replace(host_of(url), r"^(www|m)\.(?=[^.]+\.[^.])", "")
    path = F.regexp_replace(path_of(url), r"(/|\.html?)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref)=")), "&")
    target = F.concat(F.lit("https://"), host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))
    return F.when(host_of(url) != "", target)


def resolved(link: Column, url: str) -> Column:
    """The full address of a ``link`` on the page at ``url``. Null if it is not a
    web address, or if it is relative and the page has no host."""
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    page = F.regexp_extract(url, r"(?s)^[^?#]*", 0)
    folder = F.regexp_replace(path_of(url), r"[^/]*$", "")
    path = F.regexp_extract(link, r"(?s)^[^?#]*", 0)
    full = F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    steps = F.split(F.regexp_replace(full, r"/(\.\.?)$", "/$1/"), "/")
    # The first step is what stands before the first slash: nothing, and it stays.
    walked = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    rest = F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (host_of(url) == ""), F.lit(None))
        .when(F.startswith(link, F.lit("//")), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), link))
        .when(path == "", F.concat(page, rest))
        .otherwise(F.concat(site, F.array_join(walked, "/"), rest))
    )


def canonical_link(html: str, url: str) -> Column:
    """The full address in the ``<link rel="canonical">`` of the page at ``url``, or null."""
    tag = F.regexp_extract(html, r"(?is)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0)
    link = F.regexp_extract(tag, r"(?is)\bhref=[\"']?([^\"'\s>]+)", 1)
    return F.when(F.contains(F.lower(html), F.lit("canonical")) & (link != ""), resolved(link, url))


def rule_for(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``url``: ``url``, ``rule``, ``verdict``.
    URLs without a rule are left out. Of equally long rules an allow wins."""
    urls = urls.where("url IS NOT NULL").select("url").distinct()
    parts = urls.select("url", path_of("url").alias("page_path"), F.split(host_of("url"), r"\.").alias("h"))
    ends = F.expr("transform(sequence(1, size(h)), i -> array_join(slice(h, i, size(h)), '.'))")
    fits = parts.select("url", "page_path", F.explode(ends).alias("host")).join(rules, "host")
    fits = fits.where(F.startswith("page_path", "path")).withColumn("rule", F.concat("host", "path"))
    best = F.max(F.struct(F.length("rule").alias("n"), (F.col("verdict") == "allow").alias("first"), "rule", "verdict"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judged(pages: DataFrame, rules: DataFrame, edges: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (allow or block);
    ``edges`` has ``a`` and ``b``, URLs that lead to each other. A page that no
    rule fits takes the verdict of its group: allow if a rule allows an alias,
    else block if a rule blocks one, else allow.

    A null or malformed URL has an empty host and path, no rule and is allowed.
    Repeated rows are all returned. Columns of ``pages`` with the names of added
    ones are replaced; all others are kept."""
    groups = connected_components(edges)
    known = rule_for(pages.select(F.col(url).alias("url")).union(groups.select("node")), rules)
    in_group = known.join(groups.withColumnRenamed("node", "url"), "url")
    shared = in_group.groupBy("component").agg(F.min("verdict").alias("_shared"))
    aliases = groups.join(shared, "component").select(F.col("node").alias("url"), "_shared")
    verdicts = known.join(aliases, "url", "full").select(
        F.col("url").alias("_url"), F.col("rule").alias("_rule"), F.coalesce("verdict", "_shared").alias("_verdict")
    )
    pages = pages.withColumns({"host": host_of(url), "path": path_of(url)}).drop("rule", "verdict")
    return (
        pages.join(verdicts, F.col(url) == F.col("_url"), "left")
        .withColumns({"rule": F.col("_rule"), "verdict": F.coalesce("_verdict", F.lit("allow"))})
        .drop("_url", "_rule", "_verdict")
    )


def aliases(pages: DataFrame) -> DataFrame:
    """URLs that lead to each other, as ``a`` and ``b``: each page's with its
    canonical address, and both with where the usual redirects lead from them."""
    links = pages.select(F.col("url").alias("a"), canonical_link("html", "url").alias("b")).where("b IS NOT NULL")
    urls = pages.select("url").union(links.select("b"))
    return urls.select(F.col("url").alias("a"), usual_target("url").alias("b")).union(links)


def url_report(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its host, path, rule and verdict. URLs are aliases if the
    usual redirects or a page's canonical link lead from one to the other."""
    pages = table(spark, root, "pages")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judged(pages.select("page_id", "url"), rules, aliases(pages)).drop("url")
