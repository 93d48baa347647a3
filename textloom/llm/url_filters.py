"""URL filters that follow redirects and canonical links.

Rules block or allow a host with its subdomains, below a path.  The longest
fitting rule decides.  A page without a rule takes the decision of its
aliases: URLs that redirect to each other or name the same canonical page form
a connected component, where an explicit allow outweighs any block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.components import connected_components
from textloom.llm.tables import Workspace
from textloom.operators.joins import broadcast_if_small
from textloom.sources.tables import load_table

# (verdict, host, path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)"""
# Query parameters that only tell where a visitor came from.
TRACKING = r"[?&](?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*"

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A to Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), _CAPITALS, _SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def plain_url(url: Column) -> Column:
    """One form for the addresses of a page: without scheme, mobile or www host, tracking, fragment and last slash."""
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)?", 1), TRACKING, "")
    query = F.when(query == "", "").otherwise(F.concat(F.lit("?"), F.regexp_replace(query, "^[?&]", "")))
    return F.concat(host, F.regexp_replace(path_of(url), "/$", ""), query)


def _without_dots(path: Column) -> Column:
    """A path that starts with ``/``, with its ``.`` and ``..`` steps taken."""
    parts = F.split(path, "/")

    def step(kept: Column, part: Column) -> Column:
        above = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
        return F.when(part == ".", kept).when(part == "..", above).otherwise(F.concat(kept, F.array(part)))

    taken = F.array_join(F.aggregate(F.slice(parts, 2, F.size(parts)), F.array(F.lit("")), step), "/")
    return F.concat(taken, F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)``: the canonical link and the redirect in each page's html, made absolute.

    Links without a host belong to the page's own host.  A path that does not
    start with ``/`` begins in the folder of the page, and a link that is only
    a query or a fragment keeps the page's path.
    """
    links = F.explode(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1)))
    found = pages.select("url", links.alias("href")).where("href <> ''")
    site = F.concat(F.regexp_extract("url", r"^(.*?://)", 1), host_of(F.col("url")))
    own = F.when(path_of(F.col("url")) == "", "/").otherwise(path_of(F.col("url")))
    path, rest = (F.regexp_extract("href", r"(?s)^([^?#]*)(.*)$", part) for part in (1, 2))
    full = F.when(path.startswith("/"), path).otherwise(F.concat(F.regexp_replace(own, "[^/]*$", ""), path))
    local = F.concat(site, F.when(path == "", own).otherwise(_without_dots(full)), rest)
    target = (
        F.when(F.col("href").rlike("^[^/?#]*://"), F.col("href"))
        .when(F.col("href").startswith("//"), F.concat(F.lit("http:"), F.col("href")))
        .when(F.col("href").startswith("#"), F.col("url"))
        .otherwise(local)
    )
    return found.select("url", target.alias("target"))


def rule_decisions(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(row, rule, verdict)`` of the longest rule that fits each row of ``pages(row, host, path)``."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    ends = pages.where("host <> ''").select("row", "path", F.explode(suffixes).alias("rule_host"))
    fitting = ends.join(broadcast_if_small(rules), "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    longest = F.max(F.struct(F.char_length(rule).alias("length"), rule.alias("rule"), F.col("verdict"))).alias("best")
    return fitting.groupBy("row").agg(longest).select("row", "best.rule", "best.verdict")


def filtered_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` per row of ``pages(page_id, url, html)``.

    A URL that is NULL or has no ``://`` has an empty host and path, fits no
    rule and has no aliases, so it is allowed.  Rows that repeat are judged
    alike.  Pages without a rule or a decided alias are allowed.
    """
    spark = pages.sparkSession
    space = Workspace(spark, "url_filters")
    node = lambda url: F.xxhash64(plain_url(url))
    url = F.col("url")
    parts = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host_of(url).alias("host"), path_of(url).alias("path"), node(url).alias("node"))
    parts = space.keep(parts, "pages")
    rule_table = spark.createDataFrame(list(rules), "verdict string, rule_host string, rule_path string")
    decided = space.keep(rule_decisions(parts, rule_table), "rules")
    judged = space.keep(parts.join(decided, "row", "left"), "judged")

    # The plain form of a URL stands for all its variants; links connect different forms.
    linked = page_links(pages).select(node(url).alias("a"), node(F.col("target")).alias("b"))
    components = space.keep(connected_components(space.keep(linked, "links"), space), "components")
    named = judged.where("host <> ''").select("node", "verdict").distinct()
    named = named.join(components, "node", "left").select("node", "verdict", F.coalesce("component", "node").alias("component"))
    named = space.keep(named, "aliases")
    # "allow" sorts before "block", so the smallest decision is the one that counts.
    spread = space.keep(named.where("verdict is not null").groupBy("component").agg(F.min("verdict").alias("inherited")), "decisions")
    inherited = named.where("verdict is null").join(spread, "component").select("node", "inherited")
    found = judged.join(space.keep(inherited, "inherited"), "node", "left")
    own = F.when(F.col("host") != "", F.col("inherited"))
    return found.select("page_id", "host", "path", "rule", F.coalesce("verdict", own, F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for every page whether its address is blocked."""
    return filtered_pages(load_table(spark, data_dir, "pages").select("page_id", "url", "html"))
