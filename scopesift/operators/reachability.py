"""Breadth-first search over directory pagination and links between companies, with no depth limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.functions.urls import is_successful_response
from scopesift.operators import links
from scopesift.operators.crawl import build_seed_urls
from scopesift.operators.relational import join_lookup
from scopesift.scratch import checkpoint, materialize
from scopesift.settings import CrawlSettings

_PAGE_KEY = ["site_id", "url"]
_SOURCE_KEY = ["site_id", "source"]


def _build_edges(
    sites: DataFrame, fetches: DataFrame, rules: CrawlSettings
) -> DataFrame:
    """Return distinct (site_id, source, url) edges, where a page under the site's base URL links to ``url``."""
    href = F.col("href")
    should_follow = href.startswith(rules.directory_marker) | href.startswith(
        rules.company_marker
    )
    # Each prefix of the page's URL that precedes a slash is a candidate for the site's base URL.
    slash_index = F.explode(F.sequence(F.lit(0), F.regexp_count("url", F.lit("/"))))
    hrefs = (
        links.extract_distinct_hrefs(fetches.filter(is_successful_response()), "url")
        .filter(should_follow)
        .distinct()
        .withColumn("slash", slash_index)
        .withColumn("base_url", F.expr("substring_index(url, '/', slash)"))
    )
    site_hrefs = join_lookup(hrefs, sites, ["base_url"], spread=["url", "href"])
    return site_hrefs.selectExpr(
        "site_id", "url as source", "concat(base_url, href) as url"
    )


def _build_pagination_edges(edges: DataFrame, rules: CrawlSettings) -> DataFrame:
    """Return each directory page's edge to the highest later directory page it links to. These edges are acyclic."""
    source, target = (
        F.struct(F.length(name).alias("length"), F.col(name).alias("url"))
        for name in ("source", "url")
    )
    pagination_edges = edges.filter(
        F.col("source").contains(rules.directory_marker) & (target > source)
    )
    pagination_edges = pagination_edges.filter(
        F.col("url").contains(rules.directory_marker)
    )
    return pagination_edges.groupBy(*_SOURCE_KEY, "steps").agg(
        F.max(target)["url"].alias("url")
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    next_jumps = jumps.selectExpr("site_id", "source as url", "url as landing")
    joined = join_lookup(jumps, next_jumps, _PAGE_KEY, spread=["source"])
    return joined.selectExpr(*_SOURCE_KEY, "landing as url", "2 * steps as steps")


def _follow_edges(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Return (site_id, url, depth) for the target of each outgoing edge of ``pages``."""
    sources = pages.selectExpr("site_id", "url as source", "depth")
    return join_lookup(edges, sources, _SOURCE_KEY, spread=["url"]).selectExpr(
        *_PAGE_KEY, "depth + steps as depth"
    )


def find_reachable_pages(
    sites: DataFrame, fetches: DataFrame, rules: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Return (site_id, url, depth, captured) for every page reachable from the site's seed URLs.

    Each iteration joins the frontier (pages whose depth just decreased) with its edges, until no depth decreases.
    Pagination creates chains of thousands of links, so each iteration also adds shortcut edges along them, doubling
    their length each time (pointer jumping). Shortcuts follow real links and the minimum depth is always kept, so
    they affect only the number of iterations, not the result.
    """
    edges = checkpoint(
        _build_edges(sites, fetches, rules).withColumn("steps", F.lit(1))
    )
    jumps = checkpoint(_build_pagination_edges(edges, rules))
    visited = build_seed_urls(sites, rules).selectExpr(
        *_PAGE_KEY, "0 as depth", "true as fell"
    )
    while True:
        candidates = _follow_edges(edges, visited.filter("fell"))
        if not jumps.isEmpty():
            jumps = materialize(_double_jumps(jumps), "leaps")
            edges = edges.unionByName(jumps)
            candidates = candidates.union(_follow_edges(jumps, visited))
        min_depths = (
            visited.selectExpr(*_PAGE_KEY, "depth", "depth as before")
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy(*_PAGE_KEY)
            .agg(
                F.min("depth").alias("depth"),
                F.expr("not min(depth) <=> min(before) as fell"),
            )
        )
        visited = materialize(min_depths, "reached")
        if visited.filter("fell").isEmpty():
            return links.with_captured(visited, fetches).select(
                *_PAGE_KEY, "depth", "captured"
            )
