"""Sketch-based profiles of the crawl and the corpus, for sizing jobs and assessing their limits.

Each task summarises its rows in a sketch of bounded size, so links, terms and lengths are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.functions.urls import is_successful_response
from scopesift.operators.disclosure import ALL
from scopesift.operators.links import with_hrefs
from scopesift.operators.terms import with_terms
from scopesift.scratch import checkpoint
from scopesift.settings import TokenizerSettings

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# A map of 2**18 counters at a 0.75 load factor. The error of any count is at most 3.5 / 2**18 of the total.
_TRACKED_TERMS = 196_608
# Percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 500


def distinct_links(fetches: DataFrame) -> DataFrame:
    """Count successful fetches and estimate distinct pages and hrefs per site and UTC month, with '(all)' totals."""
    utc_date_sql = "date_from_unix_date(floor(unix_seconds(fetched_at) / 86400))"
    successful = fetches.filter(is_successful_response()).withColumn(
        "month", F.expr(f"left(string({utc_date_sql}), 7)")
    )
    # Values are hashed first because the sketch would skip an empty string.
    sketches = (
        with_hrefs(successful, "site_id", "month", "url")
        .select("site_id", "month", "url", F.explode_outer("hrefs").alias("href"))
        .selectExpr(
            "site_id",
            "month",
            "xxhash64(url) as page",
            "nvl2(href, xxhash64(href), null) as link",
        )
        .groupBy("site_id", "month")
        .agg(
            *(
                F.hll_sketch_agg(name, _HLL_BITS).alias(name)
                for name in ("page", "link")
            )
        )
    )
    fetch_counts = successful.groupBy("site_id", "month").agg(
        F.count_distinct("fetch_id").alias("n_fetches")
    )
    return (
        fetch_counts.join(sketches, ["site_id", "month"])
        .withColumn("month", F.explode(F.array("month", F.lit(ALL))))
        .groupBy("site_id", "month")
        .agg(
            F.sum("n_fetches").alias("n_fetches"),
            F.hll_sketch_estimate(F.hll_union_agg("page")).alias("distinct_pages"),
            F.hll_sketch_estimate(F.hll_union_agg("link")).alias("distinct_links"),
        )
    )


def estimate_length_percentiles(
    excerpts: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of report length, anchor position and excerpt length for each exchange."""
    measures = {
        "report_chars": "length(text)",
        "anchor_position": "position",
        "excerpt_chars": "length(text_excerpt)",
    }
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        excerpts.selectExpr(
            "exchange", *(f"bigint({sql}) as {name}" for name, sql in measures.items())
        )
        .unpivot("exchange", list(measures), "measure", "value")
        .groupBy("exchange", "measure")
        .agg(
            F.count("value").alias("n_values"),
            F.percentile_approx("value", quantiles, _PERCENTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .filter("n_values > 0")
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "exchange",
            "measure",
            "n_values",
            F.inline(F.arrays_zip("percentile", "estimate")),
        )
        .select("exchange", "measure", "percentile", "n_values", "estimate")
    )


def estimate_frequent_terms(
    texts: DataFrame, rules: TokenizerSettings, max_tracked: int = _TRACKED_TERMS
) -> DataFrame:
    """Return (term_rank, term, estimated_count) for the most frequent terms across the full ``text`` of all rows.

    Sketches are merged in two stages, so no single task has to merge them all. A sketch only returns
    terms whose counts exceed its error bound; if there are too few, this falls back to exact counts.
    """
    vocabulary_size = rules.vocabulary_size
    n_buckets = round(texts.sparkSession.sparkContext.defaultParallelism**0.75)
    occurrences = (
        with_terms(texts.select("text"), rules, text="text")
        .select(F.explode_outer("terms").alias("term"))
        .filter("term is not null")
    )
    top_terms = checkpoint(
        occurrences.withColumn("lane", F.spark_partition_id() % n_buckets)
        .groupBy("lane")
        .agg(F.expr(f"approx_top_k_accumulate(term, {max_tracked}) as sketch"))
        # Without a grouping key, this merge fails on any partition that has no sketch.
        .groupBy(F.lit(ALL))
        .agg(F.expr(f"approx_top_k_combine(sketch, {max_tracked}) as sketch"))
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {vocabulary_size})) as (term, count)"
        )
    )
    if top_terms.count() < vocabulary_size:
        top_terms = (
            occurrences.groupBy("term")
            .count()
            .orderBy(F.desc("count"), "term")
            .limit(vocabulary_size)
        )
    ranked = top_terms.selectExpr(
        "posexplode(sort_array(collect_list(struct(-count, term, count)))) as (place, entry)"
    )
    return ranked.selectExpr(
        "place + 1 as term_rank", "entry.term", "entry.count as estimated_count"
    )
