"""Scope 3 emissions disclosure statistics, computed from labelled records.

Each report first aggregates the records to one row per company and year, so an issuer that files
thousands of reports does not skew the downstream stages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scopesift.functions.filenames import UNKNOWN, parse_year
from scopesift.functions.rule import SCOPE12_ONLY

ALL = "(all)"

_COMPANY_KEY = ("exchange", "company_name")


def _disclosure_rate() -> Column:
    return F.col("n_scope3") / F.col("n_reports")


def compute_disclosure_rates(records: DataFrame) -> DataFrame:
    """Compute the share of disclosing reports by exchange and year, with '(all)' marking the totals."""
    company_id = F.when(
        F.col("company_name") != UNKNOWN, F.concat_ws("/", *_COMPANY_KEY)
    )
    return (
        records.groupBy(*_COMPANY_KEY, "year")
        .agg(
            F.count("*").alias("n_reports"),
            F.sum("label").alias("n_scope3"),
            F.count_if(F.col("reason") == SCOPE12_ONLY).alias("n_scope12_only"),
        )
        .withColumn("company", company_id)
        .cube("exchange", "year")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.count_distinct("company").alias("n_companies"),
            F.sum("n_scope3").alias("n_scope3"),
            F.sum("n_scope12_only").alias("n_scope12_only"),
        )
        .fillna(ALL, ["exchange", "year"])
        .withColumn("scope3_rate", _disclosure_rate())
    )


def _aggregate_company_years(records: DataFrame) -> DataFrame:
    """Aggregate by company and known year. A company discloses if any of its reports for that year does."""
    return (
        records.filter(F.col("year") != UNKNOWN)
        .groupBy(*_COMPANY_KEY, parse_year(F.col("year")).alias("year"))
        .agg(F.count("*").alias("n_reports"), (F.max("label") == 1).alias("discloses"))
    )


def compute_company_history(records: DataFrame) -> DataFrame:
    """Summarise each company's filing years and disclosure status: never, always, adopted or lapsed."""
    status = (
        F.when(~F.bool_or("discloses"), "never")
        .when(F.bool_and("discloses"), "always")
        .when(F.max_by("discloses", "year"), "adopted")
        .otherwise("lapsed")
    )
    return (
        _aggregate_company_years(records)
        .groupBy(*_COMPANY_KEY)
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.expr("int(max(year) - min(year) + 1 - count(*)) as n_missing_years"),
            F.expr("min(year) filter (where discloses) as first_scope3_year"),
            status.alias("status"),
        )
    )


def compute_transitions(records: DataFrame) -> DataFrame:
    """Count companies by change in disclosure since the previous calendar year, per exchange and year."""
    prior_year_window = (
        Window.partitionBy(*_COMPANY_KEY).orderBy("year").rangeBetween(-1, -1)
    )
    return (
        _aggregate_company_years(records)
        .withColumn("did", F.max("discloses").over(prior_year_window))
        .groupBy("exchange", "year")
        .agg(
            F.expr("count_if(did is null) as n_no_prior"),
            F.expr("count_if(discloses and not did) as n_started"),
            F.expr("count_if(discloses and did) as n_kept"),
            F.expr("count_if(not discloses and did) as n_dropped"),
            F.expr("count_if(not discloses and not did) as n_neither"),
        )
    )


def compute_rates_by_industry(records: DataFrame, crawl_paths: DataFrame) -> DataFrame:
    """Compute disclosure rates by industry and year. Records must include their source ``url``.

    A report is counted once in each industry that has a crawl path to its URL.
    """
    return (
        records.select("url", "year", "label")
        .distinct()
        .join(crawl_paths.select("url", "industry").distinct(), "url")
        .groupBy("industry", "year")
        .agg(F.count("*").alias("n_reports"), F.sum("label").alias("n_scope3"))
        .withColumn("scope3_rate", _disclosure_rate())
    )
