"""Keyword rule that determines whether an excerpt reports current Scope 3 emissions.

The heuristic is deliberately simple: phrases match as substrings ('goodwill' contains 'will'),
negation is ignored, and 'Scope 1, 2, and 3' doesn't match 'scope 3'.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from scopesift.functions.text import contains_any
from scopesift.settings import Lexicon

SCOPE3_CURRENT = "scope3_current"
SCOPE3_AMBIGUOUS = "scope3_ambiguous"
SCOPE12_ONLY = "scope12_only"
NO_SCOPE = "no_scope"


def to_search_text(text: Column) -> Column:
    """Lower-case text for phrase matching, replacing null with an empty string."""
    return F.lower(F.coalesce(text, F.lit("")))


def keyword_flags(lower_text: Column, lexicon: Lexicon) -> dict[str, Column]:
    return {
        flag: contains_any(lower_text, phrases)
        for flag, phrases in lexicon.by_flag().items()
    }


def discloses(flags: Mapping[str, Column]) -> Column:
    """Check whether Scope 3 is mentioned in a reporting or environmental context with no forward-looking phrase."""
    return (
        flags["scope3"]
        & (flags["reporting"] | flags["environmental"])
        & ~flags["future"]
    )


def rule_reason(flags: Mapping[str, Column]) -> Column:
    return (
        F.when(discloses(flags), SCOPE3_CURRENT)
        .when(flags["scope3"], SCOPE3_AMBIGUOUS)
        .when(flags["scope1"] | flags["scope2"], SCOPE12_ONLY)
        .otherwise(NO_SCOPE)
    )


def reason_to_label(reason: Column) -> Column:
    return (reason == SCOPE3_CURRENT).cast("int")
