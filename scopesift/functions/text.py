"""Decode, clean and tokenise text."""

import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F, as characters and as a regex class body.
SPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
# Word characters, as a regex class body. Java's built-in \w and \s match ASCII only.
WORD = r"\p{L}\p{N}_"

# Placeholder passed to the classifiers for null text.
MISSING_TEXT = "nan"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as strict UTF-8 and convert line endings to LF. Return null for invalid input."""
    text = F.try_validate_utf8(content.cast("string"))
    return F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )


def decoding_error(content: Column) -> Column:
    """Return the reason ``decode_utf8`` fails, or null if it succeeds."""
    is_invalid = ~F.is_valid_utf8(content.cast("string"))
    return F.when(content.isNull(), "unreadable").when(is_invalid, "invalid_utf8")


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(SPACE_CHARS))


def contains_any(text: Column, phrases: Sequence[str]) -> Column:
    """Check whether the text contains any phrase. Phrases that contain another phrase are skipped as redundant."""
    search_phrases = [
        p for p in phrases if not any(other != p and other in p for other in phrases)
    ]
    return (
        reduce(operator.or_, map(text.contains, search_phrases))
        if search_phrases
        else F.lit(False)
    )


def _lower(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit(MISSING_TEXT)))


def _remove_punctuation(text: Column) -> Column:
    # Java matches an explicitly listed character class five times faster than Unicode categories,
    # so consume the common characters first.
    common_chars = string.ascii_lowercase + string.digits + r" \n"
    return F.regexp_replace(
        text, f"([{common_chars}]*[{WORD}{SPACE}]?)[^{WORD}{SPACE}]*", "$1"
    )


def normalize(text: Column) -> Column:
    """Lower-case, strip, collapse whitespace, then remove everything except word characters and spaces.

    Punctuation is removed rather than replaced with a space, so 'Scope-3' becomes 'scope3' and
    'a - b' keeps both spaces.
    """
    return _remove_punctuation(
        F.regexp_replace(strip(_lower(text)), f"[{SPACE}]+", " ")
    )


def tokenize(text: Column, min_chars: int = 1) -> Column:
    """Return the space-delimited tokens of ``normalize(text)`` with at least ``min_chars`` characters."""
    token_pattern = F.lit(f"[a-z{WORD}]{{{min_chars},}}")
    return F.regexp_extract_all(_remove_punctuation(_lower(text)), token_pattern, 0)


def join_pages(page_texts: Column) -> Column:
    """Concatenate an array of page texts, appending LF to each. Null pages are treated as empty."""
    return F.array_join(F.concat(page_texts, F.array(F.lit(""))), "\n", "")
