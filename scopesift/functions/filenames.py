"""Parse report metadata from file names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Unanchored patterns for the two naming schemes: NYSE_ABC_2020.txt and report_12_LSE_2021.txt.
# (?U) lets \d match any Unicode decimal digit.
TICKER_FILENAME_PATTERN = r"(?U)([A-Z]+)_([A-Z]+)_(\d{4})\.txt"
NUMBERED_FILENAME_PATTERN = r"(?U)report_(\d+)_([A-Z]+)_(\d{4})\.txt"


def detect_filename_pattern(filename: Column) -> Column:
    """Return 1 for the ticker pattern, 2 for the numbered pattern, or 0 if neither matches."""
    is_ticker = filename.rlike(TICKER_FILENAME_PATTERN)
    is_numbered = filename.rlike(NUMBERED_FILENAME_PATTERN)
    return F.when(is_ticker, 1).when(is_numbered, 2).otherwise(0)


def parse_filename_metadata(
    filename: Column, exchange_first: bool = True
) -> dict[str, Column]:
    """Return company_name, exchange, year and original_filename as non-null string columns."""
    is_ticker = filename.rlike(TICKER_FILENAME_PATTERN)
    is_numbered = filename.rlike(NUMBERED_FILENAME_PATTERN)

    def extract_field(
        ticker_group: int, numbered_group: int, prefix: str = ""
    ) -> Column:
        ticker_value = F.regexp_extract(filename, TICKER_FILENAME_PATTERN, ticker_group)
        numbered_value = F.regexp_extract(
            filename, NUMBERED_FILENAME_PATTERN, numbered_group
        )
        if prefix:
            numbered_value = F.concat(F.lit(prefix), numbered_value)
        return (
            F.when(is_ticker, ticker_value)
            .when(is_numbered, numbered_value)
            .otherwise(UNKNOWN)
        )

    return {
        "company_name": extract_field(2 if exchange_first else 1, 1, prefix="UNK_"),
        "exchange": extract_field(1 if exchange_first else 2, 2),
        "year": extract_field(3, 3),
        "original_filename": F.replace(filename, F.lit(".txt")),
    }


def text_name(pdf_name: Column) -> Column:
    """Return the text file name for a PDF by replacing its trailing '.pdf' with '.txt'."""
    return F.regexp_replace(pdf_name, r"\.pdf\z", ".txt")


@cache
def _build_digit_translation() -> tuple[str, str]:
    digits = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def parse_year(year: Column) -> Column:
    """Cast a year to an integer, accepting any Unicode decimal digits. Return null for 'Unknown'."""
    return F.when(
        year != UNKNOWN, F.translate(year, *_build_digit_translation()).try_cast("int")
    )
