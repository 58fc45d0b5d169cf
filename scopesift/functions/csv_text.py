"""Parse a whole CSV file, stored in one string column, into records and fields.

Records end at LF or CRLF outside quotes. A field that starts with a double quote may contain commas,
line breaks and doubled quotes, and any text after its closing quote is appended to it. Backslashes,
lone CRs and other quotes are literal characters. ``from_csv`` is unsuitable because it parses only
one record per value and needs the schema in advance.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED}"|(?!")){_UNQUOTED}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def strip_byte_order_mark(text: Column) -> Column:
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def has_balanced_quotes(text: Column) -> Column:
    """Check whether every quoted field in the file is closed."""
    return text.rlike(rf"\A(?:{_RECORD}\r?\n)*+{_RECORD}\z")


def split_records(text: Column) -> Column:
    """Split a file into raw records, skipping empty lines and stopping at an unterminated quote."""
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(rf"\G({_RECORD})(?:\r?\n|\z)"), 1), ""
    )


def split_fields(record: Column) -> Column:
    """Split a record into raw fields."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Remove a quoted field's enclosing quotes and unescape its doubled quotes."""
    pattern = rf'(?s)\A"({_QUOTED})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)
