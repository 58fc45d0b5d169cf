"""Extract anchor hrefs from HTML pages with a single regular expression evaluated in the JVM."""

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers let a page be scanned in linear time and constant stack space. An
# unterminated quote consumes the rest of the page.
_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))?+"""
_ATTRIBUTE = rf"[\s/]++|[^\s/>][^\s/>=]*+{_VALUE}"
_ATTRIBUTES = rf"(?:{_ATTRIBUTE})*+"
_ANCHOR = rf"a(?=[\s/]{_ATTRIBUTES}>)(?:(href(?=[\s/>=]){_VALUE})|{_ATTRIBUTE})*+"
_COMMENT = r"!--.*?(?:-->|\z)"
_RAW_TEXT_ELEMENT = rf"(script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\2[\s/>]|\z)"
_OTHER_TAG = rf"[a-z][^\s/>]*+{_ATTRIBUTES}"
# Comments, scripts and other tags are matched only to skip anchor-like text inside them.
# Group 1 is the last href attribute of a complete anchor tag, and empty for anything else.
_MARKUP = rf"(?is)<(?:{_ANCHOR}|{_COMMENT}|{_RAW_TEXT_ELEMENT}|{_OTHER_TAG})"
_NAME_AND_QUOTES = r"""(?is)\Ahref\s*+=?+\s*+(?:(["'])(.*)\1\z)?"""

_RARE_ENTITY = r"&(?!amp;)(?:#|[A-Za-z0-9]++(?!=))"
_ENTITY = re.compile(r"&(?:#[0-9]{1,64};?|#[xX][0-9a-fA-F]+;?|([A-Za-z0-9]+[;=]?))")


def decode_entities(value: str) -> str:
    """Decode HTML entities in an attribute value as browsers do, leaving '?a=1&copy=2' unchanged."""

    def decode_match(match: re.Match) -> str:
        is_known = match[1] is None or match[1] in html5
        return html.unescape(match[0]) if is_known else match[0]

    return _ENTITY.sub(decode_match, value)


def _decode_pages(pages: pa.Array) -> pa.Array:
    decoded = [
        hrefs and list(map(decode_entities, hrefs)) for hrefs in pages.to_pylist()
    ]
    return pa.array(decoded, pa.list_(pa.string()))


def raw_hrefs(page: Column) -> Column:
    """Return a page's href values in document order, unquoted but with entities still encoded."""
    attributes = F.array_remove(F.regexp_extract_all(page, F.lit(_MARKUP), 1), "")
    return F.transform(
        attributes, lambda href: F.regexp_replace(href, _NAME_AND_QUOTES, "$2")
    )


def decode_hrefs(hrefs: Column) -> Column:
    """Decode the HTML entities in an array of hrefs.

    '&amp;' is handled in the JVM. Only arrays that contain other entities are passed to a Python
    UDF, which has the full entity table.
    """
    udf_input = F.when(F.array_join(hrefs, " ").rlike(_RARE_ENTITY), hrefs)
    jvm_decoded = F.transform(
        hrefs, lambda href: F.replace(href, F.lit("&amp;"), F.lit("&"))
    )
    return F.coalesce(
        F.arrow_udf(_decode_pages, "array<string>")(udf_input), jvm_decoded
    )
