"""Locate and extract the passage of a report that discusses emissions.

Positions are 1-based code point indices. They are computed on the lower-cased text and applied to
the original.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scopesift.functions.text import SPACE, strip
from scopesift.settings import ExcerptSettings

PARAGRAPH_BREAK = "\n\n"

_BLOCK_CHARS = 1024


def find_anchor(lower_text: Column, settings: ExcerptSettings) -> Column:
    """Return the highest-priority anchor keyword found in the text, or null if there is none."""
    return F.coalesce(
        *(F.when(lower_text.contains(anchor), anchor) for anchor in settings.anchors)
    )


def passage_end(
    lower_text: Column, position: Column, settings: ExcerptSettings
) -> Column:
    """Return the position of the first paragraph break from ``position + min_chars``, or that position if none."""
    min_end = position + settings.min_chars
    return F.greatest(F.position(F.lit(PARAGRAPH_BREAK), lower_text, min_end), min_end)


def cut_excerpt(
    text: Column, position: Column, end: Column, settings: ExcerptSettings
) -> Column:
    """Extract the passage from ``position`` to ``end``, or the start of the text if it has no anchor."""
    passage = strip(text.substr(position, end - position)).substr(1, settings.max_chars)
    ellipsis = F.when(F.length(text) > settings.max_chars, "...").otherwise("")
    fallback = F.concat(strip(text.substr(1, settings.max_chars)), ellipsis)
    return F.when(position.isNotNull(), passage).otherwise(fallback)


def _slice_utf32(encoded: Column, start: Column, length: Column | int) -> Column:
    """Decode a 0-based slice of UTF-32 text. A BOM is prepended because decoding strips one leading BOM."""
    bom = F.lit("\ufeff".encode("utf-32-be"))
    return F.decode(
        F.concat(bom, F.substring(encoded, 4 * start + 1, 4 * length)), "UTF-32"
    )


def anchor_blocks(
    text: Column, lower_text: Column, settings: ExcerptSettings
) -> Column:
    """Return (offset, positions in the block, text, lowered) for each block where the top-priority anchor starts.

    ``substring`` scans a UTF-8 string from the start, which is quadratic for a long report with many anchor
    matches. Blocks are therefore sliced from a fixed-width encoding, each with enough overlap to extract all its
    passages. If a paragraph break occurs beyond the overlap, a sentinel break is appended to the ``lowered`` field.
    """
    anchor = settings.anchors[0]
    # A passage can start with whitespace only if lower-casing has shifted the positions.
    max_space_run = F.array_max(
        F.transform(F.split(text, f"[^{SPACE}]+"), lambda run: F.length(run))
    )
    padding = F.when(F.length(lower_text) != F.length(text), max_space_run).otherwise(0)
    document = F.struct(
        F.encode(text, "UTF-32").alias("text"),
        F.encode(lower_text, "UTF-32").alias("lowered"),
        (
            padding
            + _BLOCK_CHARS
            + max(settings.min_chars, settings.max_chars)
            + len(PARAGRAPH_BREAK)
        ).alias("size"),
        (
            F.length(lower_text)
            - F.length(F.substring_index(lower_text, PARAGRAPH_BREAK, -1))
        ).alias("breaks_end"),
    )

    def build_blocks(document: Column) -> Column:
        def get_search_window(offset: Column) -> Column:
            return _slice_utf32(
                document["lowered"], offset, _BLOCK_CHARS + len(anchor) - 1
            )

        def build_block(offset: Column) -> Column:
            # The NUL prefix keeps the first segment non-empty and makes the cumulative lengths 1-based.
            segments = F.split(
                F.concat(F.lit("\0"), get_search_window(offset)), rf"(?=\Q{anchor}\E)"
            )
            end_offsets = F.aggregate(segments, F.array(F.lit(0)), _append_end_offset)
            sentinel = F.when(
                document["breaks_end"] > offset + document["size"], PARAGRAPH_BREAK
            ).otherwise("")
            return F.struct(
                offset.alias("offset"),
                F.slice(end_offsets, 2, F.size(segments) - 1).alias("positions"),
                _slice_utf32(document["text"], offset, document["size"]).alias("text"),
                F.concat(
                    _slice_utf32(document["lowered"], offset, document["size"]),
                    sentinel,
                ).alias("lowered"),
            )

        offsets = F.sequence(F.lit(0), F.length(lower_text), F.lit(_BLOCK_CHARS))
        return F.transform(
            F.filter(
                offsets, lambda offset: get_search_window(offset).contains(anchor)
            ),
            build_block,
        )

    # Bind the encoded text to a lambda variable so that it is computed once rather than per block.
    return F.transform(F.array(document), build_blocks)[0]


def _append_end_offset(ends: Column, piece: Column) -> Column:
    return F.array_append(ends, F.element_at(ends, -1) + F.length(piece))
