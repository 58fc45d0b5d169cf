"""Page extractors that convert PDF bytes to per-page text and raise on malformed files."""

import importlib.util
import io
import re
import zlib
from collections.abc import Callable, Iterator

from scopesift.errors import InputError

PageExtractor = Callable[[bytes], list[str]]

_STARTXREF = re.compile(rb"startxref\s+(\d+)\s+%%EOF")
_XREF_LINE = re.compile(rb"(\d+) (\d+)(?: ([nf]))?")
_OBJECT = re.compile(rb"\s*\d+\s+\d+\s+obj(.*?)(?:endobj|stream\r?\n)", re.S)
_INDIRECT_REF = re.compile(rb"(\d+)\s+\d+\s+R")
_REFERENCE_ENTRY = re.compile(
    rb"/(Root|Pages|Kids|Contents)\s*(\[[^\]]*\]|\d+\s+\d+\s+R)"
)
_LENGTH = re.compile(rb"/Length\s+(\d+)")
_FLATE = re.compile(rb"/Filter\s*(?:/FlateDecode|\[\s*/FlateDecode\s*\])")
_STREAM_END = re.compile(rb"\s*endstream")
_TEXT = re.compile(
    rb"\(([^\\()]*+(?:(?:\\.|\([^\\()]*+\))[^\\()]*+)*+)\)\s*Tj|([\]>]\s*T[jJ])", re.S
)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(.))", re.S)
_ESCAPE_MAP = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
}


def extractor_name(extractor: PageExtractor) -> str:
    """Return the extractor's fully qualified function or class name, which identifies it across runs."""
    func_or_class = extractor if hasattr(extractor, "__qualname__") else type(extractor)
    return f"{func_or_class.__module__}.{func_or_class.__qualname__}"


def simple_pages(data: bytes) -> list[str]:
    """Extract page text from a simple PDF: a classic xref table, WinAnsi text, one ``Tj`` string per line.

    Requires no third-party library. Files that render text in other ways raise an error instead of
    producing blank pages; use ``layout_extractor`` for those.
    """
    xref_starts = _STARTXREF.findall(
        data, max(data.rfind(b"startxref", 0, data.rfind(b"%%EOF")), 0)
    )
    if not data.startswith(b"%PDF-") or not xref_starts:
        raise ValueError("not a complete PDF file")
    xref_table, _, trailer = data[int(xref_starts[-1]) :].partition(b"trailer")
    offsets = _parse_xref_offsets(xref_table)

    def load_object(obj_num: int) -> re.Match:
        if obj_num not in offsets or not (
            obj_match := _OBJECT.match(data, offsets[obj_num])
        ):
            raise ValueError(f"object {obj_num} is missing")
        return obj_match

    catalog = load_object(_parse_references(trailer)[b"Root"][0])
    return [
        _extract_content_text(
            b"\n".join(_decode_stream(load_object(obj_num)) for obj_num in content_refs)
        )
        for content_refs in _iter_page_contents(
            _parse_references(catalog[1])[b"Pages"], load_object
        )
    ]


def _parse_xref_offsets(xref_table: bytes) -> dict[int, int]:
    if not xref_table.lstrip().startswith(b"xref"):
        raise ValueError("no classic xref table")
    offsets, obj_num = {}, 0
    for first_field, _, entry_type in _XREF_LINE.findall(xref_table):
        if entry_type == b"n":
            offsets[obj_num] = int(first_field)
        obj_num = obj_num + 1 if entry_type else int(first_field)
    return offsets


def _parse_references(dictionary: bytes) -> dict[bytes, list[int]]:
    entries = _REFERENCE_ENTRY.findall(dictionary)
    return {key: list(map(int, _INDIRECT_REF.findall(value))) for key, value in entries}


def _iter_page_contents(
    stack: list[int], load_object: Callable[[int], re.Match]
) -> Iterator[list[int]]:
    """Yield the object numbers of each page's content streams, in page tree order."""
    visited = set()
    while stack:
        obj_num = stack.pop()
        node = _parse_references(load_object(obj_num)[1])
        if b"Kids" not in node:
            yield node.get(b"Contents", [])
        elif obj_num in visited:
            raise ValueError("the page tree has a cycle")
        else:
            visited.add(obj_num)
            stack.extend(reversed(node[b"Kids"]))


def _decode_stream(obj_match: re.Match) -> bytes:
    data = obj_match.string
    header = obj_match[1]
    start = obj_match.end()
    length_match = _LENGTH.search(header)
    if not length_match or not _STREAM_END.match(
        data, end := start + int(length_match[1])
    ):
        raise ValueError("a content stream has the wrong length")
    if b"/Filter" not in header:
        return data[start:end]
    if not _FLATE.search(header):
        raise ValueError("a content stream has an unsupported filter")
    return zlib.decompress(data[start:end])


def _unescape(escape: re.Match) -> bytes:
    return (
        bytes([int(escape[1], 8) & 0xFF])
        if escape[1]
        else _ESCAPE_MAP.get(escape[2], escape[2])
    )


def _extract_content_text(content: bytes) -> str:
    text_matches = _TEXT.findall(content)
    if any(unsupported_op for _, unsupported_op in text_matches):
        raise ValueError("kerned or hex-encoded text needs the layout extractor")
    lines = b"\n".join(line for line, _ in text_matches)
    return _ESCAPE.sub(_unescape, lines).decode("cp1252", errors="replace")


def layout_extractor() -> PageExtractor:
    """Return an extractor for arbitrary PDFs. Requires pdfplumber on the driver and the executors."""
    if importlib.util.find_spec("pdfplumber") is None:
        raise InputError(
            "Layout extraction needs the pdfplumber package, which is not installed"
        )

    def layout_pages(data: bytes) -> list[str]:
        import pdfplumber

        with pdfplumber.open(io.BytesIO(data)) as document:
            return [page.extract_text() or "" for page in document.pages]

    return layout_pages
