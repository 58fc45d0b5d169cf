"""Finding and redacting personal data.

A pattern proposes a span, a validator (a checksum, where the kind has one) confirms it, and words near
it raise or lower its score. Texts are scanned where they are read; nothing is shuffled.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scopesift.llm.texts import (
    pack_row_struct,
    doc_id,
    map_text_column,
    unpack_row_struct,
)

_FINDINGS_SCHEMA = "struct<spans: array<struct<kind: string, start: int, end: int, score: double>>, redacted: string>"


def _extract_digits(span: str) -> str:
    return re.sub(r"[^0-9]", "", span)


def is_card(span: str) -> bool:
    """Return whether the span has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(span)
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_iban(span: str) -> bool:
    """Return whether the span has 15 to 34 characters, ignoring spaces, and passes the mod-97 check."""
    iban = span.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def is_routing_number(span: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(span, (3, 7, 1) * 3)) % 10 == 0
    )


def is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone(span: str) -> bool:
    return 9 <= len(_extract_digits(span)) <= 15


def is_ipv4(span: str) -> bool:
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return sum(map(bool, span.split(":"))) >= 3


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    ``hint`` is an RE2 pattern that any text with a match has too; it spares most texts the scan. ``score``
    is that of a confirmed span, and ``context`` lists the words that raise it. The spans of a ``base`` kind
    are reported whatever their score. Where ``pattern`` begins with a run of ``lead`` characters, it's tried
    once per run, which keeps the scan linear.
    """

    kind: str
    pattern: str
    hint: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    base: bool = False
    lead: str = ""

    def confirmed(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (start, end) for each validated match. Base recognizers use leftmost non-overlapping matches.

        A match may start in an adjacent number, so non-base recognizers resume searching inside the match. Their
        patterns must therefore have a bounded match length.
        """
        regex = re.compile(self.pattern)
        run_start_regex = (
            re.compile(f"(?<!{self.lead}){self.pattern}") if self.lead else regex
        )
        pos = 0
        while match := regex.match(text, pos) or run_start_regex.search(text, pos):
            if self.confirm(match[0]):
                yield match.span()
            pos = match.end() if self.base else match.start() + 1


_EMAIL_LOCAL_CHARS = r"[A-Za-z0-9._%+-]"
_CARD_WORDS = (
    "card credit debit visa mastercard amex payment carte karte kreditkarte tarjeta"
)
_PHONE_WORDS = "phone telephone tel mobile cell call fax telefon téléphone teléfono"
_HOST_WORDS = "ip ipv4 ipv6 address host server client login"
_BANK_WORDS = "iban bank account transfer konto compte cuenta"
# Countries whose IBAN ends in a full group of four, keyed by length. Only the length separates it from trailing text.
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_FORMS = (
    *(
        rf"(?:{codes})[0-9]{{2}}(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, codes in _FULL_GROUP_IBANS.items()
    ),
    r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
)

RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=_EMAIL_LOCAL_CHARS + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        confirm=bool,
        score=0.8,
        context="email mail mailto contact courriel correo",
        base=True,
        lead=_EMAIL_LOCAL_CHARS,
    ),
    Recognizer(
        "ip",
        r"[0-9]++(?:\.[0-9]++){3}",
        r"\.\d+\.\d+\.\d",
        is_ipv4,
        0.6,
        _HOST_WORDS,
        base=True,
        lead="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"\d([ -]?\d){11}",
        is_card,
        0.7,
        _CARD_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+\d",
        is_phone,
        0.6,
        _PHONE_WORDS,
        base=True,
    ),
    Recognizer(
        kind="iban",
        pattern=rf"\b(?:{'|'.join(_IBAN_FORMS)})\b",
        hint=r"[A-Z]{2}\d\d",
        confirm=is_iban,
        score=0.8,
        context=_BANK_WORDS,
    ),
    # A card number adjacent to another number, which the base pattern matches as a single overlong number.
    Recognizer(
        kind="adjoining_card",
        pattern=r"(?<![\w.])[3-6][0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}|[0-9]{6}\1[0-9]{5})\b",
        hint=r"\d([ -]?\d){14}",
        confirm=is_card,
        score=0.5,
        context=_CARD_WORDS,
    ),
    Recognizer(
        kind="area_phone",
        pattern=r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ .-][0-9]{4}\b",
        hint=r"\(\d+\)",
        confirm=is_phone,
        score=0.5,
        context=_PHONE_WORDS,
    ),
    # An international phone number followed by another number, which makes the base pattern's match too long.
    Recognizer(
        kind="adjoining_phone",
        pattern=r"(?<!\w)\+[1-9](?:[ ().-]{0,2}[0-9]){8,14}(?![.-]?\w)",
        hint=r"\+\d",
        confirm=is_phone,
        score=0.5,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"\b(?:[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}(?:[ ./-]?[0-9]{2,4}){2,4})\b",
        hint=r"\d([ ./-]?\d){8}",
        confirm=is_phone,
        score=0.3,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=r"-\d\d-\d{4}",
        confirm=is_social_security_number,
        score=0.5,
        context="ssn social security taxpayer",
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        r"\d{9}",
        is_routing_number,
        0.25,
        "routing aba bank transit",
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        hint=r":[0-9A-Fa-f]{0,4}:",
        confirm=is_ipv6,
        score=0.6,
        context=_HOST_WORDS,
    ),
)


@dataclass(frozen=True)
class PersonalDataRules:
    """PII detection rules. Within ``reach`` characters of a span, a context word adds ``boost`` and a ``harmless`` word subtracts it."""

    recognizers: tuple[Recognizer, ...] = RECOGNIZERS
    harmless: str = "version release isbn sku serial order invoice tracking part model"
    reach: int = 40
    boost: float = 0.3
    min_score: float = 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def _score_spans(
    text: str, recognizer: Recognizer, rules: PersonalDataRules
) -> Iterator[Span]:
    for start, end in recognizer.confirmed(text):
        context_window = f"{text[max(start - rules.reach, 0) : start]} {text[end : end + rules.reach]}"
        nearby_words = set(re.findall(r"\w+", context_window.lower()))
        boost_sign = nearby_words.isdisjoint(
            rules.harmless.split()
        ) - nearby_words.isdisjoint(recognizer.context.split())
        score = min(max(recognizer.score + rules.boost * boost_sign, 0.0), 1.0)
        yield Span(recognizer.kind, start, end, round(score, 6))


def _find_spans(
    text: str, recognizers: list[Recognizer], rules: PersonalDataRules
) -> list[Span]:
    candidates = [
        (span, recognizer.base)
        for recognizer in recognizers
        for span in _score_spans(text, recognizer, rules)
    ]
    spans, max_end = [], 0
    for span, is_base in sorted(
        candidates, key=lambda pair: (pair[0].start, not pair[1])
    ):
        if is_base or (span.score >= rules.min_score and span.end > max_end):
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, pos = [], 0
    for span in spans:
        if span.start >= pos:
            parts += text[pos : span.start], f"[{span.kind.upper()}]"
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])


def _findings_column(text: Column | str, rules: PersonalDataRules) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        recognizers_by_row: dict[int, list[Recognizer]] = {}
        for recognizer in rules.recognizers:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, recognizer.hint)
            ).to_pylist():
                recognizers_by_row.setdefault(row, []).append(recognizer)
        findings = [([], None)] * len(texts)
        for row, recognizers in recognizers_by_row.items():
            row_text = texts[row].as_py()
            if spans := _find_spans(row_text, recognizers, rules):
                findings[row] = spans, _redact_spans(row_text, spans)
        return pa.array(findings, arrow_type)

    return map_text_column(text, scan_batch, _FINDINGS_SCHEMA).alias("findings")


def find_personal_data(
    docs: DataFrame, rules: PersonalDataRules = PersonalDataRules()
) -> DataFrame:
    """Return (doc_id, spans, redacted) for every row, including duplicate rows and rows with a null doc_id.

    ``spans`` lists (kind, start, end, score) in code points, end exclusive, sorted by start with ties broken
    by recognizer order. A non-base span must score at least ``min_score`` and extend past all preceding spans.
    ``redacted`` is the text with each span replaced by ``[KIND]``, merging overlapping spans. It is null when
    there are no spans, as for null or empty text. Runtime is linear in the length of the text.
    """
    return docs.select(doc_id(), _findings_column("text", rules)).select(
        "doc_id", "findings.*"
    )


def redact(
    docs: DataFrame, rules: PersonalDataRules = PersonalDataRules()
) -> DataFrame:
    """Redact PII in ``docs``, preserving all rows and columns. Rows without spans, including null texts, are unchanged."""
    return unpack_row_struct(
        pack_row_struct(docs).select("row", _findings_column("row.text", rules)),
        F.col("findings.redacted"),
    )
