"""Detect and mask PII: patterns match candidate spans, validators check them, and context words adjust the score."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from marketframe.llm.batches import apply_text_udf
from marketframe.llm.tables import select_id_and_text

SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, score double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.2

SpanFinder = Callable[[str], Iterator[tuple[int, int]]]

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_CONTEXT_WORD = re.compile(r"[^\W_]+")

# Context words that suggest a matched number is a false positive.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

# IBAN lengths (ISO 13616) by country, for the Single Euro Payments Area.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}


def _iban_pattern() -> str:
    """Build the IBAN regex. Only space-separated IBANs need the country's length to determine where they end."""
    grouped_patterns = [
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    ]
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(grouped_patterns)}|[A-Z0-9]{{15,34}})\b"


def make_regex_finder(pattern: str) -> SpanFinder:
    """Return a span finder that yields the leftmost non-overlapping matches of a regex."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Find emails by scanning left from each ``@``; a regex starting at the local part is quadratic on long words."""
    search_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start() + 1


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def passes_luhn(digits: str) -> bool:
    """Validate a card's Luhn checksum: with every second digit from the right doubled, the digit sum is 0 mod 10."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the mod-97 check digits of an IBAN (ISO 7064)."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_card(span: str) -> bool:
    digits = _extract_digits(span)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ipv4(span: str) -> bool:
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return sum(map(bool, span.split(":"))) >= 3 and bool(_extract_digits(span))


def _is_social_security_number(span: str) -> bool:
    area, group, serial = span.split("-")
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII. Its spans must contain a digit or an ``@``.

    A validated span has a base score of ``score``. ``SUPPORT`` is added if one of the space-separated ``context`` words
    is nearby, and ``DOUBT`` is subtracted near a negative context word such as "invoice" or "version".
    """

    kind: str
    propose: SpanFinder
    confirm: Callable[[str], bool]
    score: float
    context: str

    def find(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                context_text = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
                context_words = set(_CONTEXT_WORD.findall(context_text.lower()))
                adjustment = SUPPORT * bool(
                    context_words.intersection(self.context.split())
                ) - DOUBT * bool(context_words & _NEGATIVE_CONTEXT_WORDS)
                yield self.kind, start, end, round(min(self.score + adjustment, 1.0), 6)


_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_PHONE_WORDS = (
    "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)
_HOST_WORDS = "address client host ip ipv4 ipv6 server"

# High-confidence patterns that meet the default threshold regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email", _find_email_spans, bool, 0.9, "contact correo courriel email mail"
    ),
    Recognizer(
        "ip",
        make_regex_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.7,
        _HOST_WORDS,
    ),
    Recognizer(
        "card", make_regex_finder(r"[0-9](?:[ -]?[0-9])+"), _is_card, 0.8, _CARD_WORDS
    ),
    Recognizer(
        "phone",
        make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda span: 10 <= len(_extract_digits(span)) <= 15,
        0.7,
        _PHONE_WORDS,
    ),
)

# The last three are ambiguous patterns that need a supporting context word to reach the threshold.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        make_regex_finder(_iban_pattern()),
        passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto",
    ),
    Recognizer(
        "ipv6",
        make_regex_finder(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}\b"),
        _is_ipv6,
        0.6,
        _HOST_WORDS,
    ),
    Recognizer(
        "short_card",
        make_regex_finder(r"\b4[0-9]{12}\b"),
        passes_luhn,
        0.3,
        _CARD_WORDS,
    ),
    Recognizer(
        "ssn",
        make_regex_finder(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
        _is_social_security_number,
        0.4,
        "security social ssn",
    ),
    Recognizer(
        "local_phone",
        make_regex_finder(
            r"(?<![\w+(.-])(?<![0-9)] )\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}\b"
        ),
        lambda span: 9 <= len(_extract_digits(span)) <= 11,
        0.3,
        _PHONE_WORDS,
    ),
)


def _find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> dict[int, list[tuple]]:
    """Return the PII spans keyed by row index in the batch, omitting texts that have none."""
    spans_by_row = {}
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        text = texts[row].as_py()
        spans = [
            span
            for recognizer in recognizers
            for span in recognizer.find(text)
            if span[3] >= min_score
        ]
        if spans:
            spans_by_row[row] = sorted(spans, key=lambda span: span[1])
    return spans_by_row


def detect_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return a ``SPANS_SCHEMA`` column of end-exclusive code point spans, sorted by start, then recognizer order."""

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans(texts, recognizers, min_score)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_ARROW_TYPE
        )

    return apply_text_udf(detect_batch, text, SPANS_SCHEMA)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row. Only spans of different kinds can overlap.

    Null and empty texts have no spans, and runtime is linear in text length. Rows are processed independently, so null
    ids and duplicate rows each get a result, and empty input gives empty output. Other columns are ignored.
    """
    return select_id_and_text(docs).select(
        "doc_id", detect_pii_spans("text", recognizers, min_score).alias("spans")
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``, merging overlapping spans.

    Masking can shorten an invalid digit sequence into a valid match, so it repeats until no spans remain.
    ``n_chars``, if present, is recomputed for masked texts. All other values are unchanged, including null texts.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        masked_texts: list[str | None] = [None] * len(texts)
        original_indices = range(len(texts))
        while spans_by_row := _find_spans(texts, recognizers, min_score):
            for row, spans in spans_by_row.items():
                masked_texts[original_indices[row]] = _mask_spans(
                    texts[row].as_py(), spans
                )
            original_indices = [original_indices[row] for row in spans_by_row]
            texts = pa.array(
                [masked_texts[index] for index in original_indices], pa.string()
            )
        return pa.array(masked_texts, pa.string())

    masked_text = apply_text_udf(mask_batch, "text", "string")
    updates = {"text": coalesce(masked_text, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            F.length(masked_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(updates)
