"""Detect and redact personally identifiable information (PII).

A regex matches a candidate span, a validator such as a checksum confirms it, and context words
raise or lower its score. Each row is processed independently, so no shuffle is needed.
"""

import ipaddress
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct

from defect_curves.llm.frames import make_row_udf, text_or_empty, with_struct_fields

SCORE_THRESHOLD = 0.5
CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.3

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, base: boolean, score: double>>"
)
_DIGIT = re.compile("[0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")
# Check letters for a Spanish identity number (DNI), indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# Latin, Greek and Cyrillic only: in scripts without spaces, an address has no clear boundaries.
_NAME_CHARS = r"\w\u00c0-\u052f"
_IBAN_START = r"[A-Z]{2}\d\d"
_IBAN_GROUP = r"(?: ?[A-Z\d]{4})"

# Context words that indicate each kind of PII in English, French, German and Spanish.
CONTEXT_WORDS = {
    "email": {"email", "mail", "contact", "courriel", "kontakt", "correo"},
    "ip": {"ip", "address", "host", "client", "server", "adresse", "dirección"},
    "card": {
        "card",
        "credit",
        "visa",
        "mastercard",
        "amex",
        "carte",
        "kreditkarte",
        "tarjeta",
    },
    "phone": {
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "téléphone",
        "telefon",
        "teléfono",
    },
    "iban": {"iban", "account", "bank", "compte", "konto", "cuenta"},
    "national_id": {
        "ssn",
        "social",
        "security",
        "nir",
        "insee",
        "sécurité",
        "dni",
        "nif",
    },
}
# Context words that indicate a false positive: a number that only looks like PII.
NEGATIVE_CONTEXT_WORDS = {
    "version",
    "build",
    "isbn",
    "serial",
    "order",
    "invoice",
    "sku",
    "tracking",
}


def passes_luhn(digits: str) -> bool:
    """Validate a payment card number with the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate an IBAN's check digits with the mod-97 checksum."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(value)) >= 1 << 124
    except ValueError:
        return False


def _is_card(value: str, fewest: int = 14) -> bool:
    return fewest <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_iban(value: str) -> bool:
    return 15 <= len(compact := value.replace(" ", "")) <= 34 and passes_mod_97(compact)


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_nir(value: str) -> bool:
    number, check_digits = divmod(int(_extract_digits(value)), 100)
    return 97 - number % 97 == check_digits


class Recognizer(NamedTuple):
    """A PII pattern with a prefilter (`clue`), a validator (`confirms`) and an initial score."""

    kind: str
    clue: re.Pattern
    pattern: re.Pattern
    confirms: Callable[[str], bool]
    score: float


def _build_recognizer(
    kind: str,
    pattern: str,
    validator: Callable[[str], bool],
    score: float,
    clue: str = "[0-9]",
) -> Recognizer:
    return Recognizer(
        kind, re.compile(clue), re.compile(pattern, re.ASCII), validator, score
    )


# The first two patterns also match incomplete candidates, so the regex engine consumes them once
# instead of retrying from every character.
BASE_RECOGNIZERS = (
    _build_recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda value: "@" in value,
        0.9,
        clue="@",
    ),
    _build_recognizer("ip", r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?", _is_ipv4, 0.6),
    _build_recognizer("card", r"[0-9]+(?:[\x20-][0-9]+)*", _is_card, 0.7),
    _build_recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
        0.7,
    ),
)
EXTENDED_RECOGNIZERS = (
    _build_recognizer(
        "email",
        rf"(?<![{_NAME_CHARS}.%+-])[{_NAME_CHARS}.%+-]+@[{_NAME_CHARS}-]+(?:\.[{_NAME_CHARS}-]+)+",
        lambda value: not value.isascii(),
        0.9,
        clue="@",
    ),
    _build_recognizer(
        "email",
        r"(?<![\w.%+-])[\w.%+-]+ ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+",
        bool,
        0.7,
        clue=r"at[\])]",
    ),
    # An IBAN that ends with a full group may be followed by text that looks like another group,
    # such as "EUR". Try each number of full groups too, and let the checksum select the match.
    *(
        _build_recognizer(
            "iban",
            rf"\b{_IBAN_START}{_IBAN_GROUP}{suffix}\b",
            _is_iban,
            0.8,
            _IBAN_START,
        )
        for suffix in (r"{2,7}(?: ?[A-Z\d]{1,3})?", "{7}", "{6}", "{5}", "{4}", "{3}")
    ),
    # Standard card and phone formats, which the base patterns miss when next to other numbers.
    _build_recognizer("card", r"\b\d{15,16}\b", _is_card, 0.6),
    _build_recognizer(
        "card", r"(?<![\w.-])\d{4}([ -])\d{4}\1\d{4}\1\d{4}\b", _is_card, 0.6
    ),
    _build_recognizer(
        "card", r"(?<![\w.-])3[47]\d\d([ -])\d{6}\1\d{5}\b", _is_card, 0.6
    ),
    _build_recognizer("card", r"\b4\d{12}\b", lambda value: _is_card(value, 13), 0.3),
    _build_recognizer(
        "phone", r"(?:\+\d{1,3} ?)?\(\d{3}\) ?\d{3}[ .-]\d{4}\b", bool, 0.6
    ),
    _build_recognizer(
        "phone", r"\b(?:\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ ./-]?\d){7,10})\b", bool, 0.3
    ),
    _build_recognizer(
        "ip",
        r"(?<![\w:])[\dA-Fa-f]{4}(?::[\dA-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
    ),
    _build_recognizer("national_id", r"\b\d{3}-\d\d-\d{4}\b", _is_ssn, 0.4),
    _build_recognizer(
        "national_id", r"\b[12](?: ?\d\d){3}(?: ?\d{3}){2} ?\d\d\b", _is_nir, 0.6
    ),
    _build_recognizer(
        "national_id",
        r"\b\d{8}-?[A-Z]\b",
        lambda value: _DNI_LETTERS[int(value[:8]) % 23] == value[-1],
        0.6,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)


def find_personal_data(
    docs: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Add a `spans` column of detected PII, ordered by start offset and then by recognizer.

    Each span has `kind`, `start`, `end`, `base` and `score`. Validated base spans are always
    included. Extended spans must score at least `threshold` and not be fully covered by earlier
    spans. Null or empty text has no spans.

    Rows are processed independently and in full, including duplicates. Empty input returns an
    empty DataFrame. Other columns are preserved unless they share a name with an output column.
    """

    def detect_spans(text: str) -> list[tuple]:
        return find_spans(text, threshold)

    return with_struct_fields(
        docs,
        struct(
            make_row_udf(detect_spans, _SPANS_SCHEMA)(text_or_empty()).alias("spans")
        ),
    )


def redact_personal_data(
    docs: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's kind. Null text stays null. All other
    columns and all rows, including duplicates, are preserved.
    """

    def redact(text: str) -> str | None:
        parts, cursor = [], 0
        for kind, start, end, _, _ in find_spans(text, threshold):
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:] if parts else None

    # The UDF returns null for unchanged text, so only redacted text is serialized back to the JVM.
    return docs.withColumn(
        "text", coalesce(make_row_udf(redact, "string")(text_or_empty()), "text")
    )


def find_spans(
    text: str, threshold: float = SCORE_THRESHOLD
) -> list[tuple[str, int, int, bool, float]]:
    """Return the PII spans in a single text. Runs in linear time."""
    prefilter_cache = {}
    covered = bytearray(len(text))
    spans = []
    for is_base, recognizers in (
        (True, BASE_RECOGNIZERS),
        (False, EXTENDED_RECOGNIZERS),
    ):
        for kind, prefilter, pattern, validator, initial_score in recognizers:
            if prefilter not in prefilter_cache:
                prefilter_cache[prefilter] = prefilter.search(text)
            for match in pattern.finditer(text) if prefilter_cache[prefilter] else ():
                if not validator(match[0]):
                    continue
                start, end = match.span()
                score = min(
                    1.0,
                    max(0.0, initial_score + _context_score(text, kind, start, end)),
                )
                if is_base or (score >= threshold and covered.find(0, start, end) >= 0):
                    spans.append((kind, start, end, is_base, score))
                    covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span[1])


def _context_score(text: str, kind: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(_LETTERS.findall(context.lower()))
    return CONTEXT_WEIGHT * (
        bool(words & CONTEXT_WORDS[kind]) - bool(words & NEGATIVE_CONTEXT_WORDS)
    )
