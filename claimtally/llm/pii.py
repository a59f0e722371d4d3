"""PII detection using regex matching, validation and context-based scoring.

Email addresses, IPv4 addresses, card numbers and international phone numbers are the base kinds, which are
always reported. Bank accounts, tax IDs and other numbers are reported only if they meet the score threshold.

These are column functions, so rows are processed independently: duplicate rows get identical results, other
columns are unchanged and empty input gives empty output. Null and empty texts have no spans. Texts are scanned in
full, in linear time. Spans of different base kinds may overlap; those with the same start follow ``DETECTORS`` order.
"""

import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from claimtally.llm.batches import map_texts

MIN_SCORE = 0.5
_CONTEXT_CHARACTERS = 48
_CONTEXT_WEIGHT = 0.35

# Context words that suggest a number is a non-personal identifier.
_NON_PII_CONTEXT_WORDS = frozenset(
    "version release build order invoice serial tracking isbn sku part ticket".split()
)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "score": pa.float64(),
        "base": pa.bool_(),
    }
)
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL_PART_REVERSE_PATTERN = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")


class Detector(NamedTuple):
    """A candidate finder and validator for one kind of PII. ``score`` is the confidence before context adjustment."""

    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context_words: str
    base: bool = False


def _make_regex_finder(pattern: str) -> Callable[[str], Iterable[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, matching outwards from each ``@`` to avoid quadratic time on long runs of letters."""
    last_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        if local_part := _EMAIL_LOCAL_PART_REVERSE_PATTERN.match(
            text, last_end, domain.start()
        ):
            last_end = domain.end()
            yield local_part.start(), last_end


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ipaddress.AddressValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _passes_luhn(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _passes_mod97(value: str) -> bool:
    iban = value.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def _make_mod11_validator(max_weight: int) -> Callable[[str], bool]:
    """Build a validator for two trailing mod-11 check digits. Weights cycle from 2 to ``max_weight``, right to left."""

    def is_valid(value: str) -> bool:
        digits = _extract_digits(value)[::-1]
        sums = (
            sum(d * (2 + i % (max_weight - 1)) for i, d in enumerate(digits[n:]))
            for n in (1, 2)
        )
        return (
            len(set(digits)) > 1
            and [total * 10 % 11 % 10 for total in sums] == digits[:2]
        )

    return is_valid


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans and their space-delimited prefixes, since a match may include a trailing token."""
    for match in re.finditer(
        r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)", text
    ):
        start, end = match.span(1)
        while end > start:
            yield start, end
            end = text.rfind(" ", start, end)


def _make_number_finder(pattern: str) -> Callable[[str], Iterable[tuple[int, int]]]:
    """Build a finder for matches of ``pattern`` that are not part of a longer word or number."""
    return _make_regex_finder(rf"(?<![\w+])(?<![0-9][.-])(?:{pattern})(?!\w|[.-][0-9])")


_CARD_WORDS = (
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta cartão"
)
_PHONE_WORDS = "phone telephone tel call mobile cell fax telefon téléphone teléfono telefone celular"
_IP_WORDS = "ip address host client server login"

DETECTORS = (
    Detector(
        "email",
        _find_emails,
        bool,
        0.9,
        "mail email contact write courriel correo",
        base=True,
    ),
    Detector(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        _IP_WORDS,
        base=True,
    ),
    Detector(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _passes_luhn,
        0.7,
        _CARD_WORDS,
        base=True,
    ),
    Detector(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
        0.7,
        _PHONE_WORDS,
        base=True,
    ),
    Detector(
        "iban",
        _find_ibans,
        _passes_mod97,
        0.9,
        "iban bank account transfer konto compte cuenta conta",
    ),
    Detector(
        "cnpj",
        _make_number_finder(r"[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}"),
        _make_mod11_validator(9),
        0.8,
        "cnpj",
    ),
    Detector(
        "cpf",
        _make_number_finder(r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"),
        _make_mod11_validator(11),
        0.8,
        "cpf",
    ),
    Detector(
        "cpf", _make_number_finder(r"[0-9]{11}"), _make_mod11_validator(11), 0.3, "cpf"
    ),
    Detector(
        "ssn",
        _make_number_finder(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
        bool,
        0.4,
        "ssn social security",
    ),
    # The greedy base patterns consume adjacent numbers and then fail validation. These fixed formats cover that case.
    Detector(
        "card",
        _make_number_finder(r"[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
        _passes_luhn,
        0.6,
        _CARD_WORDS,
    ),
    Detector(
        "phone",
        _make_number_finder(r"\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3,5}-[0-9]{4}"),
        bool,
        0.6,
        _PHONE_WORDS,
    ),
    Detector(
        "phone",
        _make_number_finder(
            r"(?:\([0-9]{2,3}\) ?|[0-9]{3}[ .-])[0-9]{3,5}[ .-][0-9]{4}"
        ),
        bool,
        0.4,
        _PHONE_WORDS,
    ),
    Detector(
        "ipv6",
        _make_regex_finder(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b"),
        _is_ipv6,
        0.6,
        _IP_WORDS,
    ),
)

BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)


def _score_span(detector: Detector, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - _CONTEXT_CHARACTERS) : start]} {text[end : end + _CONTEXT_CHARACTERS]}"
    words = set(re.findall(r"[^\W\d_]+", context.lower()))
    adjustment = (not words.isdisjoint(detector.context_words.split())) - (
        not words.isdisjoint(_NON_PII_CONTEXT_WORDS)
    )
    return round(min(1.0, max(0.0, detector.score + _CONTEXT_WEIGHT * adjustment)), 2)


def _detect_spans(text: str, min_score: float) -> list[tuple]:
    spans, coverage_masks = [], {}
    for detector in DETECTORS:
        for start, end in detector.propose(text):
            if 1 in coverage_masks.get(detector.kind, b"")[
                start:end
            ] or not detector.confirm(text[start:end]):
                continue
            score = _score_span(detector, text, start, end)
            if detector.base or score >= min_score:
                spans.append((detector.kind, start, end, score, detector.base))
                if detector.kind not in coverage_masks:
                    coverage_masks[detector.kind] = bytearray(len(text))
                coverage_masks[detector.kind][start:end] = b"\x01" * (end - start)
    return sorted(spans, key=lambda span: span[1])


def _detect_spans_batch(texts: pa.Array, min_score: float) -> list[list[tuple]]:
    """Detect PII spans in a batch of texts.

    Every detector needs a digit, an ``@`` or two nearby colons, so a vectorized prefilter skips texts with none.
    """
    candidate_mask = pc.match_substring_regex(
        texts, "[0-9@]|:[A-Fa-f]{0,4}:"
    ).to_pylist()
    return [
        _detect_spans(texts[i].as_py(), min_score) if is_candidate else []
        for i, is_candidate in enumerate(candidate_mask)
    ]


def find_spans(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return PII spans sorted by start offset, each with ``kind``, ``start``, ``end``, ``score`` and a ``base`` flag.

    Offsets are zero-based code point positions, and ``end`` is exclusive.
    """
    return map_texts(
        text,
        lambda: lambda texts: pa.array(
            _detect_spans_batch(texts, min_score), pa.list_(_SPAN_TYPE)
        ),
        "array<struct<kind string, start int, end int, score double, base boolean>>",
    )


def redact(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. Overlapping spans merge into the first one."""

    def redact_text(original: str, spans: list[tuple]) -> str:
        parts, last_end = [], 0
        for kind, start, end, *_ in spans:
            if start >= last_end:
                parts += [original[last_end:start], f"<{kind.upper()}>"]
            last_end = max(last_end, end)
        return "".join([*parts, original[last_end:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), _detect_spans_batch(texts, min_score)),
            pa.string(),
        )

    return map_texts(text, lambda: redact_batch, "string")
