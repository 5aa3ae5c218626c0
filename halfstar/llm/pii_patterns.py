"""Column expressions that find candidate PII spans and extract format and context features.

A span is a struct of ``kind``, ``start`` and ``end``, in zero-based code points, end exclusive.
Quantifiers are possessive or bounded, and matches start only at the beginning of a character run,
so matching takes linear time and stack usage does not grow with the length of the run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    exists,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

from halfstar.llm.spans import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone")

# Context words that indicate each PII kind, and words that indicate a non-PII reference number.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "host", "server", "client", "adresse"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "carte",
        "karte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "call",
        "mobile",
        "fax",
        "telefon",
        "teléfono",
    ),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "ref",
    "reference",
    "part",
    "sku",
    "id",
    "version",
    "build",
    "ticket",
    "total",
    "timestamp",
    "commande",
    "bestellung",
    "pedido",
)

# Characters of context on each side of a candidate used to classify it.
CONTEXT_CHARS = 24

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL_PART_CHAR = r"[\p{L}\p{N}._%+'-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"
_BRACKETED_AT = r" ?[\[({](?:at|AT|@)[\])}] ?"
_BRACKETED_DOT = r" ?[\[({](?:dot|DOT|\.)[\])}] ?"
_OBFUSCATED_DOMAIN = rf"(?:{_BRACKETED_AT}| @ ){_DOMAIN_LABEL}(?:(?:{_BRACKETED_DOT}|\.){_DOMAIN_LABEL})++"
_BRACKETS = tuple("[({")
_DIGITS = tuple("0123456789")


@dataclass(frozen=True)
class PiiPattern:
    """A regex for one PII kind. Every match contains one of ``clues``, used as a fast prefilter."""

    kind: str
    pattern: str
    clues: tuple[str, ...]

    def matches(self, text: Column) -> Column:
        """Return the leftmost non-overlapping matches, with ``value``, ``before`` and ``after``.

        Offsets are computed from the lengths of the matches and of the gaps between them.
        """

        def build_spans(values: Column, gaps: Column) -> Column:
            def build_span(end: Column, i: Column) -> Column:
                return struct(
                    lit(self.kind).alias("kind"),
                    (end - length(values[i])).alias("start"),
                    end.alias("end"),
                    values[i].alias("value"),
                    right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
                )

            segment_lengths = transform(
                values, lambda value, i: length(gaps[i]) + length(value)
            )
            return transform(
                prefix_scan(segment_lengths, lambda a, b: a + b), build_span
            )

        def search(text: Column) -> Column:
            values = regexp_extract_all(text, lit(self.pattern), 0)
            return let(
                values,
                lambda v: let(split(text, self.pattern), lambda g: build_spans(v, g)),
            )

        may_match = exists(
            lit(list(self.clues)), lambda substring: text.contains(substring)
        )
        return let(when(may_match, text).otherwise(""), search)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the digits of a value have a valid Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.try_cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = transform(split(reverse(_digits(value)), ""), weight_digit)
    return (aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10).eqNullSafe(
        0
    )


# Strict patterns and their validators. A valid match is PII regardless of context.
STRICT_PATTERNS: dict[PiiPattern, Callable[[Column], Column]] = {
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
    ): lambda value: lit(True),
    PiiPattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _DIGITS): (
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    ),
    PiiPattern("card", r"[0-9](?:[ -]?[0-9])++", _DIGITS): (
        lambda value: length(_digits(value)).between(16, 19) & passes_luhn(value)
    ),
    PiiPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", ("+",)): (
        lambda value: length(_digits(value)).between(8, 15)
    ),
}

# Loose patterns, whose matches overlap and are often false positives. In order: Unicode emails,
# obfuscated emails, IPv6, defanged IPv4, card numbers, national phone numbers, and international
# phone numbers. Unlike the strict patterns, they do not extend into an adjacent number.
LOOSE_PATTERNS = (
    PiiPattern(
        "email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})*+",
        ("@",),
    ),
    PiiPattern(
        "email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++(?:{_OBFUSCATED_DOMAIN}| at {_DOMAIN_LABEL}(?: dot {_DOMAIN_LABEL})++)",
        ("@", " dot ", *_BRACKETS),
    ),
    PiiPattern(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])", (":",)
    ),
    PiiPattern(
        "ip",
        rf"(?<![0-9])[0-9]{{1,3}}+(?:{_BRACKETED_DOT}[0-9]{{1,3}}+){{3}}",
        _BRACKETS,
    ),
    PiiPattern(
        "card",
        r"[0-9](?<![0-9]{2})(?:[0-9]{11,23}+|[0-9]{3}(?:[ .-][0-9]{4,6}+){2,3})(?![0-9])",
        _DIGITS,
    ),
    PiiPattern(
        "phone",
        r"[(0-9](?<![0-9+].)[0-9]{0,14}+\)?+(?:[ ./-]?[0-9]{2,8}+(?![0-9])){0,5}+(?<=[0-9]{2})",
        _DIGITS,
    ),
    PiiPattern(
        "phone",
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\) ?)?[0-9]{1,14}+"
        r"(?:([ .-])[0-9]{2,8}+(?![0-9])(?:\1[0-9]{2,4}+(?![0-9])){0,3})?",
        ("+",),
    ),
)

# Regexes whose match counts in a candidate are features: digits, letters, digit groups, each
# separator, round numbers, and date, time, amount and top-level domain formats.
_FORMAT_COUNT_PATTERNS = (
    "[0-9]",
    r"\p{L}",
    "[0-9]+",
    r"\.",
    "-",
    " ",
    ":",
    "::",
    "/",
    r"[\[({]",
    "^0",
    r"\+",
    "00(?![0-9])",
    r"^(?:19|20)[0-9]{2}[./-]|[./-](?:19|20)[0-9]{2}$",
    r"^(?:\p{XDigit}{1,2}:)++\p{XDigit}{2}$",
    r"^[1-9][0-9]{0,2}(?:[ .][0-9]{3})++$",
    r"\P{L}\p{L}{2,6}$",
)
# Context suggesting that a candidate is part of a longer token, or is a quantity.
_ADJACENT_BEFORE = r"(?:[\p{L}\p{N}_$€£#/]|[0-9][.,:-])\z"
_ADJACENT_AFTER = r"^(?:[\p{L}\p{N}_/]|[.,:-][0-9])"
_UNIT_AFTER = r"^ ?(?:[€£]|(?:EUR|USD|bytes|ms|km|kg)\b)"


def find_strict_spans(text: Column) -> Column:
    """Return the strict pattern matches that pass validation, ordered by kind and then start."""

    def find_valid_matches(pattern: PiiPattern) -> Column:
        return F.filter(
            pattern.matches(text),
            lambda match: STRICT_PATTERNS[pattern](match["value"]),
        )

    return transform(concat(*map(find_valid_matches, STRICT_PATTERNS)), span_of)


def find_candidate_spans(text: Column) -> Column:
    """Return every loose pattern match as a span with its ``features``."""
    matches = concat(*[pattern.matches(text) for pattern in LOOSE_PATTERNS])
    return transform(
        matches,
        lambda match: span_of(match).withField("features", _extract_features(match)),
    )


def span_of(match: Column) -> Column:
    """Project a match to its ``kind``, ``start`` and ``end`` fields."""
    return struct(*[match[field].alias(field) for field in ("kind", "start", "end")])


def _extract_features(match: Column) -> Column:
    """Encode a match's format and context as an array of small non-negative integers."""
    kind, value, before, after = (
        match[field] for field in ("kind", "value", "before", "after")
    )

    def check_kind_cues(predicate: Callable[[tuple[str, ...]], Column]) -> Column:
        return coalesce(
            *[when(kind == name, predicate(CUES[name])) for name in PII_KINDS]
        )

    counts = [
        length(value),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
        *[regexp_count(value, lit(pattern)) for pattern in _FORMAT_COUNT_PATTERNS],
    ]
    flags = [
        *[kind == name for name in PII_KINDS],
        passes_luhn(value),
        check_kind_cues(lambda cues: _has_preceding_cue(before, cues, NON_PII_CUES)),
        check_kind_cues(lambda cues: _has_preceding_cue(before, NON_PII_CUES, cues)),
        before.rlike(_ADJACENT_BEFORE),
        after.rlike(_ADJACENT_AFTER),
        after.rlike(_UNIT_AFTER),
    ]
    return array(*counts, *[flag.cast("int") for flag in flags])


def _has_preceding_cue(
    before: Column, cues: tuple[str, ...], conflicting_cues: tuple[str, ...]
) -> Column:
    """Check whether a cue is among the last three words, with no conflicting cue after it."""
    other_word = rf"\W++(?!(?:{'|'.join(conflicting_cues)})\b)\w++"
    return before.rlike(rf"(?iU)\b(?:{'|'.join(cues)})\b(?:{other_word}){{0,2}}\W*+$")
