"""Detect and redact personal data (PII) using only built-in Spark functions, with no shuffle.

A regex finds candidate spans of each kind, a checksum or range check validates them, and context
words raise or lower their score. Offsets are in code points, and a span's end is exclusive.
"""

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    format_string,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from tallyhouse.llm.arrays import let, prefix_scan
from tallyhouse.llm.rows import named, unwrap_rows, sanitized_text, wrap_rows

CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
CONTEXT_LOSS = 0.2
MIN_SCORE = 0.5

_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``needs`` is the body of a regex character class, and every match of ``pattern`` must contain
    one of its characters. A match validated by ``confirm`` starts at ``score``. It gains
    ``CONTEXT_GAIN`` if its context contains a word from ``for_it``, and loses ``CONTEXT_LOSS`` if
    it contains one from ``against_it``. The context extends up to ``CONTEXT_CHARS`` characters on
    each side and stops at adjacent matches of the pattern.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    for_it: Sequence[str] = ()
    against_it: Sequence[str] = ()
    needs: str = "0-9"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term_fn(digit, pos)`` over all digits, where position 0 is the rightmost digit."""
    terms = transform(
        split(reverse(digits), ""),
        lambda digit, pos: term_fn(F.ascii(digit) - ord("0"), pos),
    )
    return aggregate(terms, lit(0), lambda total, value: total + value)


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, pos: Column) -> Column:
        return (
            when(pos % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    def is_valid(digits: Column) -> Column:
        return when(
            length(digits).between(14, 19), _digit_sum(digits, luhn_term) % 10 == 0
        )

    return let(_extract_digits(match), is_valid)


def _is_iban(match: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_mod97) == 1
    )


def _is_routing_number(match: Column) -> Column:
    return (
        _digit_sum(match, lambda digit, pos: digit * lit([1, 7, 3])[pos % 3]) % 10 == 0
    )


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _iban_pattern() -> str:
    """Build the IBAN regex. Known countries match a fixed length, so a trailing uppercase word isn't consumed."""
    known = [
        f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, codes in _IBAN_LENGTHS.items()
    ]
    fallback = (
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
    )
    return rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{'|'.join(known)}|{fallback})(?!\w)"


# Country codes by IBAN length, per ISO 13616.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_PHONE_WORDS = ("phone", "tel", "telephone", "mobile", "cell", "call", "fax")
_SERIAL_WORDS = ("order", "invoice", "serial", "tracking", "isbn")

# Possessive quantifiers stop Java's regex engine from recursing on long runs, and lookbehinds stop it
# from rescanning a run from each of its characters. Neither changes what these four patterns match.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        for_it=("email", "mail", "contact"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        _is_ip_address,
        ("ip", "address", "host", "server", "login"),
        ("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        0.8,
        _is_card,
        ("card", "credit", "debit", "visa", "mastercard", "amex"),
        _SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _is_phone_number,
        _PHONE_WORDS,
        _SERIAL_WORDS,
    ),
)
# The last three are prone to false positives, so they need a supporting context word to reach MIN_SCORE.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        _iban_pattern(),
        0.8,
        _is_iban,
        ("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.35,
        _is_social_security_number,
        ("ssn", "social security"),
        _SERIAL_WORDS,
    ),
    Recognizer(
        "routing",
        r"(?<![\w-])[0-9]{9}(?![\w-])",
        0.35,
        _is_routing_number,
        ("routing", "aba"),
        _SERIAL_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.35,
        for_it=_PHONE_WORDS,
        against_it=_SERIAL_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Add ``spans``, an array with the ``kind``, ``start``, ``end`` and ``score`` of each PII match in the text.

    Spans are sorted by start, then by recognizer order. Spans of the same kind are leftmost and
    non-overlapping, and substrings of a rejected match are not retried. With the default
    ``min_score``, context cannot suppress a validated match from ``BASE_RECOGNIZERS``.

    All rows, including duplicates, are preserved and processed independently. Null or empty text has
    no spans, and text is searched in full regardless of length. Empty input produces empty output,
    and an existing ``spans`` column is overwritten.
    """
    rows = wrap_rows(docs, text=sanitized_text(text_column))
    text = col("text")
    candidates = concat(
        *[
            _scored_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        ]
    )
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    spans = transform(
        accepted,
        lambda span: struct(
            *[span[f].alias(f) for f in ("kind", "start", "end", "score")]
        ),
    )
    prefilter_chars = "".join(sorted({recognizer.needs for recognizer in recognizers}))
    return unwrap_rows(
        rows,
        {"spans": when(text.rlike(f"[{prefilter_chars}]"), spans).otherwise(array())},
    )


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Text without spans is unchanged.
    """
    spans = col("spans")

    def replace_spans(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_UTF32_MARK),
                    substring(encoded, start * 4 + 1, (end - start) * 4),
                ),
                "UTF-32",
            )

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), shiftright(length(encoded), 2))
        return concat_ws("", transform(spans, render_segment), suffix)

    # UTF-32 uses four bytes per code point, so offsets can be indexed without scanning from the start.
    utf32 = encode(sanitized_text(text_column), "UTF-32")
    redacted = let(
        utf32,
        lambda encoded: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: replace_spans(encoded, max_ends),
        ),
    )
    return docs.withColumn(
        text_column, when(size(spans) > 0, redacted).otherwise(named(text_column))
    )


def _scored_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return all candidate spans for one recognizer. Spans that fail validation have a null score."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(previous_end: Column, i: Column) -> Column:
            start = previous_end + length(gaps[i])
            context = concat_ws(
                " ",
                right(gaps[i], lit(CONTEXT_CHARS)),
                left(gaps[i + 1], lit(CONTEXT_CHARS)),
            )
            return struct(
                start.alias("start"),
                lit(rank).alias("rank"),
                (start + length(matches[i])).alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score(recognizer, matches[i], context).alias("score"),
            )

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(
            F.slice(prefix_scan(segment_lengths, operator.add), 1, size(matches)),
            build_span,
        )

    def convert_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), convert_to_spans)


def _score(recognizer: Recognizer, match: Column, context: Column) -> Column:
    score = lit(recognizer.score)
    for words, delta in (
        (recognizer.for_it, CONTEXT_GAIN),
        (recognizer.against_it, -CONTEXT_LOSS),
    ):
        if words:
            score += when(
                context.rlike(rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"), delta
            ).otherwise(0.0)
    score = least(F.round(score, 6), lit(1.0))
    return when(recognizer.confirm(match), score) if recognizer.confirm else score
