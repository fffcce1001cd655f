"""Collision-free pseudorandom IDs and clearly fake contact details."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, lit, pmod, split, xxhash64

from tallyhouse.functions.draws import Draws

# Ranges for the two numeric parts of an ID such as C4711-220033.
_ID_HEAD_RANGE = range(100, 99_999)
_ID_TAIL_RANGE = range(10_000, 999_999)
ID_SPACE = len(_ID_HEAD_RANGE) * len(_ID_TAIL_RANGE)

_MAIL_DOMAINS = ("mail.example", "post.example", "inbox.example")
_CONSONANTS = "bdfgklmnprstvz"
_VOWELS = "aeiou"


def permuted_id(ordinal: Column, prefix: str, draws: Draws) -> Column:
    """Map each ordinal below ``ID_SPACE`` to a unique ID, using a different permutation per stream.

    The ordinal is split into the ID's two numeric parts, and each is offset in turn by a hash of the
    other. These Feistel rounds are invertible, so distinct ordinals never collide.
    """

    def apply_feistel_round(
        part: Column, other_part: Column, modulus: int, round_number: int
    ) -> Column:
        offset = xxhash64(other_part, draws[round_number].stream_id())
        return (part + pmod(offset, lit(modulus))) % modulus

    head = ordinal % len(_ID_HEAD_RANGE)
    tail = floor(ordinal / len(_ID_HEAD_RANGE))
    tail = apply_feistel_round(tail, head, len(_ID_TAIL_RANGE), 1)
    head = apply_feistel_round(head, tail, len(_ID_HEAD_RANGE), 2)
    tail = apply_feistel_round(tail, head, len(_ID_TAIL_RANGE), 3)
    return _concat_as_strings(
        prefix, head + _ID_HEAD_RANGE.start, "-", tail + _ID_TAIL_RANGE.start
    )


def fake_word(draws: Draws, n_syllables: int = 3) -> Column:
    """Generate a pronounceable lowercase word, for use when there is no list of names to sample from."""
    syllables = [consonant + vowel for consonant in _CONSONANTS for vowel in _VOWELS]
    syllable_array = split(lit(" ".join(syllables)), " ")
    return concat(
        *[
            syllable_array[draws[i].index(len(syllables)).cast("int")]
            for i in range(n_syllables)
        ]
    )


def fake_name(first_name: Column, last_name: Column) -> Column:
    return _concat_as_strings("fake_", first_name, " ", last_name)


def fake_street(draws: Draws, name: Column) -> Column:
    return _concat_as_strings(draws.integer(1, 9999), " ", name, " Fake St.")


def fake_email(draws: Draws) -> Column:
    """Generate an undeliverable email address under the reserved ``.example`` domain."""
    local_part = fake_word(draws["word"]), draws["number"].integer(1, 999)
    return _concat_as_strings(
        "fake_", *local_part, "@", draws["domain"].choice(_MAIL_DOMAINS)
    )


def fake_phone(draws: Draws, separator: str = "-") -> Column:
    """Generate a phone number with the unassigned area code 555."""
    exchange = draws["exchange"].integer(100, 999)
    line_number = draws["line"].integer(1000, 9999)
    return _concat_as_strings("(555)", exchange, separator, line_number)


def _concat_as_strings(*parts: Column | str) -> Column:
    return concat(*[lit(part).cast("string") for part in parts])
