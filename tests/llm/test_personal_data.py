"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic or published examples."""

import random
import re

from tallyhouse.llm.personal_data import BASE_RECOGNIZERS, find_personal_data, redact
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import get_physical_plan

CARD = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def search(spark, texts, **options):
    return sorted(
        find_personal_data(documents(spark, enumerate(texts)), **options).collect()
    )


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"aZ_.@+-( )\n7😀é",
        "0",
        "255",
        "256",
        ".1.2.3",
        "a@b.c",
        "+1",
        CARD,
        "0000000",
        "555-0100",
    ]
    fragments += [" version ", " order "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    texts += ["a@b.c_d@e.f", "1.2.3." + "0" * 40]
    actual = [
        [span[:3] for span in row.spans if span.kind in REFERENCE_RULES]
        for row in search(spark, texts)
    ]
    assert actual == list(map(base_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        recognizer.kind for recognizer in BASE_RECOGNIZERS
    }


def test_additional_recognizers_use_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 today": [("iban", 0.8)],
        "IBAN: DE89370400440532013000.": [("iban", 1.0)],
        "IBAN: DE89370400440532013001.": [],
        "to XX83 1234 5678 9012 3456.": [("iban", 0.8)],
        "Social Security no. 123-45-6789": [("ssn", 0.65)],
        "SSN 666-45-6789": [],
        "part 123-45-6789": [],
        f"SSN {'far ' * 20} 123-45-6789": [],
        "123456780 is the routing number": [("routing", 0.65)],
        "123456781 is the routing number": [],
        "call (202) 555-0100": [("local_phone", 0.65)],
        "call about invoice 202-555-0100": [],
        "call +1 (202) 555-0100": [("phone", 1.0)],
        "see 192.0.2.1": [("ip", 0.75)],
        "version 192.0.2.1": [("ip", 0.55)],
    }
    assert [
        [(span.kind, span.score) for span in row.spans] for row in search(spark, cases)
    ] == list(cases.values())
    assert [
        len(row.spans)
        for row in search(spark, ["see 192.0.2.1", "version 192.0.2.1"], min_score=0.7)
    ] == [1, 0]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "1 " * 100_000,
        "é😀 a@b.c " * 5120,
    ]
    actual = [[span[:3] for span in row.spans] for row in search(spark, texts)]
    assert actual == [
        [],
        [],
        [("email", 0, 200_003)],
        [],
        [("email", 9 * n + 3, 9 * n + 8) for n in range(5120)],
    ]


def test_redaction_handles_edge_case_rows(spark):
    cases = [
        (None, None),
        ("", ""),
        ("nothing 42", "nothing 42"),
        (
            "IBAN: ES91 2100 0418 4502 0005 1332 BIC CAIXESBBXXX",
            "IBAN: [IBAN] BIC CAIXESBBXXX",
        ),
        ("IBAN BE68 5390 0754 7034 EUR 100", "IBAN [IBAN] EUR 100"),
        (f"😀 a@b.example\ufeff, {CARD}", "😀 [EMAIL]\ufeff, [CARD]"),
        ("root@192.0.2.1.example ends", "[EMAIL] ends"),
        ("root@192.0.2.1.example ends", "[EMAIL] ends"),
    ]
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text, _ in cases]), "spans"
    )
    redacted_rows = redact(find_personal_data(docs)).collect()
    assert sorted((row.text for row in redacted_rows), key=str) == sorted(
        (text for _, text in cases), key=str
    )
    assert_clashing_columns_preserved(redacted_rows)


def test_physical_plan_has_no_python_udf_or_shuffle(spark, tiny_dir):
    plan = get_physical_plan(
        redact(find_personal_data(spark.read.parquet(f"{tiny_dir}/documents.parquet")))
    )
    assert "Python" not in plan and "Exchange" not in plan
