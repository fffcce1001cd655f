import logging
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.frames import create_local_df
from tallyhouse.llm import tiles
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from tallyhouse.llm.order_minhash import OrderMinHash, aligns_within, label_occurrences
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
    random_words,
)
from tests.support import get_physical_plan

MINHASH = OrderMinHash()
SEQUENCES = st.lists(st.integers(0, 3), max_size=40)


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for n, right_item in enumerate(right):
            row.append(
                prev_row[n] + 1
                if left_item == right_item
                else max(prev_row[n + 1], row[n])
            )
    return row[-1]


def are_similar(left, right):
    def meets_threshold(matches):
        return Fraction(matches, len(left) + len(right) - matches) >= Fraction(4, 5)

    return meets_threshold(
        (Counter(left) & Counter(right)).total()
    ) and meets_threshold(lcs_length(left, right))


def shingles(text):
    words = (text or "").lower().split()
    return [tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))]


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        components |= dict.fromkeys(
            merged := components[left] | components[right], merged
        )
    return components


def replace_words(words, *positions):
    return " ".join(
        f"edit{hash(positions)}" if n in positions else word
        for n, word in enumerate(words)
    )


def sketch(text, minhash):
    return minhash.sketch(label_occurrences(minhash.shingles(text)))


@settings(max_examples=400, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(-2, 2))
def test_banded_alignment_matches_full_lcs(left, right, slack):
    indel_distance = len(left) + len(right) - 2 * lcs_length(left, right)
    assert aligns_within(np.array(left), np.array(right), indel_distance + slack) == (
        slack >= 0
    )


@settings(max_examples=300, deadline=None)
@given(
    SEQUENCES,
    st.lists(st.integers(0, 5), min_size=1, max_size=6),
    st.integers(0, 40),
    st.integers(0, 4),
)
def test_similarity_is_exact_at_the_threshold(base, inserted, position, n_deleted):
    left = [*base, 1]
    right = base[:position] + inserted + base[position + n_deleted :]
    assert MINHASH.are_similar(
        np.array(left, np.uint64), np.array(right, np.uint64)
    ) == are_similar(left, right)


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(bands=2000)
    base = random_words(0, 904)

    def match_rate(left, right):
        return (sketch(left, minhash) == sketch(right, minhash)).mean()

    assert match_rate(
        replace_words(base), replace_words(base, *range(20, 820, 40))
    ) == pytest.approx(0.8**4, abs=0.04)
    assert match_rate(
        replace_words(base), replace_words(base[452:] + base[:452])
    ) == pytest.approx(2 * 0.5**4, abs=0.04)
    assert match_rate("la " * 50, "la " * 500) < 0.01


def test_connected_components_on_chain_star_and_random_graphs(spark, either_scale):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, 101 + n) for n in range(40)]
        + [(7, 7), (1, 0)]
    )
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(35)]
    rows = connected_components(
        create_local_df(spark, edges, "left BIGINT, right BIGINT")
    ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(rows) == len(expected)
    assert {
        node: {member for member, label in rows if label == component}
        for node, component in rows
    } == expected


def test_duplicate_classes_match_all_pairs_alignment(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_BLOCK_TEXTS", 8)
    rng = random.Random(1)
    base = random_words(1, 120)
    prefix = random_text(2, 70)
    window_words = random_words(3, 200)
    texts = [
        replace_words(base, *rng.sample(range(120), rng.randint(1, 3)))
        for _ in range(60)
    ]
    texts += [f"{prefix} {random_text(100 + n, 5 + n)}" for n in range(25)]
    texts += [replace_words(window_words[n : n + 100]) for n in range(0, 100, 9)]
    texts += [
        replace_words(base[60:] + base[:60]),
        replace_words(base[60:] + base[:60], 7),
        "la " * 50,
        "la " * 55,
        "la " * 90,
    ]
    texts += [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "words two",
        *[random_text(4, 30)] * 40,
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, random_text(5, 20)),
        (None, texts[70]),
        (None, random_text(6, 20)),
    ]

    doc_shingles = [shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if are_similar(doc_shingles[a], doc_shingles[b])
    ]
    classes = reference_connected_components(range(len(rows)), edges)
    min_ids = {
        n: min((rows[m][0] for m in members if rows[m][0] is not None), default=None)
        for n, members in classes.items()
    }
    # Coarse LSH buckets produce many false-positive candidates, which later stages must filter out.
    minhash = OrderMinHash(samples_per_band=1, bands=8)
    actual = duplicate_classes(
        with_clashing_columns(documents(spark, rows), "class_id"), minhash
    ).collect()
    expected = [(*row, min_ids[n], len(classes[n])) for n, row in enumerate(rows)]
    assert Counter(
        (row.doc_id, row.text, row.class_id, row.class_size) for row in actual
    ) == Counter(expected)
    assert_clashing_columns_preserved(actual)


def test_keeps_one_row_per_class_with_skewed_groups(spark, as_if_huge):
    base = random_words(1, 200)
    long_doc = random_words(2, 60_000)
    rows = [(n, replace_words(base, n)) for n in range(10, 50)] + [
        (5, "the same row")
    ] * 40
    rows += [
        (60, replace_words(long_doc)),
        (61, replace_words(long_doc[300:], *range(0, 50_000, 100))),
        (62, replace_words(long_doc[:30_000])),
    ]
    rows += [(None, None), (None, "alone"), (70, "")]
    deduplicated_df = drop_near_duplicates(
        materialize(with_clashing_columns(documents(spark, rows)))
    )
    assert get_physical_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
    actual = deduplicated_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter([5, 10, 60, 62, 70, None])
    assert_clashing_columns_preserved(actual)


def make_templated_texts(n_texts, n_slots=25):
    """Return 300-word texts that differ only in binary template slots, along with each text's slot values."""
    base = random_words(7, 300)
    slot_values = np.random.default_rng(n_texts).integers(2, size=(n_texts, n_slots))
    texts = [
        [f"{w}{row[(n - 5) // 12]}" if n % 12 == 5 else w for n, w in enumerate(base)]
        for row in slot_values
    ]
    return list(map(" ".join, texts)), slot_values


def test_default_sketch_finds_all_templated_duplicates_with_few_alignments(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(tiles, "_BLOCK_TEXTS", 100)
    texts, slot_values = make_templated_texts(300)
    # Each slot appears in five shingles, so it takes at least seven differing slots to fall below the threshold.
    candidates = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if (slot_values[a] != slot_values[b]).sum() <= 7
    ]
    ngrams = [set(shingles(text)) for text in texts]
    edges = [
        (a, b)
        for a, b in candidates
        if len(ngrams[a] & ngrams[b]) >= 0.8 * len(ngrams[a] | ngrams[b])
    ]
    with caplog.at_level(logging.INFO, tiles.__name__):
        actual = (
            duplicate_classes(documents(spark, enumerate(texts)))
            .select("doc_id", "class_id")
            .collect()
        )
    assert dict(actual) == {
        n: min(members)
        for n, members in reference_connected_components(range(300), edges).items()
    }
    n_aligned = sum(
        record.args[0] for record in caplog.records if record.name == tiles.__name__
    )
    assert 0 < len(edges) < len(candidates) and 0 < n_aligned < 2 * len(texts)


def test_detects_duplicates_from_earlier_versions_of_trimmed_documents(spark):
    first = random_words(1, 200)
    second = random_words(2, 200)
    current_rows = [
        (1, replace_words(first)),
        (2, "left of two"),
        (3, "left of three"),
        (4, "left of four"),
        (5, "left of five"),
    ]
    earlier_rows = [
        (2, replace_words(first, 50)),
        (3, replace_words(second)),
        (4, replace_words(second, 9)),
        (5, "Left of five"),
        (None, "x"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, current_rows), earlier=documents(spark, earlier_rows)
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == current_rows[::2]
