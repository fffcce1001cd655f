import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from tallyhouse.frames import create_local_df
from tallyhouse.llm.mixing import (
    MixSettings,
    interleave,
    leading_words,
    mix_sources,
    word_count,
)
from tallyhouse.llm.queries import source_mix
from tests.llm.support import assert_clashing_columns_preserved, with_clashing_columns
from tests.support import to_pandas_df, get_physical_plan, collect_sorted_rows

SCHEMA = "doc_id BIGINT, source STRING, n BIGINT"
SOURCES = ["big"] * 10 + ["B", "B", "", "é", "tiny", None, None]
ROWS = [(n, SOURCES[n % 17], random.Random(n).randrange(60)) for n in range(300)]
ROWS += [
    (7, "big", 9),
    (7, "big", 9),
    (None, None, 5),
    (400, "B", None),
    (401, "void", 0),
    (402, "big", 3000),
]
RECIPE = MixSettings((5, 2, 1), volume=1.5, max_epochs=2, block_size=16)


def reference_capped_targets(sizes, weights, volume, max_epochs):
    capped = set()
    while True:
        remaining_budget = volume * sum(sizes.values()) - sum(
            max_epochs * sizes[name] for name in capped
        )
        scale = remaining_budget / (
            sum(weights[name] for name in sizes if name not in capped) or 1
        )
        targets = {
            name: max_epochs * sizes[name] if name in capped else scale * weights[name]
            for name in sizes
        }
        if not (
            over_cap := {
                name for name in sizes if targets[name] > max_epochs * sizes[name]
            }
        ):
            return targets
        capped |= over_cap


def assert_mix_totals(rows, weights, settings):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.n or 0
        sampled_sizes[row.source] += row.taken
    targets = reference_capped_targets(
        sizes, weights, settings.volume, settings.max_epochs
    )
    assert Counter(row[:3] for row in rows) == Counter(ROWS)
    assert sampled_sizes == pytest.approx(targets, abs=0.5)
    for row in rows:
        assert (row.size, row.source_size) == (row.n or 0, sizes[row.source])
        assert row.target == pytest.approx(targets[row.source])
        epochs = sampled_sizes[row.source] / max(row.source_size, 1)
        assert (
            np.floor(epochs) * row.size
            <= row.taken
            <= np.ceil(epochs) * row.size
            <= settings.max_epochs * row.size
        )


def test_sources_meet_their_capped_targets(spark, either_scale):
    allocation_df = mix_sources(
        with_clashing_columns(create_local_df(spark, ROWS, SCHEMA), "size", "taken"),
        col("n"),
        RECIPE,
    ).account()
    actual = allocation_df.collect()
    assert_mix_totals(
        actual, {"": 5, "B": 2, "big": 1, "tiny": 5, "void": 2, "é": 1, None: 5}, RECIPE
    )
    assert_clashing_columns_preserved(actual)
    assert "Python" not in get_physical_plan(allocation_df)


@pytest.mark.parametrize("volume", [0.1, 9])
def test_named_weights_exclude_unlisted_sources(spark, volume):
    settings = MixSettings({"big": 3, None: 1, "absent": 9}, volume, max_epochs=3)
    actual = (
        mix_sources(create_local_df(spark, ROWS, SCHEMA), col("n"), settings)
        .account()
        .collect()
    )
    assert_mix_totals(actual, Counter(settings.weights), settings)


def test_blocks_are_full_and_interleaved_proportionally(spark):
    mix = mix_sources(create_local_df(spark, ROWS, SCHEMA), col("n"), RECIPE)
    spans = (
        to_pandas_df(mix.spans())
        .fillna({"source": "null"})
        .sort_values(["slot", "offset"])
    )
    assert (spans.groupby("slot").length.cumsum() == spans.offset + spans.length).all()
    assert (spans.start + spans.length <= spans.n).all()
    blocks = spans.groupby(["slot", "source"], as_index=False).length.sum()
    assert (
        blocks.slot.is_unique
        and (blocks[blocks.duplicated("source", keep="last")].length == 16).all()
    )
    for source in blocks.source.unique():
        source_mask = blocks.source == source
        assert (source_mask - source_mask.mean()).cumsum().abs().max() < 4

    repartitioned_mix = mix_sources(
        create_local_df(spark, ROWS[::-1], SCHEMA).repartition(5), col("n"), RECIPE
    )
    assert collect_sorted_rows(repartitioned_mix.spans()) == collect_sorted_rows(
        mix.spans()
    )
    assert to_pandas_df(repartitioned_mix.copies()).taken.sum() == spans.length.sum()


def test_words_split_only_on_ascii_whitespace(spark):
    texts = create_local_df(
        spark,
        [(" a\xa0b\vc\x1cd\n", 1), ("x " * 100_000, 99_999), (None, 0)],
        "text STRING, n INT",
    )
    actual = texts.select(word_count(col("text")), leading_words(col("text"), col("n")))
    assert collect_sorted_rows(actual) == [
        (0, None),
        (2, " a\xa0b"),
        (100_000, "x " * 99_998 + "x"),
    ]


def golden_ratio_slots(block_counts):
    """Return each source's slots in ascending order. ``block_counts`` must list sources in interval order."""
    block_sources = [name for name, n in block_counts.items() for _ in range(n)]
    fibonacci = [1, 1]
    slots = defaultdict(list)
    while fibonacci[-1] < len(block_sources):
        fibonacci.append(sum(fibonacci[-2:]))
    for slot in range(fibonacci[-1]):
        if (index := slot * fibonacci[-2] % fibonacci[-1]) < len(block_sources):
            slots[block_sources[index]].append(slot)
    return slots


def test_source_mix_first_slots_match_reference_schedule(spark, small_dir):
    epoch_hashes = array(
        *[
            xxhash64(lit(0), lit(epoch), xxhash64("doc_id"), "size")
            for epoch in range(2)
        ]
    )
    actual = source_mix(spark, small_dir).withColumn("draws", epoch_hashes).collect()
    quotas = dict(sorted({row.source: int(row.target + 0.5) for row in actual}.items()))
    slots = golden_ratio_slots({name: -(-n // 2048) for name, n in quotas.items()})
    offsets = Counter()
    expected = {}
    for _, _, row in sorted(
        (epoch, row.draws[epoch], row)
        for row in actual
        if row.size
        for epoch in range(2)
    ):
        if offsets[row.source] < quotas[row.source]:
            expected.setdefault(
                row.doc_id, slots[row.source][offsets[row.source] // 2048]
            )
        offsets[row.source] += row.size
    assert {row.doc_id: row.first_slot for row in actual} == {
        row.doc_id: expected.get(row.doc_id) for row in actual
    }


def test_interleave_preserves_block_order_within_each_source(spark):
    sizes = {None: 30, "a": 2500, "b": 470}
    blocks = create_local_df(
        spark,
        [(n, name, -n) for name, count in sizes.items() for n in range(count)],
        SCHEMA,
    )
    actual = interleave(
        with_clashing_columns(blocks, "slot", "order"), col("n")
    ).collect()
    slots = golden_ratio_slots(sizes)
    assert len(actual) == 3000 and all(
        row.slot == slots[row.source][row.n - 1] for row in actual
    )
    assert_clashing_columns_preserved(actual)
