import pytest

from tallyhouse.llm import key_filters
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("max_bitmaps", "most_let_through"), [(16_384, 11_500), (1, 40_000)]
)
def test_filter_has_no_false_negatives_even_when_undersized(
    spark, monkeypatch, max_bitmaps, most_let_through
):
    monkeypatch.setattr(key_filters, "_MAX_BITMAPS", max_bitmaps)
    candidates_df, unmatched_df = key_filters.split_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 10), "id"
    )
    assert unmatched_df.where(
        "id % 10 = 0"
    ).isEmpty() and "Exchange hashpartitioning" not in get_physical_plan(unmatched_df)
    assert 100_000 - unmatched_df.count() == candidates_df.count() < most_let_through
