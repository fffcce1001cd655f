import math

import pytest
from pyspark.sql.functions import col, concat, lit, when

from tallyhouse.functions.draws import Draws
from tallyhouse.operators.cleaning import normalize_strings
from tallyhouse.operators.joins import find_orphans
from tallyhouse.synthetic import faults
from tests.support import (
    assert_proportion,
    to_pandas_df,
    get_physical_plan,
    collect_sorted_rows,
)

DRAWS = Draws("id")


@pytest.fixture(scope="module")
def clean(spark):
    columns = {
        "parent": concat(lit("P"), (col("id") % 50).cast("string")),
        "kind": lit("tech_Services"),
        "x": col("id") % 100 / 1,
        "gap": lit(None).cast("string"),
    }
    return spark.range(40_000).withColumns(columns)


def test_null_rate_is_split_across_eligible_columns(clean):
    result_pdf = to_pandas_df(faults.inject_nulls(clean, DRAWS, 0.3, spared=["parent"]))
    cell_null_rate = 1 - math.exp(-0.1)
    assert result_pdf.id.notna().all() and result_pdf.parent.notna().all()
    assert_proportion(result_pdf.x.isna(), cell_null_rate)
    assert_proportion(result_pdf.x.isna() & result_pdf.kind.isna(), cell_null_rate**2)
    assert (result_pdf.x == result_pdf.id % 100)[result_pdf.x.notna()].all()


@pytest.mark.parametrize(
    ("n_rows", "n_blanked"), [(25, 2), (35, 4), (4, 0), (40_000, 4000)]
)
def test_injects_one_null_into_exact_fraction_of_rows(clean, n_rows, n_blanked):
    pdf = to_pandas_df(
        faults.inject_one_null_per_row(
            clean.where(col("id") < n_rows), DRAWS, 0.1, ["kind", "x"]
        )
    )
    assert pdf.blanked.count() == n_blanked
    assert (pdf.x.isna() == (pdf.blanked == "x")).all() and (
        pdf.kind.isna() == (pdf.blanked == "kind")
    ).all()


def test_normalize_strings_removes_case_and_whitespace_variants(clean):
    mixed_case_df = faults.vary_case(clean, DRAWS, ["kind", "gap"])
    kinds = to_pandas_df(mixed_case_df).kind
    for variant in [
        "TECH_SERVICES",
        "tech_services",
        "Tech_Services",
        " tech_Services",
        "tech_Services ",
    ]:
        assert_proportion(kinds == variant, 0.02)
    assert_proportion(
        to_pandas_df(faults.pad_whitespace(clean, DRAWS, ["kind"])).kind
        == " tech_Services ",
        0.05,
    )
    normalized_df = normalize_strings(
        faults.pad_whitespace(mixed_case_df, DRAWS, ["kind", "gap"]), ["kind", "gap"]
    )
    assert collect_sorted_rows(normalized_df.select("kind", "gap").distinct()) == [
        ("tech_services", None)
    ]


def test_outliers_are_ten_stddevs_from_mean(clean):
    input_df = clean.withColumn("lonely", when(col("id") == 0, 1.0))
    pdf = to_pandas_df(faults.inject_outliers(input_df, DRAWS, ["x", "lonely"]))
    original_x = to_pandas_df(clean).x
    assert_proportion(pdf.x_sign == 1, 0.0025)
    assert_proportion(pdf.x_sign == -1, 0.0025)
    expected = original_x.where(
        pdf.x_sign == 0, original_x.mean() + 10 * original_x.std() * pdf.x_sign
    )
    assert (pdf.x - expected).abs().max() < 1e-9
    assert set(pdf.lonely_sign) == {0} and pdf.lonely.count() == 1


def test_duplicates_have_exact_count_and_are_sampled_with_replacement(clean):
    duplicated_df = faults.inject_duplicates(clean, DRAWS, 0.29)
    copies = to_pandas_df(duplicated_df).groupby("id").copy_no.agg(["max", "count"])
    assert (
        len(copies) == 40_000
        and copies["max"].sum() == 11_600
        and (copies["count"] == copies["max"] + 1).all()
    )
    for k in range(3):
        assert_proportion(
            copies["max"][:20_000] == k, math.exp(-0.29) * 0.29**k / math.factorial(k)
        )
    assert "Exchange" not in get_physical_plan(duplicated_df)


def test_orphan_keys_avoid_collisions_with_parent_keys(clean):
    parents_df = clean.select("parent").distinct()
    first_run_df = faults.inject_orphan_keys(clean, DRAWS, {"parent": parents_df}, 0.01)
    first_orphans = to_pandas_df(find_orphans(first_run_df, {"parent": parents_df}))
    assert_proportion(to_pandas_df(first_run_df).id.isin(first_orphans.id), 0.01)
    assert (
        first_orphans.parent.is_unique
        and first_orphans.parent.str.fullmatch(r"ORPHAN-\d{3,5}-\d{5,6}").all()
    )

    existing_keys_df = (
        first_run_df.where(col("id") % 2 == 0).select("parent").union(parents_df)
    )
    second_run_df = faults.inject_orphan_keys(
        clean, DRAWS, {"parent": existing_keys_df}, 0.01
    )
    second_orphans = to_pandas_df(
        find_orphans(second_run_df, {"parent": existing_keys_df})
    )
    assert (
        sorted(second_orphans.id) == sorted(first_orphans.id)
        and second_orphans.parent.is_unique
    )
