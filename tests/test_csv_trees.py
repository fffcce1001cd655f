"""Tests for nested CSV directories with differing headers. The malformed files are synthetic."""

import pytest
from pyspark.sql.types import StructType

from tallyhouse import cli
from tallyhouse.frames import create_local_df
from tallyhouse.jobs.first_look import csv_inferred_profile
from tallyhouse.jobs.ingestion import csv_partitioned_ingest
from tallyhouse.sources.catalog import TABLES
from tallyhouse.sources.csv_files import read_csv, read_written_csv, write_csv
from tallyhouse.sources.csv_records import DIALECT, UnreadableCsvError
from tallyhouse.sources.scratch import releases_scratch
from tallyhouse.sources.tables import read_table
from tests.awkward_tables import TEXTS
from tests.support import (
    read_csv_as_pandas,
    get_single_run,
    get_physical_plan,
    collect_sorted_rows,
    read_parquet_rows,
)


def write_tree(root, files):
    for relative_path, content in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        (
            {"a.csv": "a\n1\n", "m=1/a.csv": "a\n2\n"},
            [("a", "BIGINT", 0, 2), ("m", "DOUBLE", 1, 1)],
        ),
        ({"m=1/a.csv": "a\n2\n"}, [("a", "BIGINT", 0, 1), ("m", "BIGINT", 0, 1)]),
        (
            {"1.csv": "a\n1\n", "2.csv": "c,a\nx,2\n"},
            [("a", "BIGINT", 0, 2), ("c", "STRING", 1, 1)],
        ),
    ],
    ids=["file beside a folder", "only a folder", "longer header"],
)
def test_profile_includes_all_files_and_columns(spark, tmp_path, files, expected):
    assert [
        row[:4]
        for row in collect_sorted_rows(
            csv_inferred_profile(spark, write_tree(tmp_path, files))
        )
    ] == expected


def test_partition_values_are_unescaped_cast_and_discovered_only_below_root(
    spark, tmp_path, caplog
):
    files = {
        "year=2024/late/_city=S%C3%A3o+P%2Fa b/1.csv": 'id,note\n1,"two\nlines"\n',
        "year=2025/_city=NA/2.csv": "note,id\nNA,2\n",
        "year=__HIVE_DEFAULT_PARTITION__/3.csv": "id\n3\n",
        "year=1/4.csv": "id,year\n4,1999\n",
    }
    root = write_tree(tmp_path / "batch=7 [a]", files)
    assert read_csv(spark, root).columns == ["id", "year", "note", "_city"]
    df = read_csv(
        spark, root, StructType.fromDDL("id INT, year INT, _city STRING, note STRING")
    )
    assert collect_sorted_rows(df) == [
        (1, 2024, "São+P/a b", "two\nlines"),
        (2, 2025, "NA", None),
        (3, None, None, None),
        (4, 1999, None, None),
    ]
    assert "note is null in 2 files" in caplog.text


def test_reads_catalog_table_from_partitioned_csv(spark, tiny_dir, tmp_path):
    payments_df = read_table(spark, tiny_dir, "payment_history")
    payments_df.write.options(**DIALECT).partitionBy("month_number").csv(
        f"{tmp_path}/payment_history"
    )
    reloaded_df = read_table(spark, str(tmp_path), "payment_history")
    assert "Exchange hashpartitioning" not in get_physical_plan(
        reloaded_df
    ) and collect_sorted_rows(reloaded_df) == collect_sorted_rows(payments_df)


def test_csv_row_numbers_are_assigned_once_per_job(spark, tmp_path):
    @releases_scratch
    def read_loans_twice():
        return read_table(spark, str(tmp_path), "loans").union(
            read_table(spark, str(tmp_path), "loans")
        )

    for n_loans in (1, 2):
        write_tree(
            tmp_path,
            {
                "loans.csv": ",".join(list(TABLES["loans"].columns)[1:])
                + "\nL1,C1" * n_loans
            },
        )
        union_df = read_loans_twice()
        assert (
            union_df.count() == 2 * n_loans
            and len({file.rpartition("/")[0] for file in union_df.inputFiles()}) == 2
        )


def test_order_column_must_be_in_all_files_or_none(spark, tmp_path):
    root = write_tree(tmp_path, {"1.csv": "n,a\n5,x\n", "2.csv": "a\ny\n"})
    with pytest.raises(ValueError, match="2.csv lacks the column n"):
        read_csv(
            spark, root, StructType.fromDDL("n BIGINT, a STRING"), order_column="n"
        )


def test_ingestion_reports_schema_mismatches_and_skipped_files(spark, tmp_path):
    files = {
        "day=1/a.csv": "id,amount\n1,2.5\n2,lots\n3,NA\n4,1e,extra\n",
        "day=2/b.csv": "note,id,ID\nhi,5,five\n",
        "day=2/empty.csv": "",
        "_held back/c.csv": "id\n6\n",
        "_SUCCESS": "",
    }
    schema = StructType.fromDDL("id INT, amount DOUBLE")
    ingested_df = csv_partitioned_ingest(
        spark, write_tree(tmp_path / "in", files), f"{tmp_path}/out", schema
    )
    assert ingested_df.columns == ["id", "amount", "note", "ID_", "day"]
    assert collect_sorted_rows(ingested_df)[::4] == [
        (1, 2.5, None, None, "1"),
        (5, None, "hi", "five", "2"),
    ]

    run_dir = get_single_run(tmp_path / "out")
    problems = read_csv_as_pandas(run_dir / "problems", dtype=str).fillna("")
    assert [
        (file.rpartition("/")[2], *rest)
        for file, *rest in problems.itertuples(index=False)
    ] == [
        ("_held back", "hidden_entry", "", ""),
        ("a.csv", "bad_values", "amount", "2"),
        ("a.csv", "missing_column", "ID", ""),
        ("a.csv", "missing_column", "note", ""),
        ("a.csv", "surplus_cells", "", "1"),
        ("b.csv", "missing_column", "amount", ""),
        ("b.csv", "undeclared_column", "ID", ""),
        ("b.csv", "undeclared_column", "note", ""),
        ("empty.csv", "empty_file", "", ""),
    ]
    unparsed_values = {
        row["id"]: dict(row["_unread"])
        for row in read_parquet_rows(run_dir, "rows")
        if row["_unread"]
    }
    assert unparsed_values == {
        2: {"amount": "lots"},
        4: {"amount": "1e", "_surplus": "extra"},
    }


def test_non_csv_file_raises_with_filename_and_leaves_no_output(spark, tmp_path):
    root = write_tree(
        tmp_path / "in", {"a.csv": "id\n1\n", "k=v/photo.csv": b"\xff\xd8\xff\n\x00"}
    )
    with pytest.raises(UnreadableCsvError, match="photo.csv"):
        csv_partitioned_ingest(spark, root, f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/*"))


@pytest.mark.parametrize(
    ("options", "expected"), [([], 7), (["--schema", "id STRING, k INT"], "007")]
)
def test_cli_infers_schema_unless_provided(
    spark, tmp_path, monkeypatch, options, expected
):
    monkeypatch.setattr(cli, "release_scratch", lambda spark: None)
    root = write_tree(tmp_path / "in", {"k=3/a.csv": "id\n007\n"})
    cli.main(
        [
            "csv_partitioned_ingest",
            "--input",
            root,
            "--output",
            f"{tmp_path}/out",
            *options,
        ]
    )
    [row] = read_parquet_rows(get_single_run(tmp_path / "out"), "rows")
    assert (row["id"], row["k"]) == (expected, 3)


def test_written_csv_is_read_back_without_shuffle(spark, tmp_path):
    write_csv(
        create_local_df(spark, enumerate(TEXTS), "n INT, text STRING").repartition(3),
        f"{tmp_path}/out",
    )
    reloaded_df = read_written_csv(spark, f"{tmp_path}/out")
    assert "Exchange" not in get_physical_plan(reloaded_df)
    assert {int(row.n): row.text for row in reloaded_df.collect()} == {
        n: text or None for n, text in enumerate(TEXTS)
    }
