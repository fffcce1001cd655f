"""Test CSV round trips, table lookup, run directories and scratch storage."""

import csv
import gzip
import io
import math
import random
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from tallyhouse.frames import create_local_df
from tallyhouse.functions.text import MISSING_MARKERS
from tallyhouse.jobs.first_look import csv_inferred_profile
from tallyhouse.jobs.publishing import csv_publish
from tallyhouse.plans.sampling import split_three_way
from tallyhouse.plans.transactions import fraud_history_features
from tallyhouse.session import run_concurrently
from tallyhouse.sources import csv_records, scratch
from tallyhouse.sources.csv_files import (
    infer_schema,
    read_csv,
    read_header,
    write_csv,
    write_csv_and_cache_metadata,
)
from tallyhouse.sources.csv_records import UnreadableCsvError
from tallyhouse.sources.csv_trees import open_csv_tree
from tallyhouse.sources.outputs import find_latest_run, new_run, publish_tables
from tallyhouse.sources.tables import read_table
from tests.awkward_tables import TEXTS
from tests.support import (
    assert_same_rows,
    count_jobs,
    read_csv_as_pandas,
    get_single_run,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    write_bank,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Synthetic file contents on which naive CSV parsers disagree.
EDGE_CASE_FILES = {
    "mixed line ends": "a,b\r\n" + '1,x\n2,y\r\n\r\n3,"z"\r\n' * 60,
    "blank values": "a\n" + "x\n \n\t\r\n\n" * 100,
    "breaks in quotes": '\n"a\r\n.1",b\r\n'
    + '1,"x\r\n\n""y"",\n"\r\n2,"z\r"\n3,w\r\n' * 40,
    "stray quotes": "a,b\n" + '5" disk,"x"y"\n"two\nlines", "z\n' * 40,
    "carriage returns": "a,b\r" + '1,x\r2,"y\rz"\r' * 60,
    "one long cell": 'a,b\n1,"' + "x,y\n" * 500 + '"\n2,z',
    "anything": "a,b,c\n"
    + "".join(random.Random(0).choices('x",\n\r ', k=3000))
    + 'x"\n',
}
# Synthetic edge-case input files, each set paired with its expected column types.
SCHEMA_INFERENCE_CASES = {
    "gaps": (
        {"a.csv": 'a,b,c,d,e\n1,NA,true,"",1\n\n2,1,,,2,x\n3,2,true,\n'},
        "bigint double string double double",
    ),
    "quotes": (
        {"a.csv": '"a,",b,c,d\r\n"1","""2""","1,2","FALSE"\r\n\r\n 2 ,3,4,tRue'},
        "bigint string string boolean",
    ),
    "limits": (
        {"a.csv": "\ufeffa,b,c,d\n9223372036854775808,-Inf,1\0,fal\u017fe\n"},
        "double double string string",
    ),
    "late cells": (
        {"a.csv": "a,b\n" + "1,1\n" * 99, "b.csv": "a,b\n", "c.csv": "a,b\n1.5,x\n"},
        "double string",
    ),
    "one column": ({"a.csv": "a\n1\n\n1\n"}, "bigint"),
    "blank line": ({"a.csv": "a\n1\n \n"}, "string"),
    "repeated header": ({"a.csv": "a,b\n1,2\na,b\n"}, "string string"),
    "other headers": (
        {"a.csv": "a,b\n1,x\n", "b.csv": "b,a,c\ny,2,3\n"},
        "bigint string double",
    ),
    "folders": ({"day=1/a.csv": "a\n1\n", "day=2/a.csv": "a\n2\n"}, "bigint bigint"),
    "line breaks": ({"a.csv": 'a,b\n1,"x\ny,z"\n2,\n'}, "bigint string"),
}


@pytest.mark.parametrize("name", ["bank_customers", "card_transactions"])
def test_csv_round_trip_loses_only_missing_markers(spark, awkward_dir, tmp_path, name):
    source_df = read_table(spark, awkward_dir, name)
    write_csv(source_df.repartition(3), f"{tmp_path}/{name}")
    expected = [
        [None if value in MISSING_MARKERS or value != value else value for value in row]
        for row in collect_sorted_rows(source_df)
    ]
    result_df = read_table(spark, str(tmp_path), name)
    assert result_df.dtypes == source_df.dtypes
    assert_same_rows(
        collect_sorted_rows(result_df),
        collect_sorted_rows(create_local_df(spark, expected, source_df.schema)),
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('a"\0,\n\r \\#', repeat=length)
    ]
    source_df = create_local_df(
        spark, zip(texts, texts, strict=True), "first STRING, last STRING"
    )
    write_csv(source_df, f"{tmp_path}/out")
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/out", markers_as_null=False)
    ) == collect_sorted_rows(source_df)


@pytest.mark.parametrize(
    ("characters", "names", "is_known"),
    [
        ('a"\0,\t \\#', ["a.b", 'say "c"'], True),
        ("a\n", "ab", False),
        ("a\r", "ab", False),
        ("a ", "a", False),
    ],
)
def test_metadata_cached_on_write_matches_scanned_metadata(
    spark, tmp_path, monkeypatch, characters, names, is_known
):
    texts = [
        None,
        None,
        *(
            "".join(chars)
            for length in (1, 2, 3)
            for chars in product(characters, repeat=length)
        ),
    ]
    schema = ", ".join(f"cell{n} STRING" for n in range(len(names)))
    source_df = create_local_df(
        spark, [[text] * len(names) for text in texts], schema
    ).toDF(*names)
    write_csv_and_cache_metadata(source_df, path := f"{tmp_path}/out 100%")
    metadata, n_jobs = count_jobs(spark, lambda: open_csv_tree(spark, path).files)
    assert (n_jobs == 0) == is_known
    monkeypatch.setattr(csv_records, "_EXAMINED", {})
    assert metadata == open_csv_tree(spark, path).files


def test_publish_scans_for_metadata_only_in_multiline_tables(
    spark, tmp_path, monkeypatch
):
    merchants = [
        {"merchant_id": "M", "merchant_name": 'a "b", c', "merchant_city": ""}
    ] * 2 + [{}]
    input_dir = write_bank(
        tmp_path / "in", merchants=merchants, businesses=[{"business_id": "B\r\n1"}]
    )
    scanned_tables = set()
    original_lines = csv_records._lines

    def spy_lines(session, paths):
        scanned_tables.update(Path(path).parent.name for path in paths)
        return original_lines(session, paths)

    monkeypatch.setattr(csv_records, "_lines", spy_lines)
    summary_rows = collect_sorted_rows(
        csv_publish(spark, input_dir, f"{tmp_path}/out", f"{tmp_path}/published")
    )
    assert scanned_tables == {"businesses"}
    expected_counts = {"merchants": (3, 14, 18), "businesses": (1, 7, 4)}
    assert len(summary_rows) == 20 and all(
        row[2:] == expected_counts.get(row[0], (0, 0, 0)) for row in summary_rows
    )


def test_pandas_reads_written_text_unchanged(spark, tmp_path):
    write_csv(
        create_local_df(
            spark, [(text, n) for n, text in enumerate(TEXTS)], "text STRING, n INT"
        ),
        f"{tmp_path}/out",
    )
    actual = read_csv_as_pandas(
        tmp_path / "out", engine="python", keep_default_na=False, dtype={"text": str}
    ).sort_values("n")
    assert list(actual.text) == [text or "" for text in TEXTS]


def test_columns_are_resolved_by_name_and_cast_permissively(spark, tmp_path):
    # Synthetic input with a byte-order mark, CRLF line endings and values that can't be cast to their column type.
    content = "\N{BYTE ORDER MARK}day,extra,n,x\r\n2024-02-29,a,712.0,inf\r\nsoon,b,7.5,NA\r\n"
    (tmp_path / "t [1].csv.gz").write_bytes(gzip.compress(content.encode()))
    df = read_csv(
        spark,
        f"{tmp_path}/t [1].csv.gz",
        StructType.fromDDL("n INT, x DOUBLE, day DATE"),
    )
    assert collect_sorted_rows(df) == [
        (712, math.inf, date(2024, 2, 29)),
        (None, None, None),
    ]
    with pytest.raises(ValueError, match="lacks the columns y"):
        read_csv(spark, f"{tmp_path}/t [1].csv.gz", StructType.fromDDL("y INT"))


def test_schema_inference_uses_all_values_and_preserves_column_names(spark, tmp_path):
    header = 'a.b,"two\nlines",huge,say `x`,truth,TRUTH,truth,\n'
    lines = (
        "007,1,9223372036854775808, -Inf,TRUE,true,3,\n +7 ,NA,1,1e3,false,,x,NULL\n"
    )
    (tmp_path / "t.csv").write_text(header + lines)
    assert [
        row[:5]
        for row in collect_sorted_rows(
            csv_inferred_profile(spark, f"{tmp_path}/t.csv", f"{tmp_path}/out")
        )
    ] == [
        ("", "DOUBLE", 2, 0, 0),
        ("TRUTH", "STRING", 1, 1, 1),
        ("a.b", "BIGINT", 0, 2, 1),
        ("huge", "DOUBLE", 0, 2, 2),
        ("say `x`", "DOUBLE", 0, 2, 2),
        ("truth", "BOOLEAN", 0, 2, 2),
        ("truth", "STRING", 0, 2, 2),
        ("two\nlines", "DOUBLE", 1, 1, 1),
    ]
    assert len(read_csv_as_pandas(get_single_run(tmp_path / "out") / "profile")) == 8
    (tmp_path / "no rows.csv").write_text("a,b")
    assert (
        infer_schema(spark, f"{tmp_path}/no rows.csv").simpleString()
        == "struct<a:string,b:string>"
    )


@pytest.mark.parametrize("name", SCHEMA_INFERENCE_CASES)
def test_inferred_schema_is_independent_of_metadata_cache(spark, tmp_path, name):
    files, expected_types = SCHEMA_INFERENCE_CASES[name]
    for file, content in files.items():
        (tmp_path / file).parent.mkdir(exist_ok=True)
        (tmp_path / file).write_bytes(content.encode())
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "200"}):
        first_schema, second_schema = (
            infer_schema(spark, str(tmp_path)) for _ in range(2)
        )
    assert (
        first_schema == second_schema
        and [field.dataType.simpleString() for field in first_schema]
        == expected_types.split()
    )


def test_schema_inference_on_single_line_records_needs_only_header_scan(
    spark, tmp_path
):
    for name in ("one", "other"):
        write_csv(
            spark.range(100, numPartitions=2).selectExpr("id", "'a, b' AS text"),
            f"{tmp_path}/{name}",
        )
    schema, n_jobs = count_jobs(
        spark, lambda: infer_schema(spark, f"{tmp_path}/one").simpleString()
    )
    assert schema == "struct<id:bigint,text:string>"
    assert (
        n_jobs
        == count_jobs(spark, lambda: read_header(spark, f"{tmp_path}/other"))[1]
        > 0
    )


def test_profile_reassembles_multiline_records_once(spark, tmp_path, monkeypatch):
    (tmp_path / "t.csv").write_text('n,text\n1,"x\ny"\n1,"x\ny"\n,\n')
    calls = []
    original_joined_records = csv_records._joined_records
    monkeypatch.setattr(
        csv_records,
        "_joined_records",
        lambda *args: calls.append(args) or original_joined_records(*args),
    )
    profile_df = csv_inferred_profile(spark, f"{tmp_path}/t.csv")
    assert [row[:5] for row in collect_sorted_rows(profile_df)] == [
        ("n", "DOUBLE", 1, 2, 1),
        ("text", "STRING", 1, 2, 1),
    ]
    assert len(calls) == 1


def test_read_table_resolves_table_and_column_aliases(spark, tmp_path):
    (tmp_path / "borrowers.csv").write_text("borrower_id,credit_score\nBR1,712\n")
    (tmp_path / "train.csv").write_text(
        "loan_id,days_to_early_default,default_flag\nL1,1095,0\n"
    )
    [customer] = read_table(spark, str(tmp_path), "bank_customers").collect()
    assert (customer.customer_id, customer.credit_score, customer.email) == (
        "BR1",
        712,
        None,
    )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "outcomes")) == [
        ("L1", "loan_default", "train", 0, 1095)
    ]


@pytest.mark.parametrize("name", EDGE_CASE_FILES)
def test_parsed_records_are_independent_of_split_size(spark, tmp_path, name):
    (tmp_path / "t.csv").write_bytes(EDGE_CASE_FILES[name].encode())
    header, *records = filter(
        None, csv.reader(io.StringIO(EDGE_CASE_FILES[name], newline=""))
    )
    expected = [
        tuple(field or None for field in (record + [""] * 3)[: len(header)])
        for record in records
    ]
    for split_size in ("200", "1g"):
        with session_settings(spark, {MAX_PARTITION_BYTES_KEY: split_size}):
            df = read_csv(spark, f"{tmp_path}/t.csv")
            assert df.columns == header and sorted(
                map(tuple, df.collect()), key=str
            ) == sorted(expected, key=str)


def test_multiline_file_does_not_prevent_splitting_other_files(spark, tmp_path):
    for name, value in {"plain": "a, b", "spanning": "a\nb"}.items():
        (tmp_path / f"{name}.csv").write_text(
            "n,text\n" + "".join(f'{n},"{value}"\n' for n in range(1000))
        )
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "2000"}):
        df = read_csv(spark, str(tmp_path), StructType.fromDDL("n INT, text STRING"))
        assert collect_sorted_rows(df) == [
            (n, value) for n in range(1000) for value in ("a\nb", "a, b")
        ]
        assert [
            Path(file).name for file in df.inputFiles() if file.endswith(".csv")
        ] == ["plain.csv"]
        assert (
            df.where("text = 'a, b'").select(spark_partition_id()).distinct().count()
            > 4
        )


def test_unterminated_quote_raises(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a,b\n1,"x\n2,y\n')
    with pytest.raises(UnreadableCsvError, match="ends within a quoted cell"):
        read_csv(spark, f"{tmp_path}/t.csv")


def test_row_numbers_follow_file_and_line_order_at_any_split_size(spark, tmp_path):
    ids_by_file = {
        "transactions_train/part-0": range(3),
        "transactions_train/part-1": range(3, 300),
        "transactions_eval/a": range(300, 400),
    }
    for name, ids in ids_by_file.items():
        lines = [f'T{n},C,"M\n"\n' if n == 350 else f"T{n},C,M\n" for n in ids]
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.csv").write_text(
            "".join(["transaction_id,customer_id,merchant_id\n", *lines])
        )
    results = []
    for split_size in ("500", "1g"):
        with session_settings(spark, {MAX_PARTITION_BYTES_KEY: split_size}):
            results.append(collect_sorted_rows(split_three_way(spark, str(tmp_path))))
    assert results[0] == results[1] and [row[:2] for row in results[0]] == [
        (n, f"T{n}") for n in range(400)
    ]


def test_reads_partitioned_parquet_and_rejects_missing_columns(
    spark, tiny_dir, tmp_path
):
    payments_df = read_table(spark, tiny_dir, "payment_history")
    writer = payments_df.withColumn("batch", lit(7)).write.partitionBy(
        "batch", "month_number"
    )
    writer.parquet(f"{tmp_path}/payment_history")
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "payment_history")
    ) == collect_sorted_rows(payments_df)
    read_table(spark, tiny_dir, "products").withColumnRenamed(
        "balance", "amount"
    ).write.parquet(f"{tmp_path}/products")
    with pytest.raises(ValueError, match="lacks the columns balance"):
        read_table(spark, str(tmp_path), "products")


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(
        read_table(spark, tiny_dir, "loans").where("principal > 5").select("loan_id")
    )
    assert (
        "GreaterThan(principal,5.0)" in plan
        and "struct<loan_id:string,principal:double>" in plan
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table loans"):
        read_table(spark, str(tmp_path), "loans")


def test_incomplete_runs_are_ignored_and_previous_runs_are_preserved(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(KeyboardInterrupt), new_run(
        spark, output_dir
    ) as interrupted_run:
        write_csv(spark.range(1), f"{interrupted_run}/numbers")
        raise KeyboardInterrupt
    assert find_latest_run(spark, output_dir) is None

    first_run = publish_tables(spark, {"numbers": spark.range(2)}, output_dir)
    assert str(get_single_run(output_dir)) == first_run

    with pytest.raises(ZeroDivisionError), new_run(spark, output_dir) as failed_run:
        write_csv(spark.range(3), f"{failed_run}/numbers")
        raise ZeroDivisionError
    assert not Path(failed_run).exists() and find_latest_run(
        spark, output_dir
    ).endswith(first_run)

    second_run = publish_tables(
        spark, {"numbers": spark.range(4)}, f"file:{output_dir}"
    )
    assert find_latest_run(spark, output_dir) == second_run
    assert (
        len(read_csv_as_pandas(f"{first_run}/numbers")) == 2
        and Path(interrupted_run).exists()
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file] = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_cleanup_deletes_intermediate_tables_unused_by_result(
    spark, tiny_dir, tmp_path
):
    @scratch.releases_scratch
    def job(input_df, fails):
        intermediate_dfs = run_concurrently(
            spark, {n: lambda: scratch.materialize(input_df) for n in range(2)}
        )
        if fails:
            raise ZeroDivisionError
        return scratch.materialize(intermediate_dfs[0].union(intermediate_dfs[1]))

    def get_input_tables(*dfs):
        return {file.split("/")[-2] for df in dfs for file in df.inputFiles()}

    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            input_df = scratch.materialize(spark.range(3))
            with pytest.raises(ZeroDivisionError):
                job(input_df, fails=True)
            result_df = job(input_df, fails=False)
            history_df = fraud_history_features(spark, tiny_dir)
    assert {path.name for path in tmp_path.glob("*/table-*")} == get_input_tables(
        input_df, result_df, history_df
    )
    assert result_df.count() == 6


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(stub_session, "table")
