"""Tests for the corpus queries and pipeline on sample, empty and edge-case tables."""

import hashlib
import random
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.frames import create_local_df
from tallyhouse.llm import __main__ as command
from tallyhouse.llm import queries
from tallyhouse.llm.queries_sql import EXACT_NEIGHBOURS
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    read_corpus_rows,
    documents,
    random_text,
    read_tokenizer_json,
    with_clashing_columns,
)
from tests.llm.test_personal_data import base_spans
from tests.support import (
    to_pandas_df,
    get_single_run,
    collect_sorted_rows,
    read_parquet_as_pandas,
)

EXPECTED_SCHEMAS = {
    queries.near_duplicates: "doc_id bigint, class_id bigint",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.approximate_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.deduplicated_lines: "doc_id bigint, text string, removed_lines array<int>, n_removed_lines bigint",
    queries.exact_neighbours: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.packed_sequences: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ),
    queries.balanced_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string, first_slot bigint"
    ),
    queries.personal_data: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.conversation_trie: (
        "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string"
    ),
    queries.exposed_secrets: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, "
        "verdicts string, n_live bigint, n_shared bigint, n_example bigint, n_placeholder bigint"
    ),
    queries.token_alignment: (
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
        "groups_sha256 string"
    ),
}


@pytest.fixture(scope="module")
def texts(small_dir):
    return {row["doc_id"]: row["text"] for row in read_corpus_rows(small_dir)}


def test_empty_tables_return_empty_results_with_expected_schemas(
    spark, tiny_dir, tmp_path
):
    for table in ("documents", "labels", "embeddings", "conversations"):
        pq.write_table(
            pq.read_schema(f"{tiny_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )

    def get_rows_or_schema(query):
        result = query(spark, str(tmp_path))
        return result.collect() or ", ".join(map(" ".join, result.dtypes))

    expected = {
        corpus_pipeline.run: f"{EXPECTED_SCHEMAS[queries.packed_sequences]}, epoch bigint, position bigint",
        **EXPECTED_SCHEMAS,
    }
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(get_rows_or_schema, expected)) == list(expected.values())


def test_quality_scores_generalize_without_label_leakage(spark, small_dir, tmp_path):
    scored_df = queries.quality_scores(spark, small_dir)
    labelled = to_pandas_df(scored_df).merge(
        read_parquet_as_pandas(small_dir, "labels")
    )
    assert list(labelled.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labelled.doc_id
    ]
    held_out = labelled[labelled.held_out]
    positive_rates = held_out.groupby("quality").predicted.mean()
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.25

    flipped_labels = labelled.assign(quality=labelled.quality ^ labelled.held_out)
    flipped_labels[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    read_parquet_as_pandas(small_dir, "documents")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)


def test_approximate_neighbours_reach_90_percent_recall(spark, small_dir):
    embeddings = read_parquet_as_pandas(small_dir, "embeddings").sort_values("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 50)
        for vec_id in np.argsort(-vectors @ vectors[query_id])[1:6]
    }
    approximate = {
        row[::2]
        for row in collect_sorted_rows(queries.approximate_neighbours(spark, small_dir))
    }
    assert len(approximate) == len(exact) and len(approximate & exact) >= 0.9 * len(
        exact
    )


def test_exact_neighbours_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = sorted(connection.sql(EXACT_NEIGHBOURS).fetchall())
        assert (
            collect_sorted_rows(queries.exact_neighbours(spark, small_dir)) == expected
        )


def test_packing_preserves_all_tokens_and_is_near_optimal(spark, small_dir, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer_json("word_bpe_49k.json"))
    pieces = collect_sorted_rows(queries.packed_sequences(spark, small_dir))
    encoded = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for n, text in texts.items()
    }
    chunks = [
        (n, start, ids[start : start + 4096])
        for n, ids in sorted(encoded.items())
        for start in range(0, len(ids), 4096)
    ]
    assert [piece[:5] for piece in pieces] == [
        (n, start // 4096, start, len(ids), zlib.crc32(ids)) for n, start, ids in chunks
    ]
    assert (
        len({piece[5] for piece in pieces})
        <= sum(map(len, encoded.values())) / 4096 + 2
    )


def test_shards_and_token_counts_cover_full_texts(spark, small_dir, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer_json("byte_bpe_50k.json"))
    shards = to_pandas_df(queries.balanced_shards(spark, small_dir))
    assert dict(shards.set_index("doc_id").text_crc32) == {
        n: zlib.crc32(text.encode()) for n, text in texts.items()
    }
    assert list(shards.groupby("shard")["size"].sum()) == pytest.approx(
        [shards["size"].sum() / 8] * 8, rel=0.1
    )
    counts = [
        (n, len(text.encode()), len(tokenizer.encode(text)))
        for n, text in sorted(texts.items())
    ]
    assert collect_sorted_rows(queries.token_counts(spark, small_dir)) == [
        (*row, row[2] > 512) for row in counts
    ]


def test_source_mix_upsamples_corpus_to_150_percent(spark, small_dir, texts):
    mix_pdf = to_pandas_df(queries.source_mix(spark, small_dir)).sort_values("doc_id")
    assert list(mix_pdf["size"]) == [
        len(re.findall(r"[^\x20\x09-\x0D]+", text)) for _, text in sorted(texts.items())
    ]
    sources = mix_pdf.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= 0.5 and (
        mix_pdf.taken <= 2 * mix_pdf["size"]
    ).all()


def test_personal_data_counts_and_digests_match_reference(spark, small_dir, texts):
    for row in queries.personal_data(spark, small_dir).collect():
        spans = base_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_cli_writes_complete_run(spark, tiny_dir, tmp_path, monkeypatch):
    release_calls = []
    monkeypatch.setattr(command, "release_scratch", release_calls.append)
    command.main(["balanced_shards", "--input", tiny_dir, "--output", str(tmp_path)])
    assert (
        len(read_parquet_as_pandas(get_single_run(tmp_path), "balanced_shards"))
        == len(read_corpus_rows(tiny_dir))
        and release_calls
    )


def wrap_words(words):
    return "\n".join(
        " ".join(words[start : start + 15]) for start in range(0, len(words), 15)
    )


def test_each_pipeline_stage_produces_expected_output(
    spark, small_dir, texts, tmp_path
):
    good_ids = {
        row["doc_id"] for row in read_corpus_rows(small_dir, "labels") if row["quality"]
    }
    ids_by_vocab_size = sorted(
        good_ids, key=lambda doc_id: -len(set(texts[doc_id].split()))
    )
    words_a, words_b, words_c = (
        texts[ids_by_vocab_size[rank]].split()[::-1][:300] for rank in (0, 40, 60)
    )
    long_doc_words = random.Random(0).choices(
        texts[ids_by_vocab_size[0]].split(), k=100_000
    )
    # Synthetic rows built from the corpus vocabulary: single-line and multiline near-duplicates, an exact duplicate,
    # a low-quality text and a very long text.
    synthetic_rows = [
        (5000, " ".join(words_a)),
        (5001, " ".join(words_a[3:])),
        (5002, " ".join(words_b)),
        (5003, " ".join(words_b)),
    ]
    synthetic_rows += [(5002, " ".join(words_b)), (5004, "!! ".join(words_a).upper())]
    synthetic_rows += [
        (5007, wrap_words(words_c)),
        (5008, wrap_words(words_c[:99] + ["edit"] + words_c[100:])),
        (5009, wrap_words(long_doc_words)),
    ]
    synthetic_rows += [(5005, None), (5006, ""), (None, " ".join(words_b[::2]))]
    corpus_df = queries.read_corpus(spark, small_dir)
    synthetic_df = create_local_df(
        spark,
        [(n, text, None, None, len(text or "")) for n, text in synthetic_rows],
        corpus_df.schema,
    )
    stage_dfs = [
        with_clashing_columns(
            corpus_df.union(synthetic_df),
            "size",
            "taken",
            "epoch",
            "score",
            "removed_lines",
            "length",
        )
    ]
    stage_dfs[0].write.parquet(f"{tmp_path}/documents.parquet")
    queries.read_corpus(spark, small_dir, "labels").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    stage_rows = [df.collect() for df in stage_dfs[1:]]
    filtered, line_deduped, doc_deduped, mixed, packed = (
        Counter(row.doc_id for row in stage) for stage in stage_rows
    )
    assert (
        len(good_ids - set(filtered)) < 0.02 * len(good_ids)
        and 5004 not in filtered
        and {5005, 5006, None} <= set(filtered)
    )
    assert (
        {5000, 5001, 5002, 5005, 5006, None}
        <= set(line_deduped)
        <= set(filtered) - {5003}
    )
    assert {5000, 5002, None} <= set(doc_deduped) <= set(line_deduped) - {
        5001,
        5006,
    } and max(doc_deduped.values()) == 1
    assert line_deduped[5008] and doc_deduped[5007] and not doc_deduped[5008]
    assert [row.text for row in stage_rows[2] if row.doc_id == 5009] == [
        wrap_words(long_doc_words)
    ] and packed[5009] > 2
    assert set(mixed) == set(packed) <= set(doc_deduped) and max(mixed.values()) == 2
    n_words = [
        sum(len((row.text or "").split()) for row in stage) for stage in stage_rows[2:4]
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], abs=11)
    assert all(row.n_chars == len(row.text) for row in stage_rows[3])
    assert_clashing_columns_preserved(stage_rows[3])

    assert len({(row.doc_id, row.piece, row.epoch) for row in stage_rows[4]}) == len(
        stage_rows[4]
    )
    source_by_doc_id = {row.doc_id: row.source or "" for row in stage_rows[3]}
    training_order = sorted(
        (row.position, source_by_doc_id[row.doc_id], row.epoch)
        for row in stage_rows[4]
        if row.offset == 0
    )
    positions, sources, epochs = map(np.array, zip(*training_order, strict=True))
    assert len(set(positions)) == len(
        {(row.sequence_id, row.position) for row in stage_rows[4]}
    )
    for source_mask in sources == np.unique(sources)[:, None]:
        assert (
            np.abs((source_mask - source_mask.mean()).cumsum()).max() < 4
            and (np.diff(epochs[source_mask]) >= 0).all()
        )


def test_line_dedup_mixing_and_packing_require_only_id_and_text(spark, tiny_dir):
    docs = documents(
        spark, [(1, random_text(0, 20)), (2, f"{random_text(0, 20)}\nnew words")]
    )
    docs = corpus_pipeline.delete_repeated_lines(spark, docs, tiny_dir)
    mixed_df = corpus_pipeline.mix_to_target_weights(spark, materialize(docs), tiny_dir)
    assert (
        mixed_df.columns == ["doc_id", "text"]
        and sum(len(row.text.split()) for row in mixed_df.collect()) == 33
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_into_sequences(
            spark, mixed_df, tiny_dir
        ).collect()
    } == {1, 2}
