"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the corpus table directory.
All stages except the last preserve their input columns; only ``doc_id`` and ``text`` are required.
``n_chars`` is recomputed wherever the text changes. Every stage accepts text of any length without
truncating it on input, and returns an empty DataFrame for empty input.

``python corpus_pipeline.py sequences --input DIR --output DIR`` writes the token IDs for training.
Use ``manifest`` instead of ``sequences`` to write only the location of each document chunk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.mixing import leading_words, mix_sources, word_count
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import (
    MIN_QUALITY,
    MIX_SETTINGS,
    fit_corpus_classifier,
    read_corpus,
    source_of,
    training_manifest,
    training_sequences,
)
from tallyhouse.llm.repeated_lines import delete_repeated_runs, texts_before_deletion
from tallyhouse.llm.rows import document_key, named, unwrap_rows, wrap_rows
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import compact_scratch, materialize, releases_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts score the positive class prior. Duplicate rows are kept or dropped together.
    """
    return fit_corpus_classifier(spark, sf_dir).keep_good(docs, MIN_QUALITY)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines and drop documents that become blank as a result.

    Texts that were already null or blank are kept, as are duplicates of any retained row.
    """
    wrapped_df = _wrap_rows_with_text(docs, doc_id=col("doc_id"))
    deduped_df = delete_repeated_runs(wrapped_df).withColumn(
        "changed", size("removed_lines") > 0
    )
    return _unwrap_rows_with_text(
        deduped_df.where(~col("changed") | col("text").rlike(r"(?U)\S"))
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID. Texts with no words count as duplicates.

    Line deduplication reduces a near duplicate to its edited lines, which no longer match anything.
    Documents that lost lines are therefore compared on both their current text and their original
    text in ``sf_dir``.
    """
    return drop_near_duplicates(
        docs, earlier=texts_before_deletion(docs, read_corpus(spark, sf_dir))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, returning one row per sampled copy.

    Texts with no words are never sampled. Null counts as its own source, and duplicate rows count
    separately. Each source's last document is truncated to meet the source's target size.
    Sampling uses only keys and word counts; the text is joined back once.
    """
    text = col("text")
    metadata_json = to_json(struct(*map(named, docs.drop("text").columns)))
    doc_key = document_key(col("doc_id"), xxhash64(text, metadata_json))
    sizes_df = docs.select(
        "doc_id", source_of(docs), doc_key.alias("doc"), word_count(text).alias("size")
    )
    sampled_df = materialize(
        mix_sources(sizes_df, col("size"), MIX_SETTINGS)
        .copies()
        .select("doc", "size", "taken")
    )
    mixed_df = lookup(
        sampled_df,
        _wrap_rows_with_text(docs, doc=doc_key).dropDuplicates(["doc"]),
        "doc",
        "inner",
    )
    is_truncated = col("taken") < col("size")
    output_text = when(is_truncated, leading_words(text, col("taken"))).otherwise(text)
    return _unwrap_rows_with_text(
        mixed_df.withColumns({"text": output_text, "changed": is_truncated})
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing manifest for all rows, including duplicates.

    Null or empty text produces only the end token. ``epoch`` distinguishes copies of a document.
    Training reads sequences by ascending ``position``, and every contiguous range preserves the
    source proportions of the full mix.
    """
    return training_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("source_mixing", mix_to_target_weights),
    ("sequence_packing", pack_into_sequences),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    return _run_stages(STAGES, spark, sf_dir)


@releases_scratch
def sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``run``, but retain token IDs during packing and return one row per training sequence.

    The mixed corpus is read only once, so it is tokenized on the fly instead of being materialized.
    """
    with compact_scratch():
        deduped_df = _run_stages(STAGES[:-2], spark, sf_dir)
        return training_sequences(mix_to_target_weights(spark, deduped_df, sf_dir))


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_corpus(spark, sf_dir)
    materialized_dfs = []
    for _, stage in stages:
        docs = _run_stage(stage, docs, sf_dir, materialized_dfs)
        materialized_dfs = [docs]
    return docs


@releases_scratch
def _run_stage(
    stage: Callable[..., DataFrame],
    docs: DataFrame,
    sf_dir: str,
    replaces: list[DataFrame],
) -> DataFrame:
    return materialize(stage(docs.sparkSession, docs, sf_dir), replaces)


def _wrap_rows_with_text(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return ``text``, the extra columns, and a ``row`` struct of the input with its text blanked."""
    wrapped_df = wrap_rows(docs, text=col("text"), **extra_columns)
    return wrapped_df.withColumn("row", col("row").withField("text", lit("")))


def _unwrap_rows_with_text(wrapped_df: DataFrame) -> DataFrame:
    updates = {"text": col("text")}
    if "n_chars" in wrapped_df.schema["row"].dataType.names:
        updates["n_chars"] = when(col("changed"), length("text")).otherwise(
            col("row.n_chars")
        )
    return unwrap_rows(wrapped_df, updates)


if __name__ == "__main__":
    main(offered={"sequences": sequences, "manifest": run})
