"""Queries that run each operator with its production settings on the corpus tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.digests import member_digests
from tallyhouse.llm.kd_search import top_inner_products
from tallyhouse.llm.learned_search import build_index
from tallyhouse.llm.link_counts import count_links
from tallyhouse.llm.mixing import MixSettings, interleave, mix_sources, word_count
from tallyhouse.llm.near_duplicates import duplicate_classes
from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from tallyhouse.llm.pieces import Encoder, split_into_pieces
from tallyhouse.llm.prefix_trie import build_prefix_trie
from tallyhouse.llm.quality import QualityClassifier, fit_quality_classifier
from tallyhouse.llm.repeated_lines import delete_repeated_runs
from tallyhouse.llm.secret_patterns import BASE_DETECTORS
from tallyhouse.llm.secret_scan import VERDICTS, scan_secrets
from tallyhouse.llm.sharding import Sharding, shard_by_bytes
from tallyhouse.llm.token_counts import CompiledTokenizer, count_tokens
from tallyhouse.llm.tokenizer_files import read_tokenizer, read_tokenizer_bytes
from tallyhouse.llm.tokenizer_pair import TokenizerPair
from tallyhouse.operators.ordering import ordinal_rank
from tallyhouse.sources.filesystem import literal_path
from tallyhouse.sources.scratch import materialize

MIN_QUALITY = 0.3
N_NEIGHBOURS = 5
QUERY_ID_STEP = 50
INTEGER_SCALE = 256
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SHARDING = Sharding(n_shards=8)
MIX_SETTINGS = MixSettings(weights=(5, 2, 1), volume=1.5, max_epochs=2)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its minimum id."""
    return duplicate_classes(read_corpus(spark, folder)).select("doc_id", "class_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it was held out from training."""
    scored = fit_corpus_classifier(spark, folder).score(read_corpus(spark, folder))
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every fiftieth id, using a learned index."""
    vectors = read_corpus(spark, folder, "embeddings")
    return build_index(vectors, N_NEIGHBOURS).search(_query_vectors(vectors))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed lines."""
    deduplicated = delete_repeated_runs(
        read_corpus(spark, folder).select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    )


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth id, using integer-quantized vectors."""
    vectors = read_corpus(spark, folder, "embeddings")
    return top_inner_products(
        vectors, _query_vectors(vectors), N_NEIGHBOURS, INTEGER_SCALE
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the location of each document piece in the packed training sequences."""
    return packing_manifest(read_corpus(spark, folder), tokenizer_dir)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, across eight shards balanced by byte size.

    ``law`` records that the sharding strategy is byte-based. Adding a shard would move every boundary,
    so ``grown_shard`` is null. Null text is checksummed as an empty string.
    """
    return shard_by_bytes(
        read_corpus(spark, folder).select("doc_id", "text"), SHARDING
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and first slot in the mix, with its source's size and target."""
    doc_sizes = read_corpus(spark, folder).select(
        "doc_id", "source", word_count(col("text")).alias("size")
    )
    allocations = mix_sources(doc_sizes, col("size"), MIX_SETTINGS).account()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(read_corpus(spark, folder)).select(
        "doc_id", *_span_summary(base_kinds)
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Each document's bytes and byte-level BPE tokens, and whether it has more than 512 tokens."""
    tokenizer = CompiledTokenizer(
        read_tokenizer(spark, COUNTING_TOKENIZER, tokenizer_dir)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    counted = count_tokens(read_corpus(spark, folder), tokenizer)
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counted.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Return every distinct conversation prefix, with the tokens saved by deduplication."""
    return trie_summary(read_corpus(spark, folder, "conversations"))


def exposed_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans and verdicts, with counts and a digest for the three base kinds.

    Each document is treated as a repository, and its source as the owner.
    """
    scan = scan_secrets(
        read_corpus(spark, folder), repository_column="doc_id", owner_column="source"
    )
    verdicts = col("spans.verdict")
    return scan.documents.select(
        "doc_id",
        *_span_summary([detector.kind for detector in BASE_DETECTORS]),
        array_join(verdicts, ",").alias("verdicts"),
        *[
            (size(verdicts) - size(array_remove(verdicts, v)))
            .cast("long")
            .alias(f"n_{v}")
            for v in VERDICTS
        ],
    )


def token_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """How each document's byte-level BPE tokens line up with its SentencePiece ones, and how usual its links are."""
    byte_bpe, sentencepiece = ALIGNED_TOKENIZERS
    files = read_tokenizer(spark, byte_bpe, tokenizer_dir), read_tokenizer_bytes(
        spark, sentencepiece, tokenizer_dir
    )
    return count_links(
        read_corpus(spark, folder).select("doc_id", "text"), TokenizerPair(*files)
    ).documents


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` Parquet table."""
    return spark.read.parquet(literal_path(f"{folder}/{table}.parquet"))


def fit_corpus_classifier(spark: SparkSession, folder: str) -> QualityClassifier:
    """Fit the quality classifier, holding out a fifth of the labels for testing."""
    labels = read_corpus(spark, folder, "labels").where(~_is_held_out())
    return fit_quality_classifier(read_corpus(spark, folder), labels)


def trie_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return the trie nodes, keyed by minimum ``conv_id`` and depth, with a digest of the ids that end at each."""
    trie = build_prefix_trie(turns, conversations)
    nodes = trie.nodes.join(
        member_digests(trie.ends, "node", "conv_id", "ends_sha256"), "node", "left"
    )
    output_columns = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    return nodes.select(
        *output_columns,
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the document pieces and their packed locations, with a checksum in place of their token ids."""
    return _build_manifest(
        _tokenize_into_pieces(docs.select("doc_id", "text"), tokenizer_dir)
    )


def training_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return a mix's ``packing_manifest``, with each piece's ``epoch`` and its sequence's training ``position``."""
    manifest = _with_epochs(
        _build_manifest(
            _tokenize_into_pieces(
                docs.select("doc_id", "text", source_of(docs)), tokenizer_dir
            )
        )
    )
    return manifest.join(_assign_training_positions(manifest), "sequence_id").select(
        *manifest.drop("source").columns, "position"
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the sequences described by ``training_manifest``, with token ids, piece offsets and training position."""
    pieces = _tokenize_into_pieces(
        docs.select("doc_id", "text", source_of(docs)), tokenizer_dir
    )
    packed = pack_pieces(pieces, SEQUENCE_TOKENS, sharded=True)
    # Join the positions on shard, since joining on sequence would shuffle the token ids again.
    positions = (
        _assign_training_positions(_with_epochs(packed.drop("token_ids")), "shard")
        .groupBy("shard")
        .agg(
            F.min("sequence_id").alias("first"),
            sort_array(collect_list(struct("sequence_id", "position")))[
                "position"
            ].alias("positions"),
        )
    )
    position = get("positions", (col("sequence_id") - col("first")).cast("int")).alias(
        "position"
    )
    sequences = assemble_sequences(packed, ["shard"]).join(
        positions.hint("shuffle_hash"), "shard"
    )
    return sequences.select("sequence_id", "token_ids", "offsets", position)


def source_of(docs: DataFrame) -> Column:
    """Return the ``source`` column, or a null literal if the column is missing."""
    return (
        col("source")
        if "source" in docs.columns
        else lit(None).cast("string").alias("source")
    )


def _tokenize_into_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_json = read_tokenizer(docs.sparkSession, PACKING_TOKENIZER, tokenizer_dir)
    return split_into_pieces(
        docs, Encoder(tokenizer_json, END_OF_DOCUMENT, by_word=True), SEQUENCE_TOKENS
    )


def _build_manifest(pieces: DataFrame) -> DataFrame:
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def _with_epochs(manifest: DataFrame) -> DataFrame:
    """Assign a 0-based ``epoch`` to each copy of a piece. A copy truncated by the mix comes last."""
    manifest = materialize(manifest)
    ranked = ordinal_rank(
        manifest, ["doc_id", "piece"], [-col("length"), "sequence_id", "offset"], "rank"
    )
    return materialize(
        ranked.select(*manifest.columns, (col("rank") - 1).alias("epoch")),
        replaces=[manifest],
    )


def _assign_training_positions(manifest: DataFrame, *extra_columns: str) -> DataFrame:
    """Interleave sequences by the source of their longest piece, in epoch order and randomized within each epoch."""
    sort_key = struct(
        "epoch",
        xxhash64(lit(MIX_SETTINGS.seed), "sequence_id").alias("draw"),
        "sequence_id",
    )
    first_pieces = manifest.where(col("offset") == 0).select(
        "sequence_id", "source", "epoch", *extra_columns
    )
    return interleave(first_pieces, sort_key).select(
        "sequence_id", col("slot").alias("position"), *extra_columns
    )


def _span_summary(base_kinds: list[str]) -> list[Column]:
    """Summarize ``spans`` as a count per base kind, a digest of the base spans, and a string of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return [
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(col("vec_id") % QUERY_ID_STEP == 0)
