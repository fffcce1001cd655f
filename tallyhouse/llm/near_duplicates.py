"""Find near-duplicate classes with Order MinHash and verify them with banded alignment.

Exact duplicates are collapsed first. Texts whose sketches match on a band share an LSH bucket, and a
class is a connected component of verified pairs. Buckets are never exploded into one row per pair:

1. Align every member with the bucket's most central text. This resolves almost all buckets,
   regardless of size, because near duplicates end up in the same class.
2. In buckets that still contain multiple classes, keep a text as a candidate only if it shares
   enough k-mers with other classes. This prunes texts that only have a passage in common.
3. Merge heavily overlapping buckets and find their remaining matches with ``llm.tiles``.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.key_filters import prefiltered_inner_join, split_by_keys
from tallyhouse.llm.order_minhash import OrderMinHash, label_occurrences
from tallyhouse.llm.rows import (
    document_key,
    named,
    materialize_with_row_ids,
    text_digest,
    unwrap_rows,
    sanitized_text,
    wrap_rows,
)
from tallyhouse.llm.tiles import merge_classes_in_groups, with_class
from tallyhouse.llm.workers import row_udf
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize, releases_scratch

_SHINGLE_DTYPE = np.dtype(np.uint64)


@releases_scratch
def duplicate_classes(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``class_id``, the lowest id in the row's duplicate class, and ``class_size``, the class's row count.

    Case and whitespace are ignored, so null, empty and blank texts form one class. Texts are never
    truncated for comparison. All rows are preserved, and identical rows count as duplicates. A
    class has a null id only if all of its rows do. Empty input produces empty output. Output
    columns overwrite input columns of the same name.
    """
    rows = _keyed_texts(docs, id_column, text_column)
    classes = _find_duplicate_classes(rows, _compute_lsh_bands(rows, minhash), minhash)
    labelled = lookup(
        wrap_rows(docs, text_hash=text_digest(text_column)), classes, "text_hash"
    )
    output_cols = {
        "class_id": coalesce("first.id", col("row")[id_column]),
        "class_size": coalesce("class_size", lit(1)),
    }
    return unwrap_rows(labelled, output_cols)


@releases_scratch
def drop_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate documents, keeping one unchanged row with the lowest id per class of ``duplicate_classes``.

    ``earlier`` optionally provides pre-edit texts by id. A document is then also dropped if its earlier
    text is in a class with a lower id, so duplicates are still detected after being trimmed.
    """
    rows = _keyed_texts(docs, id_column, text_column)
    if earlier is not None:
        rows = rows.union(
            _keyed_texts(earlier, id_column, text_column, is_earlier=True).where(
                ~col("doc.no_id")
            )
        )
    sketched = materialize(_compute_lsh_bands(rows, minhash))
    keys = materialize(
        sketched.groupBy("doc")
        .count()
        .select("*", "doc.id", "doc.is_earlier", "doc.text_hash")
    )
    members = lookup(
        keys, _find_duplicate_classes(rows, sketched, minhash), "text_hash", "inner"
    )
    earlier_duplicate_ids = (
        members.where(col("is_earlier") & (col("id") != col("first.id")))
        .select("id")
        .distinct()
    )
    drop_keys = members.where(col("doc") != col("first")).select("doc")
    drop_keys = drop_keys.union(
        lookup(keys, earlier_duplicate_ids, "id", "left_semi").select("doc")
    )

    is_current = ~col("doc.is_earlier")
    drop_keys = materialize(drop_keys.where(is_current))
    duplicate_keys = keys.where(is_current & (col("count") > 1))
    wrapped = wrap_rows(docs, doc=_build_doc_key(id_column, text_column))
    candidates, unaffected = split_by_keys(
        wrapped, drop_keys.union(duplicate_keys.select("doc")), "doc"
    )
    return unwrap_rows(
        unaffected.unionByName(
            candidates.dropDuplicates(["doc"]).join(drop_keys, "doc", "left_anti")
        ),
        {},
    )


def _build_doc_key(
    id_column: str, text_column: str, is_earlier: bool = False
) -> Column:
    return document_key(
        named(id_column), text_digest(text_column), is_earlier=lit(is_earlier)
    )


def _keyed_texts(
    docs: DataFrame, id_column: str, text_column: str, is_earlier: bool = False
) -> DataFrame:
    return docs.select(
        _build_doc_key(id_column, text_column, is_earlier).alias("doc"),
        sanitized_text(text_column).alias("text"),
    )


def _compute_lsh_bands(rows: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def compute_sketch(text: str) -> np.ndarray:
        return minhash.sketch(label_occurrences(minhash.shingles(text)))

    return rows.select(
        "doc", row_udf(compute_sketch, "array<long>")("text").alias("bands")
    )


@releases_scratch
def _find_duplicate_classes(
    rows: DataFrame, sketched: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """For each text in a multi-row class, return the key of the class's ``first`` row and the ``class_size``."""
    aggs = [
        F.min("doc").alias("doc"),
        count("*").alias("n_rows"),
        first("bands").alias("bands"),
    ]
    texts = materialize_with_row_ids(
        sketched.groupBy("doc.text_hash").agg(*aggs).drop("text_hash"), "node"
    )
    texts = with_class(
        texts.drop("bands"), _merge_similar_classes(texts, rows, minhash)
    )
    duplicates = materialize(texts.where(col("is_linked") | (col("n_rows") > 1)))
    classes = materialize(
        duplicates.groupBy("class").agg(
            F.min("doc").alias("first"), F.sum("n_rows").alias("class_size")
        )
    )
    return materialize(
        lookup(duplicates, classes, "class").select(
            "doc.text_hash", "first", "class_size"
        )
    )


def _merge_similar_classes(
    texts: DataFrame, rows: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    members = _bucket_members(texts)
    node_texts = _fetch_texts(
        rows,
        materialize(texts.select("node", "doc").join(members, "node", "left_semi")),
    )

    pivots = members.groupBy("group").agg(
        max_by("node", struct("centrality", "node")).alias("pivot")
    )
    pivot_pairs = lookup(members, materialize(pivots), "group", "inner").where(
        col("node") != col("pivot")
    )
    pivot_pairs = materialize(
        pivot_pairs.select("group", "node", "pivot"), replaces=[members]
    )
    classes = connected_components(
        _verify_candidate_pairs(pivot_pairs, node_texts, minhash)
    )

    unresolved = materialize(
        _filter_multi_class_groups(with_class(pivot_pairs.drop("pivot"), classes)),
        replaces=[pivot_pairs],
    )
    if unresolved.isEmpty():
        return classes
    eligible_nodes = _filter_by_shared_kmers(
        node_texts.join(unresolved.select("node", "class").distinct(), "node"), minhash
    )
    candidates = materialize(
        _filter_multi_class_groups(unresolved.join(eligible_nodes, "node", "left_semi"))
    )
    if candidates.isEmpty():
        return classes
    shingled = _compute_shingles(
        node_texts.join(candidates.select("node").distinct(), "node"), minhash
    )
    return merge_classes_in_groups(
        _merge_overlapping_buckets(candidates, minhash), classes, shingled, minhash
    )


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members of buckets that contain versions of more than one document.

    A text's ``centrality`` is the total size of those buckets it belongs to.
    """
    version_cols = ["doc.is_earlier", xxhash64("doc.id").alias("id")]
    entries = texts.select("node", *version_cols, explode("bands").alias("group"))
    has_multiple_docs = (F.min("id") < F.max("id")) | (count_if(~col("is_earlier")) > 1)
    buckets = entries.groupBy("group").agg(
        count("*").alias("size"), has_multiple_docs.alias("has_several")
    )
    sizes = materialize(buckets.where("has_several").drop("has_several"))
    centrality = F.sum("size").over(Window.partitionBy("node")).alias("centrality")
    return materialize(
        lookup(entries, sizes, "group", "inner").select("group", "node", centrality),
        replaces=[sizes],
    )


@releases_scratch
def _fetch_texts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Fetch the texts of the ``wanted`` documents. Joins carry texts because they are smaller than shingles."""
    return materialize(
        prefiltered_inner_join(rows, wanted, "doc")
        .dropDuplicates(["doc"])
        .select("node", "text")
    )


def _compute_shingles(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Compute each text's shingles once, for reuse across all the tiles it belongs to."""

    def serialize_shingles(text: str) -> bytes:
        return minhash.shingles(text).tobytes()

    shingled = texts.select(
        "node", row_udf(serialize_shingles, "binary")("text").alias("shingles")
    )
    return materialize(
        shingled.withColumn("length", F.length("shingles") / _SHINGLE_DTYPE.itemsize)
    )


def _verify_candidate_pairs(
    candidates: DataFrame, node_texts: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return an edge for each similar pair of ``node`` and ``pivot``. Pairs are deduplicated before alignment."""

    def are_similar(left: str, right: str) -> bool:
        return bool(
            minhash.are_similar(minhash.shingles(left), minhash.shingles(right))
        )

    edge_cols = {"left": least("node", "pivot"), "right": greatest("node", "pivot")}
    rows = pairs = materialize(
        candidates.withColumns(edge_cols).select(*edge_cols).distinct()
    )
    for side in edge_cols:
        side_texts = node_texts.select("node", "text").toDF(side, f"{side}_text")
        rows = lookup(rows, side_texts, side, "inner", keys_like=pairs)
    edges = rows.where(row_udf(are_similar, "boolean")("left_text", "right_text"))
    return materialize(edges.select(*edge_cols), replaces=[pairs])


def _filter_multi_class_groups(members: DataFrame) -> DataFrame:
    """Keep the members of groups that contain more than one class."""
    groups = members.groupBy("group").agg(
        (F.min("class") < F.max("class")).alias("is_mixed")
    )
    return lookup(
        members,
        materialize(groups.where("is_mixed").select("group")),
        "group",
        "left_semi",
    )


@releases_scratch
def _filter_by_shared_kmers(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Keep nodes that share enough k-mers with other classes to match their shortest possible near duplicate."""

    def compute_kmers(text: str) -> np.ndarray:
        return label_occurrences(minhash.shingles(text)).view(np.int64)

    length = col("length")
    kmers = row_udf(compute_kmers, "array<long>")("text").alias("kmers")
    node_kmers = materialize(
        texts.select("node", "class", kmers).withColumn(
            "length", size("kmers").cast("double")
        )
    )
    shared_kmers = _filter_multi_class_groups(
        node_kmers.select("node", "class", length, explode("kmers").alias("group"))
    )
    has_enough_matches = col("count") >= minhash.needed_matches(
        length, length * minhash.threshold
    )
    return materialize(
        shared_kmers.groupBy("node", length)
        .count()
        .where(has_enough_matches)
        .select("node")
    )


def _merge_overlapping_buckets(members: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Merge connected buckets when they overlap enough that their union is cheaper to search.

    Near duplicates collide in most bands and would otherwise be compared in each. Long bucket chains stay unmerged.
    """
    buckets = materialize(
        members.groupBy("group").agg(
            F.min("node").alias("hub"), count("*").alias("size")
        )
    )
    members = materialize(
        lookup(members.select("group", "node"), buckets, "group", "inner")
    )
    members = members.join(
        connected_components(members.select("node", "hub").toDF("left", "right")),
        "node",
    )
    is_dense = F.pow(count_distinct("node"), 2) <= F.sum("size") * minhash.bands
    components = materialize(
        members.groupBy("component").agg(is_dense.alias("is_dense"))
    )
    group = (
        when(col("is_dense"), col("component")).otherwise(col("group")).alias("group")
    )
    return (
        lookup(members, components, "component", "inner")
        .select(group, "node")
        .distinct()
    )
