"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark functions.

Each source's documents are shuffled once per epoch, concatenated and split into fixed-size blocks.
A golden-ratio sequence, mapped through the sources' cumulative shares, assigns a source to every
slot in the schedule, and a source's n-th slot gets its n-th block. As a result, every contiguous
range of the mix approximates the target proportions, not just the mix as a whole.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    format_string,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    regexp_substr,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import constant_array
from tallyhouse.llm.rows import named, materialize_with_row_ids, unwrap_rows, wrap_rows
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import order_groups, ordinal_rank
from tallyhouse.session import choose_num_partitions
from tallyhouse.sources.scratch import materialize, releases_scratch

Weights = Mapping[str | None, float] | Sequence[float]

# There are few sources, so even a moderately sized one must be split across several tasks.
_HOT_KEY_ROWS = 1000
_WORD = r"[^\x20\x09-\x0D]++"
_GAP = r"[\x20\x09-\x0D]*+"


@dataclass(frozen=True)
class MixSettings:
    """Configuration for mixing sources.

    ``weights`` maps source names to weights, and unlisted sources get 0. If it is a sequence, the
    weights are assigned round-robin to the sources in code point order, with the null source last.
    The total budget is ``volume`` times the corpus size, divided by weight. Each source is capped
    at ``max_epochs`` times its own size, and any shortfall is redistributed among the others.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 1
    block_size: int = 2048
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.volume) < 0
            or min(self.max_epochs, self.block_size) < 1
        ):
            raise ValueError(
                "A recipe needs weights and a volume of at least 0, and epochs and blocks of at least 1"
            )


@dataclass(frozen=True)
class Mix:
    """A scheduled mix, with views per span, per document copy and per document. See ``mix_sources``."""

    _docs: DataFrame
    _targets: DataFrame
    _spans: DataFrame

    def spans(self) -> DataFrame:
        """Return one row per document span in a block. ``slot`` and ``offset`` define the training order.

        A span covers ``length`` tokens of the document, beginning at token ``start``, in the given ``epoch``.
        """
        output_cols = ("slot", "offset", "epoch", "start", "length")
        return unwrap_rows(
            self._docs.join(self._spans, "number"),
            dict(zip(output_cols, output_cols, strict=True)),
        )

    def copies(self) -> DataFrame:
        """Return one row per document and ``epoch`` used, with the leading tokens ``taken`` and the ``first_slot``."""
        output_cols = ("epoch", "size", "taken", "first_slot")
        usage = self._used("number", "epoch")
        return unwrap_rows(
            self._docs.join(usage, "number"),
            dict(zip(output_cols, output_cols, strict=True)),
        )

    def account(self) -> DataFrame:
        """Return every document with its ``size``, its source's size and ``target``, and its total tokens ``taken``.

        ``first_slot`` is the first slot that contains the document, or null if it is never used.
        """
        output_cols = ("size", "source_size", "target", "taken", "first_slot")
        rows = lookup(self._docs, self._targets, "source").join(
            self._used("number"), "number", "left"
        )
        return unwrap_rows(
            rows.fillna(0, "taken"), dict(zip(output_cols, output_cols, strict=True))
        )

    def _used(self, *group_cols: str) -> DataFrame:
        return self._spans.groupBy(*group_cols).agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )


def mix_sources(
    docs: DataFrame,
    size: Column,
    recipe: MixSettings,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> Mix:
    """Schedule a mix in which each source contributes its target, rounded to whole tokens.

    ``size`` is a document's token count, such as ``word_count``. A source finishes one epoch before
    starting the next, and only its last document is truncated. Null is treated as a regular source,
    a null or negative size counts as 0, and duplicate rows are separate documents. The shuffle order
    depends only on seed, id and size, so reruns are deterministic. A long document spans as many blocks
    as it needs. Empty input produces an empty mix. Output columns overwrite input columns of the same name.
    """
    size = greatest(size.cast("long"), lit(0))
    source = _null_safe_source_key(source_column)
    rows = materialize_with_row_ids(
        wrap_rows(docs, source=source, size=size, draw=xxhash64(named(id_column))),
        "number",
    )
    targets = _targets(rows, recipe)
    spans = _split_into_blocks(rows, recipe).join(
        _build_schedule(targets, recipe.block_size), ["source", "block"]
    )

    block_start = col("block") * recipe.block_size
    start = greatest("doc_start", block_start)
    end = least("doc_end", "block_end")
    span_cols = {
        "offset": start - block_start,
        "start": start - col("doc_start"),
        "length": end - start,
    }
    return Mix(
        rows,
        targets,
        spans.withColumns(span_cols)
        .where(end > start)
        .select("number", "epoch", "slot", *span_cols),
    )


def interleave(
    blocks: DataFrame, order: Column, source_column: str = "source"
) -> DataFrame:
    """Assign a ``slot`` in the golden-ratio schedule to rows that are already equal-sized blocks.

    Every row gets a slot, so each source is weighted by its row count. Rows within a source are
    sorted by ``order``, which must be unique within that source. Slots increase but may have gaps.
    """
    rows = materialize(
        wrap_rows(blocks, source=_null_safe_source_key(source_column), order=order)
    )
    slots = _build_schedule(
        materialize(rows.groupBy("source").agg(count("*").alias("target"))),
        block_size=1,
    )
    ranked = ordinal_rank(
        rows, ["source"], ["order"], "rank", _HOT_KEY_ROWS
    ).withColumn("block", col("rank") - 1)
    return unwrap_rows(ranked.join(slots, ["source", "block"]), {"slot": "slot"})


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(_WORD))


def leading_words(text: Column, n_words: Column) -> Column:
    """Truncate the text after its first ``n_words`` words. The text must have at least that many."""
    return regexp_substr(text, format_string(f"^(?:{_GAP}{_WORD}){{%d}}+", n_words))


def _null_safe_source_key(column: str) -> Column:
    """Build a null-safe join key for the source. Structs compare equal even when both contain null."""
    return struct(named(column).cast("string").alias("name"))


@releases_scratch
def _targets(rows: DataFrame, recipe: MixSettings) -> DataFrame:
    """Compute each source's size and target token count.

    Uses water-filling: targets grow in proportion to their weights until they reach their caps. Capping the
    sources that saturate first implies a level for the rest, and the highest such level fills the budget.
    """
    sizes = materialize(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = col("weight")
    cap = col("source_size") * recipe.max_epochs
    sources = _with_weights(sizes, recipe.weights)
    effective_cap = when(weight > 0, cap).otherwise(0)
    by_saturation_desc = order_groups(sources, [], [-try_divide(cap, weight), "source"])
    totals = by_saturation_desc.running_totals(
        {"rising": weight, "open": effective_cap, "all": col("source_size")}
    ).rows
    remaining_budget = recipe.volume * col("all_total") - (
        col("open_total") - col("open")
    )
    [level] = totals.agg(F.max(try_divide(remaining_budget, col("rising")))).first()
    return materialize(
        sources.select(
            "source", "source_size", least(cap, weight * (level or 0.0)).alias("target")
        )
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    name = col("source.name")
    if isinstance(weights, Mapping):
        by_name = {key: weight for key, weight in weights.items() if key is not None}
        weight_map = map_from_arrays(
            constant_array(by_name, "string"),
            constant_array(by_name.values(), "double"),
        )
        fallback = when(name.isNull(), float(weights.get(None, 0))).otherwise(0.0)
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, name), fallback)
        )
    ranked = ordinal_rank(sources, [], [name.isNull(), name], "rank")
    return ranked.withColumn(
        "weight", constant_array(weights, "double")[(col("rank") - 1) % len(weights)]
    )


def _split_into_blocks(rows: DataFrame, recipe: MixSettings) -> DataFrame:
    """Return one row for each block a document overlaps in its source's shuffled multi-epoch stream."""
    epoch = explode(sequence(lit(0), lit(recipe.max_epochs - 1))).alias("epoch")
    copies = rows.where(col("size") > 0).select(
        "number", "source", "size", "draw", epoch
    )
    sort_keys = ["epoch", xxhash64(lit(recipe.seed), "epoch", "draw", "size"), "number"]
    stream = (
        order_groups(copies, ["source"], sort_keys, _HOT_KEY_ROWS)
        .running_totals({"doc_end": col("size")})
        .rows
    )
    doc_start = col("doc_end") - col("size")
    blocks = sequence(
        _integer_divide(doc_start, recipe.block_size),
        _integer_divide(col("doc_end") - 1, recipe.block_size),
    )
    doc_blocks = stream.withColumn("doc_start", doc_start).withColumn(
        "block", explode(blocks)
    )
    return doc_blocks.select(
        "number", "source", "epoch", "doc_start", "doc_end", "block"
    )


def _build_schedule(targets: DataFrame, block_size: int) -> DataFrame:
    """Return one row per slot with its source, the block index within that source, and the block's end offset."""
    quota = col("quota")
    n_blocks = col("n_blocks")
    quotas = targets.select(
        "source", F.round("target").cast("long").alias("quota")
    ).where(quota > 0)
    quotas = quotas.withColumn(
        "n_blocks", _integer_divide(quota + block_size - 1, block_size)
    )
    n_sources, n_slots = quotas.agg(
        count("*"), coalesce(F.sum(n_blocks), lit(0))
    ).first()
    quotas = (
        order_groups(quotas, [], ["source"]).running_totals({"upper": n_blocks}).rows
    )

    # Use as many equal-width bins as sources to turn the point-in-interval range join into an equi-join.
    bin_width = n_slots // max(n_sources, 1) + 1
    first = col("upper") - n_blocks
    last = col("upper") - 1
    bin_ids = sequence(
        _integer_divide(first, bin_width), _integer_divide(last, bin_width)
    )
    bins = materialize(quotas.withColumn("cell", explode(bin_ids)))
    points = _golden_ratio_points(targets.sparkSession, n_slots).withColumn(
        "cell", _integer_divide(col("point"), bin_width)
    )
    slots = lookup(points, bins, "cell", "inner").where(
        col("point").between(first, last)
    )
    ranked = ordinal_rank(
        slots.select("slot", "source", "quota"),
        ["source"],
        ["slot"],
        "rank",
        _HOT_KEY_ROWS,
    )
    block_end = least(col("rank") * block_size, quota).alias("block_end")
    return ranked.select("slot", "source", (col("rank") - 1).alias("block"), block_end)


def _golden_ratio_points(spark: SparkSession, n_points: int) -> DataFrame:
    """Generate increasing slots whose ``point`` values permute ``range(n_points)`` in golden-ratio steps.

    Two Fibonacci numbers approximate the ratio, so the steps are exact and visit every point: each
    source gets exactly as many slots as it has blocks. Slots whose point is out of range are skipped.
    """
    step, period = 1, 1
    while period < n_points:
        step, period = period, step + period
    slots = spark.range(period, numPartitions=choose_num_partitions(spark, period))
    point = (col("id").cast("decimal(19)") * step % period).cast("long")
    return slots.select(col("id").alias("slot"), point.alias("point")).where(
        col("point") < n_points
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("long"))
