"""Generating surrogate keys, and sampling foreign keys by weight or by matching attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    last,
    lit,
    map_from_arrays,
    sequence,
    struct,
    try_element_at,
    when,
)

from tallyhouse.functions.draws import Draws
from tallyhouse.functions.identifiers import ID_SPACE, permuted_id
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import ordinal_rank
from tallyhouse.operators.random_order import (
    assign_random_row_numbers,
    random_running_total,
)
from tallyhouse.operators.skew import repartition_round_robin
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize


def with_surrogate_ids(
    df: DataFrame, draws: Draws, prefix: str, output_column: str
) -> DataFrame:
    """Add a unique, pseudorandom surrogate id to each row. The key of ``draws`` must be unique."""
    numbered_df, n_rows = assign_random_row_numbers(df, draws["surrogate"], "_position")
    if n_rows > ID_SPACE:
        raise ValueError(f"There are only {ID_SPACE} ids for {n_rows} rows.")
    return numbered_df.select(
        *df.columns,
        permuted_id(col("_position") - 1, prefix, draws["id"]).alias(output_column),
    )


def number_members(
    members: DataFrame, group_columns: Sequence[str], key: str
) -> DataFrame:
    """Add ``member_no`` (1-based, ordered by ``key``) and ``group_size``, to index a group without an array."""
    numbered_df = ordinal_rank(members, group_columns, [key], "member_no")
    return numbered_df.withColumnRenamed("member_no_total", "group_size")


def sample_weighted_parents(
    facts: DataFrame, draws: Draws, parents: DataFrame, key: str, weight: str
) -> DataFrame:
    """Add to each fact the columns of a parent sampled in proportion to its integer ``weight``.

    Each parent covers an interval of the cumulative weight, and each fact samples a random offset. Both are
    sorted together within equal-width buckets of offsets, and each parent is forward-filled onto the facts
    that follow it. Offsets are uniform, so the work stays balanced even when the weights are skewed.
    """
    eligible_df = parents.where(col(weight) > 0)
    cumulative_df, total_weight = random_running_total(
        eligible_df, Draws(key, draws.seed)["runs"], col(weight), "_end"
    )
    bucket_width = total_weight // get_shuffle_partitions(facts.sparkSession) + 1

    def get_bucket(offset: Column) -> Column:
        return (offset / bucket_width).cast("int")

    first_offset = col("_end") - col(weight)
    last_offset = col("_end") - 1
    parent_intervals = cumulative_df.select(
        explode(sequence(get_bucket(first_offset), get_bucket(last_offset))).alias(
            "_range"
        ),
        first_offset.alias("_ticket"),
        struct(*parents.columns).alias("_parent"),
    )
    offset = draws["ticket"].index(max(total_weight, 1))
    bucketed_facts = facts.withColumns(
        {"_ticket": offset, "_range": get_bucket(offset)}
    )
    combined_df = repartition_round_robin(
        bucketed_facts.unionByName(parent_intervals, allowMissingColumns=True), "_range"
    )

    is_fact = col("_parent").isNull()
    window = (
        Window.partitionBy("_range")
        .orderBy("_ticket", is_fact)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = combined_df.withColumn(
        "_owner", last("_parent", ignorenulls=True).over(window)
    )
    return filled_df.where(is_fact).select(*facts.columns, "_owner.*")


def sample_matching_members(
    facts: DataFrame,
    draws: Draws,
    members: DataFrame,
    key: str,
    required: str,
    preferred: str,
    fallbacks: Sequence[str],
) -> DataFrame:
    """Add to each fact the ``key`` of a member sampled uniformly from those with matching attributes.

    The ``required`` attribute must match. For ``preferred``, the fact's own value is tried first and
    then ``fallbacks``, which must list every possible value. ``used_<preferred>`` holds the first value
    with matching members. If there is none, that column and the key are null.
    """
    used_column = f"used_{preferred}"
    numbered_df = materialize(number_members(members, [required, preferred], key))
    counts = array(*[count_if(col(preferred) == value) for value in fallbacks])
    group_sizes = numbered_df.groupBy(required).agg(
        map_from_arrays(lit(list(fallbacks)), counts).alias("_sizes")
    )

    preference_order = [col(preferred), *map(lit, fallbacks)]
    first_match = coalesce(
        *[
            when(try_element_at("_sizes", value) > 0, value)
            for value in preference_order
        ]
    )
    matched_df = lookup(facts, group_sizes, required).withColumn(
        used_column, first_match
    )
    sampled_df = matched_df.withColumn(
        "member_no",
        draws["member"].index(try_element_at("_sizes", col(used_column))) + 1,
    )
    candidates = numbered_df.select(
        required, col(preferred).alias(used_column), "member_no", key
    )
    return lookup(sampled_df, candidates, [required, used_column, "member_no"]).select(
        *facts.columns, used_column, key
    )
