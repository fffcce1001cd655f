"""Standard errors of ROC AUCs and of their paired differences (DeLong, DeLong and Clarke-Pearson, 1988).

A row's *placement value* is the fraction of the opposite class that it is ranked correctly against, counting
ties as half. The AUC is the mean placement value of either class, and its standard error follows from their
variance. Placement values come from the cumulative counts at each row's score, which avoids a cross join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    first,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    var_samp,
    when,
)

from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.metrics.curves import cumulative_confusion
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

# Standard normal critical value for a two-sided test at the 5% level.
Z_CRITICAL = 1.96


def compare_roc_aucs(scored: DataFrame, by: Sequence[str], model_col: str) -> DataFrame:
    """Run DeLong's test on every pair of models in each group, with ``<model_col>_a`` sorting before ``_b``.

    Each model must have one ``prediction`` for every ``entity_id`` in its group. Returns the AUCs
    ``auc_a`` and ``auc_b``, the standard errors ``se_a``, ``se_b`` and ``se_difference``, and whether the
    difference is ``significant`` at the 5% level. Groups with fewer than two rows of either class are omitted.

    Each entity's model pairs are generated and partially aggregated within a task, so they aren't shuffled.
    """
    entries = sort_array(
        collect_list(struct(col(model_col).alias("name"), "points"))
    ).alias("entries")
    per_entity = (
        _with_placement_values(scored, [*by, model_col])
        .groupBy(*by, "entity_id", "is_positive")
        .agg(entries)
    )
    exploded = per_entity.select("*", posexplode("entries").alias("place", "a"))
    pairs = exploded.withColumn(
        "b", explode(F.slice("entries", col("place") + 2, size("entries")))
    )

    pair_keys = {f"{model_col}_{side}": col(f"{side}.name") for side in "ab"}
    placements = {
        "a": col("a.points"),
        "b": col("b.points"),
        "difference": col("a.points") - col("b.points"),
    }
    stats = [
        struct(avg(p).alias("mean"), var_samp(p).alias("variance")).alias(n)
        for n, p in placements.items()
    ]
    per_class = pairs.withColumns(pair_keys).groupBy(*by, *pair_keys, "is_positive")
    per_class = per_class.agg(
        struct(count("*").alias("n"), *stats).alias("figures")
    ).where(col("figures.n") > 1)
    per_pair = per_class.groupBy(*by, *pair_keys).agg(
        first(when(col("is_positive"), col("figures")), ignorenulls=True).alias(
            "positives"
        ),
        first(when(~col("is_positive"), col("figures")), ignorenulls=True).alias(
            "negatives"
        ),
    )
    return per_pair.dropna(subset=["positives", "negatives"]).select(
        *by,
        *pair_keys,
        *[_auc_from_placements(side).alias(f"auc_{side}") for side in "ab"],
        *[_standard_error(name).alias(f"se_{name}") for name in placements],
        (
            F.abs(_auc_from_placements("difference"))
            > Z_CRITICAL * _standard_error("difference")
        ).alias("significant"),
    )


def _with_placement_values(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute unnormalized placement values as ``points``: 2 per correctly ranked opposite-class row, 1 per tie."""
    placements_by_score = cumulative_confusion(scored, by).select(
        *by,
        col("threshold").alias("prediction"),
        (2 * (col("fp_total") - col("fp")) + col("neg")).alias("of_positive"),
        (2 * col("tp") - col("pos")).alias("of_negative"),
    )
    is_positive = col("flag") == 1
    placement = when(is_positive, col("of_positive")).otherwise(col("of_negative"))
    joined = lookup(
        scored, materialize(placements_by_score), [*by, "prediction"], "inner"
    )
    return joined.select(
        *by, "entity_id", is_positive.alias("is_positive"), placement.alias("points")
    )


def _auc_from_placements(field: str) -> Column:
    return safe_ratio(f"positives.{field}.mean", 2 * col("negatives.n"))


def _standard_error(field: str) -> Column:
    def variance_of_mean(class_col: str, other_col: str) -> Column:
        return safe_ratio(
            f"{class_col}.{field}.variance",
            col(f"{class_col}.n") * F.pow(2 * col(f"{other_col}.n"), 2),
        )

    return sqrt(
        variance_of_mean("positives", "negatives")
        + variance_of_mean("negatives", "positives")
    )
