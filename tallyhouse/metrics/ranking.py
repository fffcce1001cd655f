"""Top-k ranking and precision-at-k metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, when

from tallyhouse.functions.numbers import as_flag, ratio_or_zero, total
from tallyhouse.operators.ordering import top_k


def cumulative_precision(scored: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return each group's top ``k`` predictions, numbered by ``list_rank`` with ties broken by ``entity_id``.

    ``hits`` is the running count of positives and ``precision`` is the precision at that rank.
    ``hit_precision`` is the running mean of the precision at each positive.
    """
    predictions = scored.select(*by, "entity_id", "prediction", "flag")
    ranked = top_k(
        predictions, by, [desc("prediction"), "entity_id"], k, "list_rank"
    ).dropna(subset="prediction")
    window = (
        Window.partitionBy(*by)
        .orderBy("list_rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_hit = col("flag") == 1
    return (
        ranked.withColumn("hits", count_if(is_hit).over(window))
        .withColumn("precision", col("hits") / col("list_rank"))
        .withColumn(
            "hit_precision",
            ratio_or_zero(F.sum(when(is_hit, col("precision"))).over(window), "hits"),
        )
    )


def precision_at(k: int) -> Column:
    """Aggregate a ranked list into precision at ``k``, using all rows if there are fewer than ``k``."""
    return avg(when(col("list_rank") <= k, as_flag(col("flag") == 1)))


def sum_precision_at_hits() -> Column:
    """Aggregate a ranked list into the sum of the precision at each positive."""
    return total(when(col("flag") == 1, col("precision")))
