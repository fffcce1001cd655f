"""Per-entity history features for skewed event logs, where one entity may account for most of the rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.frames import rows_from
from tallyhouse.functions.numbers import finite_or_null, safe_ratio
from tallyhouse.functions.times import epoch_micros, hours_between
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import order_groups
from tallyhouse.operators.quantiles import group_medians
from tallyhouse.operators.skew import group_hash, hot_shares
from tallyhouse.sources.scratch import materialize


def time_since_previous(
    events: DataFrame, entity: str, time: str, event_id: str
) -> DataFrame:
    """Add ``previous_<event_id>`` and ``hours_since_previous``, ordering each entity's events by time, then ID.

    An event with a null timestamp has no predecessor and is never used as one.
    """
    ordered = order_groups(events, [entity], [time, event_id])
    lagged = ordered.with_previous("_previous", [time, event_id]).rows
    # Null timestamps sort first, so they can only follow other null timestamps.
    previous = when(col("_previous")[time].isNotNull(), col("_previous"))
    return lagged.select(
        *events.columns,
        previous[event_id].alias(f"previous_{event_id}"),
        hours_between(previous[time], time).alias("hours_since_previous"),
    )


def ratio_to_group_median(
    events: DataFrame,
    entity: str,
    column: str,
    event_id: str,
    same_as: DataFrame | None = None,
) -> DataFrame:
    """Add the exact ``median`` of the entity's finite values, and ``ratio_to_median``.

    If given, ``same_as`` is a cheaper-to-read DataFrame of the same events, used to compute the medians.
    """
    source = events if same_as is None else same_as
    medians = materialize(
        group_medians(source, [entity], column, event_id).drop("n_values")
    )
    ratio = safe_ratio(finite_or_null(column), "median").alias("ratio_to_median")
    return lookup(events, medians, entity, keys_like=source).select(
        *events.columns, "median", ratio
    )


def trailing_count(
    events: DataFrame,
    entity: str,
    time: str,
    event_id: str,
    lookback: timedelta,
    output_col: str,
) -> DataFrame:
    """For each event, count the entity's events in the half-open window ``[time - lookback, time)``.

    An event with a null timestamp gets a null count and is excluded from all other counts.
    """
    lookback_micros = lookback // timedelta(microseconds=1)
    df = events.withColumn("_at", epoch_micros(time))
    hot_hashes = list(hot_shares(events, [entity]))
    is_hot = group_hash([entity]).isin(hot_hashes)
    counts = _count_by_window(df.where(~is_hot), entity, lookback_micros, output_col)
    if hot_hashes:
        hot_counts = _count_by_sweep(
            df.where(is_hot), entity, event_id, lookback_micros, output_col
        )
        counts = counts.unionByName(hot_counts)
    return counts.select(
        *events.columns, when(col(time).isNotNull(), col(output_col)).alias(output_col)
    )


def period_change(
    panel: DataFrame, entity: str, period: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_period`` and ``<column>_change``, relative to the entity's previous available period."""
    lagged = (
        order_groups(panel, [entity], [period])
        .with_previous("_previous", [period, *columns])
        .rows
    )
    previous = col("_previous")
    changes = [(col(name) - previous[name]).alias(f"{name}_change") for name in columns]
    return lagged.select(
        *panel.columns, previous[period].alias("previous_period"), *changes
    )


def _count_by_window(
    df: DataFrame, entity: str, lookback_micros: int, output_col: str
) -> DataFrame:
    # Two expanding window frames take one pass each; Spark would recompute a sliding frame for every row.
    window = Window.partitionBy(entity).orderBy("_at")
    n_preceding = count("_at").over(window.rangeBetween(Window.unboundedPreceding, -1))
    n_expired = count("_at").over(
        window.rangeBetween(Window.unboundedPreceding, -lookback_micros - 1)
    )
    return df.withColumn(output_col, n_preceding - n_expired)


def _count_by_sweep(
    df: DataFrame, entity: str, event_id: str, lookback_micros: int, output_col: str
) -> DataFrame:
    """Compute the trailing count as a running total, which can be split across partitions at any point.

    Each event increments the total just after its timestamp and decrements it on leaving the window.
    """
    timestamp, n = col("_at"), col("count")
    counts_by_time = df.dropna(subset="_at").groupBy(entity, "_at").count()
    changes = [
        {"_at": timestamp + 1, "_step": n},
        {"_at": timestamp + lookback_micros + 1, "_step": -n},
    ]
    deltas = materialize(counts_by_time).select(entity, rows_from(changes))
    timeline = df.withColumn("_step", lit(0)).unionByName(
        deltas, allowMissingColumns=True
    )

    is_event = col("_step") == 0
    ordered = order_groups(timeline, [entity], [timestamp, is_event, "_step", event_id])
    totals = ordered.running_totals({output_col: col("_step")}).rows
    return totals.where(is_event).select(*df.columns, output_col)
