"""Reproducible random splits with exact sizes. ``randomSplit`` guarantees neither."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, when

from tallyhouse.functions.draws import Draws
from tallyhouse.operators.ordering import ordinal_rank
from tallyhouse.operators.random_order import exact_sample_predicates
from tallyhouse.sources.scratch import materialize
from tallyhouse.tasks import EVAL, TEST, TRAIN


def split_rows(
    df: DataFrame, draws: Draws, train_fraction: float, split_column: str = "split"
) -> DataFrame:
    """Assign ``floor(n * train_fraction)`` rows to ``train`` and the rest to ``eval``."""
    return df.withColumn(split_column, _train_eval_column(df, draws, train_fraction))


def split_by_entity(
    df: DataFrame,
    draws: Draws,
    eval_fraction: float = 0.30,
    split_column: str = "split",
) -> DataFrame:
    """Split on the distinct keys of ``draws``, so that all rows of an entity are in the same split."""
    entity_keys_df = materialize(df.select(*draws.key_columns).distinct())
    return df.withColumn(
        split_column, _train_eval_column(entity_keys_df, draws, 1 - eval_fraction)
    )


def split_within_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    draws: Draws,
    eval_fraction: float = 0.30,
    split_column: str = "split",
) -> DataFrame:
    """Assign a train/eval split stratified by ``group_keys``, with exact sizes per group."""
    ranked_df = ordinal_rank(
        df, group_keys, [draws.unit(), *draws.key_columns], "_rank"
    )
    is_train = col("_rank") <= floor(col("_rank_total") * (1 - eval_fraction))
    return ranked_df.withColumn(
        split_column, when(is_train, TRAIN).otherwise(EVAL)
    ).drop("_rank", "_rank_total")


def split_three_way(
    df: DataFrame,
    draws: Draws,
    holdout_fraction: Fraction = Fraction(1, 5),
    split_column: str = "split",
) -> DataFrame:
    """Hold out ``ceil(n * holdout_fraction)`` rows: half (rounded up) for ``test`` and the rest for ``eval``."""

    def get_sample_sizes(n_rows: int) -> list[int]:
        n_holdout = math.ceil(n_rows * holdout_fraction)
        return [(n_holdout + 1) // 2, n_holdout]

    is_test, is_holdout = exact_sample_predicates(df, draws, get_sample_sizes)
    return df.withColumn(
        split_column, when(is_test, TEST).when(is_holdout, EVAL).otherwise(TRAIN)
    )


def build_holdout_tables(
    labels: DataFrame,
    id_columns: Sequence[str],
    target_columns: Sequence[str],
    split_column: str = "split",
) -> dict[str, DataFrame]:
    """Build the tables for holdout evaluation: ``train`` labels, ``eval`` IDs and the ``answer_key``."""
    holdout_df = labels.where(col(split_column) == EVAL)
    return {
        "train": labels.where(col(split_column) == TRAIN).select(
            *id_columns, *target_columns
        ),
        "eval": holdout_df.select(*id_columns),
        "answer_key": holdout_df.select(*id_columns, *target_columns),
    }


def _train_eval_column(df: DataFrame, draws: Draws, train_fraction: float) -> Column:
    [is_train] = exact_sample_predicates(
        df, draws, lambda n_rows: [int(n_rows * train_fraction)]
    )
    return when(is_train, TRAIN).otherwise(EVAL)
