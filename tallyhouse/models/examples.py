"""Labeled feature rows with their train/eval split assignment."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.models.preparation import TrainingRows, fit_scaler
from tallyhouse.operators.joins import repeat_rows
from tallyhouse.sources.scratch import materialize
from tallyhouse.tasks import EVAL, TRAIN, Task


@dataclass(frozen=True)
class Examples:
    """A dataset with ``entity_id``, ``split``, the ``flag`` label, an optional ``amount``, and feature columns.

    ``key`` uniquely identifies a row. ``copies`` optionally names a column counting the identical rows each represents.
    """

    rows: DataFrame
    features: Sequence[str]
    key: str = "entity_id"
    copies: str | None = None

    @property
    def train(self) -> TrainingRows:
        weight = col(self.copies) if self.copies else lit(1)
        return TrainingRows(
            self.rows.where(col("split") == TRAIN), self.key, self.features, weight
        )

    @property
    def held_out(self) -> DataFrame:
        return self.rows.where(col("split") == EVAL)

    def one_by_one(self, df: DataFrame) -> DataFrame:
        """Repeat each row of ``df`` by its ``copies`` count, if that column is configured."""
        return repeat_rows(df, col(self.copies)) if self.copies else df

    def standardized(self, unless_untrained: bool = False) -> "Examples":
        """Return the examples with features scaled by the training mean and standard deviation.

        An empty training split raises an error, or returns the examples unchanged if ``unless_untrained`` is set.
        """
        if unless_untrained and self.train.rows.isEmpty():
            return self
        return replace(
            self,
            rows=fit_scaler(self.one_by_one(self.train.rows), self.features).apply(
                self.rows
            ),
        )


def attach_labels(features_df: DataFrame, outcomes: DataFrame, task: Task) -> Examples:
    """Join labels to a table with one row per entity, dropping entities with no outcome for the task."""
    entities = features_df.withColumnRenamed(task.id_column, "entity_id")
    labels = outcomes.where(
        (col("task") == task.name) & col("split").isin(TRAIN, EVAL)
    ).drop("task")
    return Examples(
        materialize(entities.join(labels, "entity_id")),
        entities.drop("entity_id").columns,
    )
