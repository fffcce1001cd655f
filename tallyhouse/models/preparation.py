"""Training data preparation: feature scaling, class weights and vector assembly."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

FEATURES = "_features"
LABEL = "_label"
WEIGHT = "_weight"
ESTIMATOR_COLUMNS = {"featuresCol": FEATURES, "labelCol": LABEL, "weightCol": WEIGHT}
NO_TRAINING_ROWS_MESSAGE = "There are no training rows to fit on."


@dataclass(frozen=True)
class Scaler:
    """The mean and population standard deviation of each feature in the training data."""

    centers: Mapping[str, float]
    spreads: Mapping[str, float]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score."""
        return df.withColumns(
            {
                name: (col(name) - mean) / self.spreads[name]
                for name, mean in self.centers.items()
            }
        )


def fit_scaler(train_df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a standard scaler in one scan. A constant feature gets a scale of 1 and maps to exactly 0."""

    def compute_mean_and_stddev(name: str) -> Column:
        value = col(name).cast("double")
        stats = array(avg(value), stddev_pop(value))
        return when(
            F.min(value) == F.max(value), array(F.min(value), lit(1.0))
        ).otherwise(stats)

    means, stddevs = zip(
        *train_df.agg(*map(compute_mean_and_stddev, features)).first(), strict=True
    )
    if None in means:
        raise ValueError(NO_TRAINING_ROWS_MESSAGE)
    return Scaler(
        dict(zip(features, means, strict=True)),
        dict(zip(features, stddevs, strict=True)),
    )


def class_weights(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, the class ``share`` and the class-balancing row ``weight`` for each group and class."""
    group_window = Window.partitionBy(*by)
    n_rows = col("n_rows")
    n_total = F.sum("n_rows").over(group_window)
    counts = df.groupBy(*by, label).agg(count("*").alias("n_rows"))
    return counts.withColumns(
        {
            "share": n_rows / n_total,
            "weight": n_total / (n_rows * count("*").over(group_window)),
        }
    )


@dataclass(frozen=True)
class TrainingRows:
    """Training data with a unique ``key``, finite ``features`` and a per-row ``weight``."""

    rows: DataFrame
    key: str
    features: Sequence[str]
    weight: Column = field(default_factory=lambda: lit(1))

    def where(self, condition: Column) -> "TrainingRows":
        return replace(self, rows=self.rows.where(condition))

    def balanced(self, label: str) -> "TrainingRows":
        """Return a copy reweighted so that positives and negatives have the same total weight.

        The factors are rounded to single precision so that their double-precision sums are exact
        and the fit doesn't depend on task completion order.
        """
        is_positive = col(label) == 1
        totals = dict(self.rows.groupBy(is_positive).agg(F.sum(self.weight)).collect())
        factors = {
            class_value: sum(totals.values()) / (len(totals) * total)
            for class_value, total in totals.items()
        }
        factor = when(is_positive, factors.get(True, 1.0)).otherwise(
            factors.get(False, 1.0)
        )
        return replace(self, weight=factor.cast("float").cast("double") * self.weight)

    def assembler(self) -> VectorAssembler:
        return VectorAssembler(inputCols=list(self.features), outputCol=FEATURES)

    def as_vectors(self, *targets: Column) -> DataFrame:
        """Return the feature vector, weight and ``targets`` of each row."""
        assembled_df = self.assembler().transform(self.rows)
        return assembled_df.select(
            FEATURES, self.weight.cast("double").alias(WEIGHT), *targets
        )


def class_label(label: str) -> Column:
    """Build the label column for a binary classifier. The metadata declares both classes, even if one is absent."""
    binary_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return (col(label) == 1).cast("double").alias(LABEL, metadata=binary_metadata)
