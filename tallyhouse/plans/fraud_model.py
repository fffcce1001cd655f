"""The deployable fraud model: a class-balanced random forest bundled with its label encoding."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.models.preparation import TrainingRows
from tallyhouse.models.trees import (
    DEFAULT_FOREST,
    ForestModel,
    ForestSettings,
    fit_forest_classifier,
    load_forest,
)
from tallyhouse.operators.encoding import CODEBOOK_SCHEMA, Codebook, fit_label_encoding
from tallyhouse.plans.fraud_rows import (
    FRAUD_CATEGORIES,
    FRAUD_FEATURES,
    encode_transactions,
)
from tallyhouse.sources.filesystem import literal_path


@dataclass(frozen=True)
class FraudModel:
    """The classifier and codebook needed to score transactions with the same preprocessing as in training."""

    forest: ForestModel
    codebook: Codebook

    @classmethod
    def fit(
        cls, enriched_df: DataFrame, settings: ForestSettings = DEFAULT_FOREST
    ) -> "FraudModel":
        """Fit the label encoding on all enriched transactions and the forest on the labelled ones."""
        codebook = fit_label_encoding(enriched_df, FRAUD_CATEGORIES)
        labelled_df = encode_transactions(
            enriched_df.dropna(subset="is_fraud"), codebook
        )
        training_rows = TrainingRows(
            labelled_df, "row_no", FRAUD_FEATURES, col("copies")
        ).balanced("is_fraud")
        return cls(fit_forest_classifier(training_rows, "is_fraud", settings), codebook)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FraudModel":
        codebook_df = spark.read.schema(CODEBOOK_SCHEMA).parquet(
            literal_path(f"{folder}/codes")
        )
        return cls(load_forest(spark, f"{folder}/forest"), Codebook(codebook_df))

    def save(self, folder: str) -> None:
        self.forest.save(f"{folder}/forest")
        self.codebook.entries.write.parquet(f"{folder}/codes")

    def predict(self, enriched_df: DataFrame, output_column: str) -> DataFrame:
        """Add features and the fraud probability to enriched transactions. Unseen categories are encoded as -1."""
        return self.forest.predict(
            encode_transactions(enriched_df, self.codebook), output_column
        )
