"""Balance minority and majority classes with SMOTE (Chawla, Bowyer, Hall and Kegelmeyer, 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, size, struct

from tallyhouse.frames import union_all
from tallyhouse.functions.draws import Draws
from tallyhouse.models.preparation import fit_scaler
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.neighbours import with_nearest
from tallyhouse.operators.random_order import exact_sample_predicates


def rebalance(
    df: DataFrame,
    draws: Draws,
    features: Sequence[str],
    label: str,
    samples_per_row: int = 2,
    n_neighbours: int = 5,
) -> DataFrame:
    """Add ``samples_per_row`` synthetic rows for each class 1 row, and randomly undersample class 0 to match.

    A synthetic row is interpolated at a uniform random fraction ``gap`` between its parent and one of the
    parent's nearest same-class neighbours, ``neighbour_<key>``. Distances use features scaled by their standard
    deviation over all rows. Synthetic rows keep the parent's key and have a ``sample_no`` starting at 1;
    original rows have 0. The key of ``draws`` must be a single unique integer column, and features must be finite.
    """
    [key], minority_df, majority_df = (
        draws.key_columns,
        df.where(col(label) == 1),
        df.where(col(label) == 0),
    )
    neighbour_key = f"neighbour_{key}"
    n_minority = minority_df.count()
    target_size = n_minority * (1 + samples_per_row) if n_minority > 1 else n_minority
    [is_sampled] = exact_sample_predicates(
        majority_df, draws["undersample"], lambda n_rows: [target_size]
    )
    metadata_cols = {
        "sample_no": lit(0),
        neighbour_key: lit(None).cast("long"),
        "gap": lit(None).cast("double"),
    }
    parts = [
        minority_df.union(majority_df.where(is_sampled)).withColumns(metadata_cols)
    ]

    if n_minority > 1 and samples_per_row:
        scaled = [
            col(name) / stddev
            for name, stddev in fit_scaler(df, features).spreads.items()
        ]
        sample_no = explode(sequence(lit(1), lit(samples_per_row)))
        draws = draws.per("sample_no")
        sampled_neighbour = col("_nearest")[
            draws["neighbour"].index(size("_nearest")).cast("int")
        ]
        parents = with_nearest(
            minority_df, key, scaled, n_neighbours, "_nearest"
        ).withColumn("sample_no", sample_no)
        neighbours = minority_df.select(
            col(key).alias(neighbour_key), struct(*features).alias("_end")
        )
        pairs = lookup(
            parents.withColumns(
                {neighbour_key: sampled_neighbour, "gap": draws["gap"].unit()}
            ),
            neighbours,
            neighbour_key,
        )
        parts.append(
            pairs.withColumns(
                {c: col(c) + col("gap") * (col("_end")[c] - col(c)) for c in features}
            )
        )
    return union_all(
        part.select(key, *metadata_cols, *features, label) for part in parts
    )
