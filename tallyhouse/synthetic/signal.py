"""Synthetic features and targets with a known, tunable amount of signal.

The few parameters shared by all rows are sampled once from the seed and embedded in the plan as literals.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, transform, when

from tallyhouse.functions.draws import Draws


@dataclass(frozen=True)
class ClassSignal:
    """Parameters for classification data made of Gaussian clusters at the vertices of a hypercube.

    A larger ``separation`` makes the classes easier to distinguish. ``redraw_rate`` is the fraction of
    labels replaced by a uniformly random class; this label noise caps the accuracy of any model.
    """

    n_features: int
    n_informative: int
    class_shares: Sequence[float] = (0.5, 0.5)
    separation: float = 1.0
    redraw_rate: float = 0.03
    clusters_per_class: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.n_informative <= self.n_features:
            raise ValueError("n_informative must lie between 1 and n_features.")
        if self.n_clusters > 2**self.n_informative:
            raise ValueError(
                f"{self.n_informative} informative features have no {self.n_clusters} corners."
            )

    @property
    def n_clusters(self) -> int:
        return len(self.class_shares) * self.clusters_per_class


@dataclass(frozen=True)
class LinearSignal:
    """Parameters for regression data: a target linear in some standard normal features, plus Gaussian ``noise``."""

    n_features: int
    n_informative: int
    noise: float
    max_coefficient: float = 100.0


def with_class_signal(df: DataFrame, draws: Draws, signal: ClassSignal) -> DataFrame:
    """Add features ``x0``, ``x1``, ..., the row's ``cluster_no`` and its ``label``.

    The informative features come first; the rest are fixed linear combinations of them.
    """
    rng = np.random.default_rng(draws.seed)
    n_dims = signal.n_informative
    n_classes = len(signal.class_shares)
    centroids = (
        _sample_hypercube_vertices(rng, signal.n_clusters, n_dims) * signal.separation
    )
    linear_maps = rng.uniform(-1, 1, (signal.n_clusters, n_dims, n_dims))
    mixing_matrix = rng.uniform(-1, 1, (signal.n_features - n_dims, n_dims))

    cluster_weights = list(signal.class_shares) * signal.clusters_per_class
    cluster = draws["cluster"].choice(range(signal.n_clusters), cluster_weights)
    normals = {f"_z{i}": draws["normal"][i].normal() for i in range(n_dims)}
    # Apply the cluster's affine transform to the normals; the last column of each matrix is the centroid.
    # Inlining this for every cluster would generate a method too large for the JVM to compile.
    matrices = lit(
        np.concatenate([linear_maps, centroids[:, :, None]], axis=2).tolist()
    )
    point = transform(
        matrices[col("cluster_no")], lambda row: _dot(normals, row) + row[n_dims]
    )
    informative = {f"x{j}": col("_point")[j] for j in range(n_dims)}
    redundant = {
        f"x{n_dims + j}": _dot(informative, weights)
        for j, weights in enumerate(mixing_matrix.tolist())
    }
    is_resampled = draws["redraw"].chance(signal.redraw_rate)
    label = when(is_resampled, draws["label"].index(n_classes)).otherwise(
        col("cluster_no") % n_classes
    )
    return (
        df.withColumns({"cluster_no": cluster, **normals})
        .withColumn("_point", point)
        .withColumns(informative)
        .withColumns(redundant)
        .select(
            *df.columns,
            *informative,
            *redundant,
            "cluster_no",
            label.cast("int").alias("label"),
        )
    )


def with_linear_signal(df: DataFrame, draws: Draws, signal: LinearSignal) -> DataFrame:
    """Add features ``x0``, ``x1``, ..., their noise-free linear combination ``signal``, and the noisy ``target``."""
    rng = np.random.default_rng(draws.seed)
    features = {f"x{i}": draws["normal"][i].normal() for i in range(signal.n_features)}
    informative = rng.choice(
        list(features), signal.n_informative, replace=False
    ).tolist()
    coefficients = rng.uniform(0, signal.max_coefficient, signal.n_informative).tolist()
    return (
        df.withColumns(features)
        .withColumn("signal", _dot(informative, coefficients))
        .withColumn(
            "target", col("signal") + draws["noise"].normal(deviation=signal.noise)
        )
    )


def _sample_hypercube_vertices(
    rng: np.random.Generator, n_vertices: int, n_dims: int
) -> np.ndarray:
    vertices: dict[tuple, None] = {}
    while len(vertices) < n_vertices:
        vertices[tuple(rng.choice([-1.0, 1.0], n_dims))] = None
    return np.array(list(vertices))


def _dot(columns: Iterable[str], coefficients: Sequence[float] | Column) -> Column:
    return sum(
        (col(name) * coefficients[i] for i, name in enumerate(columns)), lit(0.0)
    )
