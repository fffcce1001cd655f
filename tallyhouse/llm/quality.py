"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. The difference in
compressed size, per byte of text, is converted to a probability by Platt scaling on held-out labelled
texts. Highly repetitive text compresses equally well with either dictionary, so the compression
ratio is also used as a calibration feature. Scoring takes a single pass
with no shuffle.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from tallyhouse.frames import cached
from tallyhouse.llm.rows import bounded_sample, named, sanitized_text
from tallyhouse.llm.workers import batch_udf

_LOG = logging.getLogger(__name__)

# Build dictionaries from 200-byte segments, scored by their 8-byte substrings. Fixing both skips the
# parameter search, so no blocks need to be held out for testing.
_DICTIONARY_TRAINING_PARAMS = {"k": 200, "d": 8, "split_point": 1.0}
# Text length at which the features get half weight; shorter texts score close to the class prior.
_HALF_CONFIDENCE_BYTES = 256
_N_TERMS = 4
_RIDGE_PENALTY = 1e-2
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class CompressionSettings:
    """Training settings for the classifier.

    At most ``max_labelled_rows`` labelled documents are used, without truncation. Half of them train
    the dictionaries, in one task per class, so lower the limit if texts are very long. The rest are used
    for calibration. Texts are compressed in blocks of ``block_bytes``, since a long text would otherwise
    match its own earlier content instead of the dictionary.
    """

    max_labelled_rows: int = 10_000
    dictionary_bytes: int = 65_536
    block_bytes: int = 1024
    level: int = 3
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """Two trained dictionaries and their calibration weights. See ``fit_quality_classifier``."""

    dictionaries: "_Dictionaries"
    weights: np.ndarray

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``score`` column with the probability that the text is good.

        The score depends only on the full text, so duplicates score the same. Null text is treated as
        empty and scores close to the class prior. Empty input returns an empty DataFrame.
        """
        return docs.withColumn("score", self._probability(text_column))

    def keep_good(
        self, docs: DataFrame, min_score: float, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``, leaving their columns unchanged."""
        return docs.where(self._probability(text_column) >= min_score)

    def _probability(self, text_column: str) -> Column:
        dictionaries = self.dictionaries
        weights = self.weights

        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(_sigmoid(dictionaries.evidence(texts) @ weights))

        return batch_udf(quality_score, "double")(
            sanitized_text(text_column).cast("binary")
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: CompressionSettings = CompressionSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityClassifier:
    """Fit on a bounded sample of the documents that ``labels`` marks as 1 (good) or 0 (bad).

    Null ids, null labels and ids with conflicting labels are ignored. Duplicate rows and texts
    count once. With fewer than two classes, every text scores the smoothed class prior.
    """
    texts = docs.select(
        named(id_column).alias("id"),
        sanitized_text(text_column).cast("binary").alias("text"),
    )
    mean_labels = labels.groupBy(named(id_column).alias("id")).agg(
        avg(named(label_column).cast("int")).alias("label")
    )
    valid_labels = mean_labels.where(col("label").isin(0, 1)).join(
        texts.select("id").distinct(), "id", "left_semi"
    )
    sampled_labels = broadcast(
        bounded_sample(valid_labels, settings.max_labelled_rows, settings.seed)
    )
    sample = (
        texts.join(sampled_labels, "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .drop("id")
        .distinct()
    )

    with cached(sample):
        is_calibration = pmod(xxhash64(lit(settings.seed), "text"), lit(2)) == 0
        dictionaries = _build_dictionaries(sample.where(~is_calibration), settings)

        def extract_features(batch: pa.Array) -> pa.Array:
            return pa.array(list(dictionaries.evidence(batch)), pa.list_(pa.float64()))

        calibration_set = sample.where(is_calibration).select(
            batch_udf(extract_features, "array<double>")("text"), "label"
        )
        rows = sorted(calibration_set.collect())
    features = np.array([row[0] for row in rows]).reshape(-1, _N_TERMS)
    return QualityClassifier(
        dictionaries,
        _fit_platt_weights(features, np.array([row[1] == 1 for row in rows], bool)),
    )


@dataclass(frozen=True)
class _Dictionaries:
    bad: bytes
    good: bytes
    settings: CompressionSettings

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's features: bias, length weight, and the weighted savings per byte and compression ratio."""
        bad = self._compressor(self.bad)
        good = self._compressor(self.good)
        features = np.ones((len(texts), _N_TERMS))
        for row, scalar in zip(features, texts, strict=True):
            text = scalar.as_py()
            blocks = _split_into_blocks(text, self.settings)
            bad_size, good_size = (
                sum(map(len, map(compressor.compress, blocks)))
                for compressor in (bad, good)
            )
            row[1:] = len(text), bad_size - good_size, min(bad_size, good_size)
        features[:, 1:] /= features[:, 1:2] + _HALF_CONFIDENCE_BYTES
        return features

    def _compressor(self, dictionary: bytes) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(
            level=self.settings.level,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
            write_content_size=False,
        )


def _build_dictionaries(
    sample: DataFrame, settings: CompressionSettings
) -> _Dictionaries:
    def train_class(rows: pa.Table) -> pa.Table:
        blocks = [
            block
            for text in rows["text"]
            for block in _split_into_blocks(text.as_py(), settings)
        ]
        dictionary, error = _train_dictionary(
            sorted(blocks, key=xxh3_64_intdigest), settings
        )
        return pa.table(
            {"label": rows["label"][:1], "dictionary": [dictionary], "refusal": [error]}
        )

    trained = sample.groupBy("label").applyInArrow(
        train_class, "label double, dictionary binary, refusal string"
    )
    dictionaries = [b"", b""]
    for label, dictionary, error in trained.collect():
        dictionaries[int(label)] = bytes(dictionary)
        if error:
            _LOG.warning(
                "Label %d has too little text to train on (%s), so it serves as it is",
                label,
                error,
            )
    return _Dictionaries(*dictionaries, settings)


def _split_into_blocks(text: bytes, settings: CompressionSettings) -> list[bytes]:
    return [
        text[start : start + settings.block_bytes]
        for start in range(0, len(text), settings.block_bytes)
    ]


def _train_dictionary(
    blocks: list[bytes], settings: CompressionSettings
) -> tuple[bytes, str]:
    """Return a dictionary and any error message. If training fails, fall back to the raw blocks if they fit."""
    try:
        trained = zstandard.train_dictionary(
            settings.dictionary_bytes,
            blocks,
            level=settings.level,
            **_DICTIONARY_TRAINING_PARAMS,
        )
        return trained.as_bytes(), ""
    except zstandard.ZstdError as error:
        if sum(map(len, blocks)) > settings.dictionary_bytes:
            raise
        return b"".join(blocks), str(error)


def _fit_platt_weights(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to Platt's smoothed targets, fixing the intercept at the smoothed prior log odds."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    intercept = np.log((n_good + 1) / (n_bad + 1))
    scale = np.sqrt((features[:, 1:] ** 2).sum(axis=0) / max(len(features), 1)) + 1e-12
    inputs = features[:, 1:] / scale
    weights = np.zeros(len(scale))
    for _ in range(_NEWTON_STEPS):
        fitted = _sigmoid(intercept + inputs @ weights)
        hessian = (inputs.T * fitted * (1 - fitted)) @ inputs + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (fitted - targets) + _RIDGE_PENALTY * weights
        )
        weights -= step / max(1.0, np.abs(step).max())
    return np.append(intercept, weights / scale)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))
