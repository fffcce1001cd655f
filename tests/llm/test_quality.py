import random

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh3_64_intdigest

from tallyhouse.frames import create_local_df
from tallyhouse.llm.quality import CompressionSettings, fit_quality_classifier
from tests.brute_force import sigmoid
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
    random_words,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def text_of(n):
    # Synthetic data: every fourth text is low quality (uppercase with exclamation marks).
    n_words = random.Random(n).randint(20, 400)
    return (
        random_text(n, n_words)
        if n % 4
        else "!! ".join(random_words(n, n_words)).upper()
    )


def scores(classifier, docs):
    return {row.doc_id: row.score for row in classifier.score(docs).collect()}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(n, text_of(n)) for n in range(400)])


@pytest.fixture(scope="module")
def labels(spark):
    return create_local_df(
        spark, [(n, int(n % 4 > 0)) for n in range(300)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(docs, labels):
    return fit_quality_classifier(docs, labels)


def test_classifies_held_out_texts(classifier, docs):
    filtered_df = classifier.keep_good(docs.where("doc_id >= 300"), 0.5)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(300, 400) if n % 4
    ]


def test_scores_are_calibrated_to_noisy_labels(spark, docs):
    noisy_labels = create_local_df(
        spark,
        [(n, int((n % 4 > 0) != (n % 5 == 0))) for n in range(400)],
        LABELS_SCHEMA,
    )
    actual = scores(
        fit_quality_classifier(
            docs, noisy_labels, CompressionSettings(max_labelled_rows=380)
        ),
        docs,
    )
    assert np.mean([score for n, score in actual.items() if n % 4]) == pytest.approx(
        0.8, abs=0.15
    )
    assert np.mean(
        [score for n, score in actual.items() if n % 4 == 0]
    ) == pytest.approx(0.2, abs=0.25)


def test_rejects_repetitive_text_with_high_quality_vocabulary(spark):
    # Synthetic data: every eighth text repeats a few words from the vocabulary of the high-quality texts.
    texts = [
        (
            text_of(n)
            if n % 8
            else "".join(f"{word} " * 25 for word in random_words(n, 10))
        )
        for n in range(400)
    ]
    docs = documents(spark, enumerate(texts))
    classifier = fit_quality_classifier(
        docs,
        create_local_df(
            spark, [(n, int(n % 4 > 0)) for n in range(300)], LABELS_SCHEMA
        ),
    )
    filtered_df = classifier.keep_good(docs.where("doc_id >= 300"), 0.3)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(300, 400) if n % 4
    ]


def test_long_texts_are_scored_without_truncation(spark, classifier):
    low_quality_text = "".join(text_of(n) for n in range(400, 1200, 4))
    actual = scores(
        classifier,
        documents(
            spark,
            [
                (0, random_text(0, 2000) + low_quality_text),
                (1, text_of(400) + random_text(0, 50_000)),
            ],
        ),
    )
    assert actual[0] < 0.1 < 0.9 < actual[1]


def test_scores_edge_case_rows(spark, classifier):
    rows = [(1, None), (2, ""), (None, text_of(1)), (3, text_of(1)), (3, text_of(1))]
    scored_rows = classifier.score(
        with_clashing_columns(documents(spark, rows), "score")
    ).collect()
    text_scores = {(row.text or "", row.score) for row in scored_rows}
    assert (
        len(scored_rows) == 5
        and len(text_scores) == 2
        and dict(text_scores)[""] == pytest.approx(0.75, abs=0.1)
    )
    assert_clashing_columns_preserved(scored_rows)


def test_fit_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, classifier, docs, labels
):
    invalid_labels = create_local_df(
        spark, [(None, 0), (301, None), (302, 0), (302, 1), (9999, 0)], LABELS_SCHEMA
    )
    refit_classifier = fit_quality_classifier(
        with_clashing_columns(docs.union(docs).repartition(5)),
        labels.union(labels).union(invalid_labels),
    )
    assert scores(refit_classifier, docs) == scores(classifier, docs)


@pytest.mark.parametrize(
    ("condition", "low", "high"),
    [("false", 0.5, 0.5), ("quality = 1", 0.95, 1), ("quality = 0", 0, 0.1)],
)
def test_scores_are_constant_when_a_class_is_missing(
    docs, labels, condition, low, high
):
    actual = list(
        scores(fit_quality_classifier(docs, labels.where(condition)), docs).values()
    )
    assert low <= min(actual) <= high and np.ptp(actual) < 1e-9


def test_scores_match_reference_compression_and_logistic_regression(spark):
    texts = [
        text_of(n) if n % 7 else "".join(map(text_of, range(n, 200, 4)))
        for n in range(90)
    ]
    is_good = np.array([(n % 4 > 0) != (n % 9 == 0) for n in range(90)])
    docs = documents(spark, enumerate(texts))
    is_calibration = (
        np.array(sorted(docs.select("doc_id", xxhash64(lit(0), "text")).collect()))[
            :, 1
        ]
        % 2
        == 0
    )
    blocks = [
        [
            text.encode()[start : start + 1024]
            for start in range(0, len(text.encode()), 1024)
        ]
        for text in texts
    ]
    assert max(len(blocks[n]) for n in np.flatnonzero(~is_calibration)) > 40

    def compute_compressed_sizes(is_sample):
        samples = sorted(
            (block for n in np.flatnonzero(is_sample) for block in blocks[n]),
            key=xxh3_64_intdigest,
        )
        zstd_dict = zstandard.train_dictionary(
            65_536, samples, level=3, k=200, d=8, split_point=1.0
        )
        compressor = zstandard.ZstdCompressor(
            3, zstd_dict, write_dict_id=False, write_content_size=False
        )
        return np.array(
            [
                sum(len(compressor.compress(block)) for block in doc_blocks)
                for doc_blocks in blocks
            ]
        )

    bad_dict_sizes, good_dict_sizes = (
        compute_compressed_sizes(~is_calibration & (is_good == label))
        for label in (False, True)
    )
    sizes = np.array([len(text.encode()) for text in texts])
    features = np.column_stack(
        [
            sizes,
            bad_dict_sizes - good_dict_sizes,
            np.minimum(bad_dict_sizes, good_dict_sizes),
        ]
    ) / (sizes[:, None] + 256)
    features /= np.sqrt((features[is_calibration] ** 2).mean(axis=0))
    x_calibration = features[is_calibration]
    n_good = is_good[is_calibration].sum()
    n_bad = (~is_good[is_calibration]).sum()
    targets = np.where(
        is_good[is_calibration], (n_good + 1) / (n_good + 2), 1 / (n_bad + 2)
    )
    prior_logit = np.log((n_good + 1) / (n_bad + 1))
    weights = np.zeros(3)
    for _ in range(5000):
        gradient = (
            sigmoid(prior_logit + x_calibration @ weights) - targets
        ) @ x_calibration + weights / 100
        weights -= np.linalg.solve(
            x_calibration.T @ x_calibration / 4 + np.eye(3) / 100, gradient
        )

    actual = scores(
        fit_quality_classifier(
            docs, create_local_df(spark, enumerate(map(int, is_good)), LABELS_SCHEMA)
        ),
        docs,
    )
    assert [actual[n] for n in range(90)] == pytest.approx(
        sigmoid(prior_logit + features @ weights), abs=1e-7
    )


def test_logs_when_a_class_has_too_little_text(docs, labels, caplog):
    fit_quality_classifier(
        docs, labels.where("quality = 1 OR doc_id IN (4, 8, 28, 32)")
    )
    assert "Label 0 has too little text" in caplog.text
