"""Tests that the pipeline's output matches its manifest even when shuffle data is lost mid-run."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from threading import Event

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def manifest(spark, tiny_dir):
    return corpus_pipeline.run(spark, tiny_dir).collect()


def lose_shuffle_outputs(spark, finished):
    """Simulate the loss of the only worker during every third job and return the number of losses."""
    sc = spark.sparkContext
    n_losses = 0
    next_job_id = 0
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()
    while not finished.wait(0.02):
        job_id = max(sc.statusTracker().getActiveJobsIds(), default=-1)
        if job_id >= next_job_id:
            scheduler.workerRemoved("worker", host, "lost in a test")
            n_losses, next_job_id = n_losses + 1, job_id + 3
    return n_losses


def test_sequences_match_manifest_after_shuffle_data_loss(spark, tiny_dir, manifest):
    finished = Event()
    with ThreadPoolExecutor(1) as pool:
        losses_future = pool.submit(lose_shuffle_outputs, spark, finished)
        try:
            sequences = corpus_pipeline.sequences(spark, tiny_dir).collect()
        finally:
            finished.set()
    assert losses_future.result() > 0

    pieces = Counter(
        (row.sequence_id, start, end - start)
        for row in sequences
        for start, end in piece_bounds(row)
    )
    assert pieces == Counter(
        (row.sequence_id, row.offset, row.length) for row in manifest
    )
    assert {row.sequence_id: row.position for row in sequences} == {
        row.sequence_id: row.position for row in manifest
    }
    checksums = [
        zlib.crc32(row.token_ids[4 * start : 4 * end])
        for row in sequences
        for start, end in piece_bounds(row)
    ]
    assert Counter(checksums) == Counter(row.ids_crc32 for row in manifest)


def piece_bounds(sequence):
    return pairwise([*sequence.offsets, len(sequence.token_ids) // 4])
