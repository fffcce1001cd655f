"""Order MinHash sketches of word shingles, and the banded alignment that verifies their matches.

The sketch follows Marçais, DeBlasio, Pandey and Kingsford (2019). The alignment uses the
furthest-reaching diagonals of Myers (1986). ``llm.near_duplicates`` runs both over a corpus.
"""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_CELLS = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity measure and LSH parameters for near-duplicate detection.

    The similarity of two texts is the fraction of matching positions in the optimal alignment of
    their shingles: ``matches / (n + m - matches)``. It equals the Jaccard index if the shared
    shingles appear in the same order, and is lower otherwise. Texts with similarity ``s`` collide
    in a band with a probability of about ``s ** samples_per_band`` or more, so the defaults miss
    three in 100,000 pairs at the threshold, and far fewer above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples_per_band: int = 4
    bands: int = 20
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.samples_per_band, self.bands) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and all counts at least 1"
            )

    def needed_matches(self, n_left, n_right):
        """Return how many shingles must align to meet the threshold. Shingle counts may be numbers or columns."""
        return (n_left + n_right) * (self.threshold / (1 + self.threshold)) - 1e-7

    def shingles(self, text: str) -> np.ndarray:
        """Hash all lowercased word n-grams, in order. A text with too few words yields a single shingle."""
        words = text.lower().split()
        word_hashes = np.zeros(max(len(words), self.shingle_words), np.uint64)
        word_hashes[: len(words)] = np.fromiter(
            map(xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingle_hashes = np.zeros(len(word_hashes) - self.shingle_words + 1, np.uint64)
        for offset in range(self.shingle_words):
            shingle_hashes = (
                shingle_hashes * _ODD_MULTIPLIER
                + word_hashes[offset : offset + len(shingle_hashes)]
            )
        return shingle_hashes

    def sketch(self, kmers: np.ndarray) -> np.ndarray:
        """Compute one LSH key per band by combining, in text order, the k-mers with that band's lowest hashes."""
        seeds = _mix_hash(
            np.arange(1, self.bands + 1, dtype=np.uint64) + np.uint64(self.seed << 32)
        )
        n_samples = min(self.samples_per_band, len(kmers))
        batch_size = max(1, _MAX_CELLS // len(kmers))
        positions = [
            _min_hash_positions(kmers, seeds[i : i + batch_size], n_samples)
            for i in range(0, self.bands, batch_size)
        ]
        keys = seeds
        for sample in kmers[np.sort(np.concatenate(positions), axis=1)].T:
            keys = keys * _ODD_MULTIPLIER + sample
        return keys.view(np.int64)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        min_matches = int(np.ceil(self.needed_matches(len(left), len(right))))
        shared_kmers = np.intersect1d(
            label_occurrences(left), label_occurrences(right), assume_unique=True
        )
        if len(shared_kmers) < min_matches:
            return False
        # Shingles found on only one side are gaps in any alignment. Drop them to narrow the band.
        left, right = left[_is_in(left, right)], right[_is_in(right, left)]
        return aligns_within(left, right, len(left) + len(right) - 2 * min_matches)


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Convert shingles to unique k-mers by hashing each one with its number of previous occurrences."""
    ordered = np.sort(shingles)
    if not (ordered[1:] == ordered[:-1]).any():
        return _mix_hash(shingles)
    prior_counts = np.empty_like(shingles)
    prior_counts[np.argsort(shingles, kind="stable")] = np.arange(
        len(ordered)
    ) - np.searchsorted(ordered, ordered)
    return _mix_hash(shingles + _mix_hash(prior_counts))


def aligns_within(left: np.ndarray, right: np.ndarray, max_gaps: int) -> bool:
    """Return whether at most ``max_gaps`` insertions and deletions turn one sequence into the other.

    Diagonal ``d`` pairs ``left[i]`` with ``right[i - d]``. Each additional gap advances only the band
    of diagonals that can still reach the end, so memory is linear in the band width.
    """
    end_diagonal = len(left) - len(right)
    if abs(end_diagonal) > max_gaps:
        return False
    diagonals = np.zeros(1, np.int64)
    frontier = np.zeros(1, np.int64)
    for gap_budget in range(max_gaps - (max_gaps - end_diagonal) % 2, -1, -1):
        in_band = (
            (np.abs(diagonals - end_diagonal) <= gap_budget)
            & (diagonals <= len(left))
            & (diagonals >= -len(right))
        )
        diagonals = diagonals[in_band]
        frontier = _follow_matches(left, right, diagonals, frontier[in_band])
        unaligned = len(left) + len(right) + diagonals - 2 * frontier
        if unaligned.min() <= gap_budget:
            return True
        diagonals = np.append(diagonals - 1, diagonals[-1] + 1)
        frontier = np.maximum(np.append(frontier, 0), np.append(0, frontier + 1))
    return False


def _follow_matches(
    left: np.ndarray, right: np.ndarray, diagonals: np.ndarray, frontier: np.ndarray
) -> np.ndarray:
    """Advance along each diagonal to its next mismatch, increasing the stride while it keeps matching."""
    ends = np.minimum(len(left), len(right) + diagonals)
    frontier, active, stride = np.minimum(frontier, ends), np.arange(len(frontier)), 1
    while len(active) and len(left) and len(right):
        positions = frontier[active, None] + np.arange(stride)
        is_match = left.take(positions, mode="clip") == right.take(
            positions - diagonals[active, None], mode="clip"
        )
        n_matches = np.logical_and.accumulate(
            is_match & (positions < ends[active, None]), axis=1
        ).sum(axis=1)
        frontier[active] += n_matches
        active = active[n_matches == stride]
        stride = min(stride * 16, _MAX_CELLS // (len(active) + 1) + 1)
    return frontier


def _is_in(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    ordered = np.sort(lookup_values)
    return ordered.take(np.searchsorted(ordered, values), mode="clip") == values


def _min_hash_positions(
    kmers: np.ndarray, seeds: np.ndarray, n_samples: int
) -> np.ndarray:
    hashes = (seeds | np.uint64(1))[:, None] * kmers
    rows = np.arange(len(seeds))
    positions = np.empty((len(seeds), n_samples), np.int64)
    for sample in range(n_samples):
        positions[:, sample] = min_positions = hashes.argmin(axis=1)
        hashes[rows, min_positions] = 2**64 - 1
    return positions


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))
