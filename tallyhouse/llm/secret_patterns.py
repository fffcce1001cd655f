"""Patterns for detecting candidate credentials in text. ``llm.secret_scan`` classifies them by ownership."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "rank": pa.int32(),
        "end": pa.int64(),
        "hash": pa.binary(),
        "looks_live": pa.bool_(),
    }
)

_MIN_LIVE_CHARS = 8
_MIN_LIVE_BITS_PER_CHAR = 2.75
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|placeholder|change_?me|redacted|your[_-]|password|12345678|abcdefgh|(.)\1{7}",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class Detector:
    """A regex-based detector for one kind of secret.

    ``pattern`` must be valid in both Python and RE2. The span is the full match. The secret is the
    ``secret`` capture group, or the full match if there is none. It must have at least ``min_chars``
    characters and match every regex in ``needs``. Unless ``always_reported`` is set, a match is
    reported only if the corpus indicates that the secret is in use.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    needs: Sequence[str] = ()
    always_reported: bool = False

    def find(self, text: str) -> Iterator[tuple[tuple[int, int], tuple[int, int]]]:
        """Yield the offsets of each valid match and its secret. Substrings of rejected matches are not retried."""
        pattern = re.compile(self.pattern, re.ASCII)
        group = pattern.groupindex.get("secret", 0)
        for match in pattern.finditer(text):
            if len(match[group]) >= self.min_chars and all(
                re.search(regex, match[group]) for regex in self.needs
            ):
                yield match.span(), match.span(group)


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        min_chars=6,
        always_reported=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", always_reported=True),
    Detector("hex", r"[0-9a-f]{24,}", always_reported=True),
)
DETECTORS = (
    *BASE_DETECTORS,
    # The published prefixes of GitHub, GitLab, Slack, Stripe and Google keys.
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    Detector("bearer", r"\b(?i:bearer) +(?P<secret>[A-Za-z0-9._~+/=-]{20,})"),
    Detector("url", r"://[^\x00-\x20:/@]+:(?P<secret>[^\x00-\x20/@]+)@"),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?P<secret>(?:\r?\n[A-Za-z0-9+/=]+)+)",
        64,
    ),
    Detector(
        "opaque",
        r"[A-Za-z0-9+]{32,}={0,2}",
        needs=("[a-z]", "[A-Z]", "[0-9][A-Za-z]+[0-9]"),
    ),
)


def find_candidates(
    texts: pa.Array, detectors: Sequence[Detector], hash_key: bytes
) -> pa.Array:
    """Return the candidates in each text, with a keyed hash in place of the plaintext secret.

    RE2 prefilters the batch, so Python only processes the few texts that match. Detectors without
    ``always_reported`` skip secrets already found by an earlier detector.
    """
    candidates = [[] for _ in range(len(texts))]
    seen = set()
    for rank, detector in enumerate(detectors):
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, detector.pattern)
        ).tolist():
            text = texts[row_index].as_py()
            for (start, end), (secret_start, secret_end) in detector.find(text):
                if detector.always_reported or (row_index, secret_end) not in seen:
                    secret = text[secret_start:secret_end]
                    digest = blake2b(
                        secret.encode(), digest_size=16, key=hash_key
                    ).digest()
                    candidates[row_index].append(
                        (start, rank, end, digest, looks_live(secret))
                    )
                    seen.add((row_index, secret_end))
    return pa.array(candidates, pa.list_(CANDIDATE_TYPE))


def looks_live(secret: str) -> bool:
    """Return whether a secret looks generated: sufficient length and entropy, a digit, and no placeholder text."""
    if (
        len(secret) < _MIN_LIVE_CHARS
        or not re.search("[0-9]", secret)
        or _PLACEHOLDER.search(secret)
    ):
        return False
    entropy_bits = sum(n * math.log2(len(secret) / n) for n in Counter(secret).values())
    return entropy_bits >= _MIN_LIVE_BITS_PER_CHAR * len(secret)
