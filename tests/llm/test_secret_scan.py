"""Tests for secret scanning against reference regexes and set-based counts. All credentials are synthetic."""

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.frames import create_local_df
from tallyhouse.llm.personal_data import redact
from tallyhouse.llm.queries import exposed_secrets
from tallyhouse.llm.secret_patterns import BASE_DETECTORS, find_candidates, looks_live
from tallyhouse.llm.secret_scan import OwnershipThresholds, scan_secrets
from tests.llm.support import (
    assert_clashing_columns_preserved,
    read_corpus_rows,
    random_text,
    with_clashing_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, project STRING, account STRING"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "\N{LATIN SMALL LETTER LONG S}ecret",
    "=",
    ":",
    " ",
    "'",
    '"',
    "\n",
    "é",
]
FRAGMENTS += ["AKIA", "Z9Z9Z9Z9", "0a1b2c3d4e5f", "abc", "\N{GRINNING FACE}"]


def reference_base_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def random_secret(seed, length=36):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits * 2, k=length)
    )


def run_secret_scan(spark, rows, **options):
    docs = with_clashing_columns(
        create_local_df(spark, rows, SCHEMA).repartition(3), "spans", "owner", "found"
    )
    return scan_secrets(docs, "project", "account", **options)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    [candidates] = find_candidates(pa.array([text]), BASE_DETECTORS, b"").to_pylist()
    sorted_spans = sorted(
        (span["start"], span["rank"], span["end"]) for span in candidates
    )
    assert [
        (BASE_DETECTORS[rank].kind, start, end) for start, rank, end in sorted_spans
    ] == reference_base_spans(text)


def test_rejected_match_is_not_rescanned():
    assert find_candidates(
        pa.array(["token:token:abcdefgh"]), BASE_DETECTORS, b""
    ).to_pylist() == [[]]


def test_looks_live_rejects_placeholders():
    assert looks_live(random_secret(0)) and looks_live(
        hashlib.sha1(b"made up").hexdigest()
    )
    assert not any(
        map(
            looks_live,
            [
                "hunter2",
                "YOUR_TOKEN_1",
                "sk_0xxxxxxxxxx9fq",
                "a1a1a1a1a1a1",
                "os.environ.get",
            ],
        )
    )


def test_ownership_determines_which_additional_spans_are_reported(spark):
    example_token, leaked_token, shared_token = (
        f"ghp_{random_secret(seed)}" for seed in range(3)
    )
    rows = [(n, f"Try {example_token} first.", f"p{n}", f"a{n % 3}") for n in range(5)]
    rows += [(10 + n, f"é {leaked_token} {n}", f"p{n}", "careless") for n in range(40)]
    rows += [
        (60, shared_token, "p", "a0"),
        (61, shared_token, "p", "a1"),
        (62, f"token = {example_token}", "p", "a0"),
    ]
    rows += [(63, "ghp_" + "x" * 36 + " password: changeme", "p", "a0")]
    scan = run_secret_scan(spark, rows)
    actual = {
        row.doc_id: [(s.kind, s.start, s.end, s.verdict) for s in row.spans]
        for row in scan.documents.collect()
    }
    assert actual[0] == [] and actual[62] == [("assign", 0, 48, "example")]
    assert actual[10] == actual[49] == [("vendor", 2, 42, "live")]
    assert actual[60] == [("vendor", 0, 40, "shared")] and actual[63] == [
        ("assign", 41, 59, "placeholder")
    ]
    [live_secret] = scan.secrets.where("verdict = 'live'").collect()
    assert (
        live_secret.n_occurrences,
        live_secret.n_repositories,
        live_secret.n_owners,
        live_secret.owner,
    ) == (40, 40, 1, "careless")


def test_additional_secret_kinds_are_detected_and_redacted(spark):
    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\n{random_secret(3, 64)}\n{random_secret(4, 20)}"
    text = f"a Bearer {random_secret(1)} b db://ann:{random_secret(2, 12)}@host c {pem_block}\n- d {random_secret(5)} e"
    [row] = redact(run_secret_scan(spark, [(1, text, "p", "a")]).documents).collect()
    assert row.text == "a [BEARER] b db[URL]host c [PRIVATE_KEY]\n- d [OPAQUE] e"


def test_counts_match_reference_on_skewed_data(spark, either_scale):
    rng = random.Random(0)
    keys = [random_secret(seed, 20) for seed in range(60)]
    occurrences = [
        (
            rng.choice([keys[0], *rng.sample(keys, 2)]),
            rng.choice([None, *"pqr"]),
            rng.choice([None, *"aaaaabc"]),
        )
        for _ in range(400)
    ]
    rows = [
        (n, f"secret={key}" + " " * (n % 50), *repo)
        for n, (key, *repo) in enumerate(occurrences)
    ]
    scan = run_secret_scan(
        spark, rows, ownership=OwnershipThresholds(hash_key=b"made up")
    )
    repos_by_hash = defaultdict(list)
    for key, project, account in occurrences:
        repos_by_hash[
            hashlib.blake2b(key.encode(), digest_size=16, key=b"made up").digest()
        ].append((project, account))
    expected = {
        key: (len(repos), len(set(repos)), len({account for _, account in repos}))
        for key, repos in repos_by_hash.items()
    }
    secrets = {row.hash: row for row in scan.secrets.collect()}
    assert {
        key: (row.n_occurrences, row.n_repositories, row.n_owners)
        for key, row in secrets.items()
    } == expected
    assert {row.verdict for row in secrets.values()} >= {"live", "shared", "example"}
    spans = [span for row in scan.documents.collect() for span in row.spans]
    assert len(spans) == len(rows) and all(
        span.verdict == secrets[span.hash].verdict for span in spans
    )


def test_handles_edge_case_rows(spark):
    long_text = (
        f"{random_text(0, 200_000)} token{' ' * 100_000}{'a' * 500_000} AKIA{'Z9' * 8}"
    )
    rows = [
        (1, None, None, None),
        (None, "", "p", "a"),
        *[(2, "Token=abcdef", None, "a")] * 2,
        (2, long_text, "p", None),
    ]
    actual = run_secret_scan(spark, rows).documents.collect()
    spans = Counter(
        (row.doc_id, row.text, *(span[:3] for span in row.spans)) for row in actual
    )
    assert spans == Counter(
        (doc_id, text, *reference_base_spans(text)) for doc_id, text, _, _ in rows
    )
    assert_clashing_columns_preserved(actual)


def test_exposed_secrets_match_reference_on_sample_data(spark, small_dir):
    expected = {
        row["doc_id"]: reference_base_spans(row["text"])
        for row in read_corpus_rows(small_dir)
    }
    actual = exposed_secrets(spark, small_dir).collect()
    assert len(actual) == len(expected) and sum(row.n_live for row in actual) > 0
    for row in actual:
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected[row.doc_id]
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in expected[row.doc_id])
            for kind in REFERENCE_PATTERNS
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        assert row.n_live + row.n_shared + row.n_example + row.n_placeholder == len(
            expected[row.doc_id]
        )
