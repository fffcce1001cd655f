"""Detect credentials and distinguish live ones from examples by their number of distinct owners.

A tutorial key appears in many owners' repositories, whereas a leaked key is confined to one owner,
however often it is repeated. Each candidate is therefore hashed on detection, and distinct
repositories and owners are counted per hash across the corpus. Plaintext secrets are never stored
or shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.arrays import constant_array
from tallyhouse.llm.rows import (
    named,
    text_digest,
    unwrap_rows,
    sanitized_text,
    wrap_rows,
)
from tallyhouse.llm.secret_patterns import (
    CANDIDATE_TYPE,
    DETECTORS,
    Detector,
    find_candidates,
)
from tallyhouse.llm.workers import batch_udf
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

LIVE, SHARED, EXAMPLE, PLACEHOLDER = VERDICTS = (
    "live",
    "shared",
    "example",
    "placeholder",
)


@dataclass(frozen=True)
class OwnershipThresholds:
    """Thresholds for classifying secrets.

    A secret is an ``example`` if it appears across at least ``example_owners`` owners and
    ``example_repositories`` repositories. Otherwise it is a ``placeholder`` if it doesn't look
    generated, ``live`` if it has one owner, and ``shared`` if it has several (e.g. after a fork).
    A private ``hash_key`` protects the stored hashes of weak passwords against dictionary attacks.
    """

    example_owners: int = 3
    example_repositories: int = 5
    hash_key: bytes = field(default=b"", repr=False)

    def verdict(self) -> Column:
        n_owners = col("n_owners")
        is_example = (n_owners >= self.example_owners) & (
            col("n_repositories") >= self.example_repositories
        )
        live_or_shared = when(n_owners == 1, LIVE).otherwise(SHARED)
        return (
            when(is_example, EXAMPLE)
            .when(col("looks_live"), live_or_shared)
            .otherwise(PLACEHOLDER)
        )


@dataclass(frozen=True)
class SecretScan:
    """The result of ``scan_secrets``.

    ``secrets`` has one row per candidate ``hash``, with ``n_occurrences``, ``n_repositories``,
    ``n_owners``, its ``verdict``, and the ``owner`` to notify if there is exactly one.

    ``documents`` contains the input rows plus ``spans``: the ``kind``, ``start``, ``end``, ``hash`` and
    ``verdict`` of each reported secret, sorted by start offset and then detector order. Offsets are in
    code points and ends are exclusive, as expected by ``llm.personal_data.redact``.
    """

    secrets: DataFrame
    documents: DataFrame


def scan_secrets(
    docs: DataFrame,
    repository_column: str,
    owner_column: str,
    ownership: OwnershipThresholds = OwnershipThresholds(),
    detectors: Sequence[Detector] = DETECTORS,
    text_column: str = "text",
) -> SecretScan:
    """Scan each text once, without truncation, and classify each candidate by its ownership across the corpus.

    Detectors without ``always_reported`` produce spans only for ``live`` or ``shared`` secrets.
    Repositories are counted per owner. Null owners count as one owner, and an owner's null repositories
    as one repository, so missing values never cause a secret to be misclassified as an example. Nor do
    duplicate rows.

    All rows are preserved. Null and empty texts have no spans, empty input produces empty results, and
    any existing ``spans`` column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return find_candidates(texts, detectors, ownership.hash_key)

    matches = batch_udf(scan_batch, from_arrow_type(pa.list_(CANDIDATE_TYPE)))(
        sanitized_text(text_column)
    )
    repo_keys = [
        named(owner_column).alias("owner"),
        named(repository_column).alias("repository"),
    ]
    scanned = materialize(
        docs.select(
            *repo_keys,
            text_digest(text_column).alias("text_hash"),
            matches.alias("found")
        )
    )
    occurrences = scanned.select("owner", "repository", "text_hash", inline("found"))
    secrets = materialize(
        _aggregate_occurrences(occurrences).withColumn("verdict", ownership.verdict())
    )

    rows = wrap_rows(docs, text_hash=text_digest(text_column))
    annotated = lookup(
        rows,
        materialize(_spans(occurrences, secrets, detectors)),
        "text_hash",
        keys_like=scanned,
    )
    return SecretScan(
        secrets, unwrap_rows(annotated, {"spans": coalesce("spans", array())})
    )


def _aggregate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Roll up by repository, then owner, then hash. Map-side aggregation at each step avoids hot keys."""
    secret_keys = ["hash", "looks_live"]
    n_occurrences = F.sum("n_occurrences").alias("n_occurrences")
    repo_counts = occurrences.groupBy(*secret_keys, "owner", "repository").agg(
        count("*").alias("n_occurrences")
    )
    owner_counts = repo_counts.groupBy(*secret_keys, "owner").agg(
        n_occurrences, count("*").alias("n_repositories")
    )
    return owner_counts.groupBy(*secret_keys).agg(
        n_occurrences,
        F.sum("n_repositories").alias("n_repositories"),
        count("*").alias("n_owners"),
        when(count("*") == 1, F.min("owner")).alias("owner"),
    )


def _spans(
    occurrences: DataFrame, secrets: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return the reported spans for each distinct text that has at least one."""
    kind = get(
        constant_array([detector.kind for detector in detectors], "string"), "rank"
    )
    always_reported = get(
        constant_array([detector.always_reported for detector in detectors], "boolean"),
        "rank",
    )
    distinct_spans = occurrences.select(
        "text_hash", "start", "rank", "end", "hash"
    ).distinct()
    classified = lookup(
        distinct_spans,
        secrets.select("hash", "verdict"),
        "hash",
        "inner",
        keys_like=occurrences,
    )
    reported = classified.where(always_reported | col("verdict").isin(LIVE, SHARED))
    span = struct(kind.alias("kind"), "start", "end", "hash", "verdict").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "rank", span)))
    return reported.groupBy("text_hash").agg(sorted_spans["span"].alias("spans"))
