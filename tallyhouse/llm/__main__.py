"""Run a corpus query by name: ``python -m tallyhouse.llm <name> --input DIR --output DIR``."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import build_session
from tallyhouse.sources.outputs import new_run
from tallyhouse.sources.scratch import release_scratch

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_scores,
        queries.personal_data,
        queries.exposed_secrets,
        queries.deduplicated_lines,
        queries.near_duplicates,
        queries.token_counts,
        queries.token_alignment,
        queries.conversation_trie,
        queries.source_mix,
        queries.packed_sequences,
        queries.balanced_shards,
        queries.exact_neighbours,
        queries.approximate_neighbours,
    )
}


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] = QUERIES,
) -> None:
    """Run the named query from ``offered`` and write its result as Parquet to a new run in the output directory."""
    parser = argparse.ArgumentParser(description="Run a query on a corpus.")
    parser.add_argument("name", choices=offered)
    parser.add_argument("--input", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="folder that receives this run")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tallyhouse {args.name}")
    try:
        with new_run(spark, args.output) as run_dir:
            offered[args.name](spark, args.input).write.parquet(
                f"{run_dir}/{args.name}.parquet"
            )
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
