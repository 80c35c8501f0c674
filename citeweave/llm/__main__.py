"""Run a corpus query on a data directory: ``python -m citeweave.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from citeweave.llm import queries
from citeweave.session import build_session
from citeweave.sources import snapshots
from citeweave.sources.scratch import temporary_tables

QUERIES = (
    queries.quality_resampling,
    queries.warc_round_trip,
    queries.best_fit_packing,
    queries.embedding_near_dedup,
    queries.line_dedup,
    queries.ngram_jaccard_join,
    queries.language_id,
    queries.exact_dedup,
    queries.source_mixing,
    queries.secret_scan,
    queries.spelling_variants,
    queries.top_k_search,
    queries.embedding_whitening,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the query's result as the next snapshot of the output table, and show its first rows."""
    parser = argparse.ArgumentParser(
        prog="citeweave.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument("output", help="table that receives the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with temporary_tables():
        result = args.query(
            build_session(f"citeweave {args.query.__name__}"), args.data_dir
        )
        snapshots.write_table(result, args.output).show(truncate=80)


if __name__ == "__main__":
    main()
