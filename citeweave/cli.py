"""Command-line interface with one subcommand per job. Argument names match the job's parameter names."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citeweave import queries
from citeweave.operators.strategies import STRATEGIES
from citeweave.plans import (
    closure_reports,
    edge_states,
    editions,
    live_study,
    loads,
    ordered_table,
    service,
)
from citeweave.session import build_session
from citeweave.sources import snapshots, tables
from citeweave.sources.dumps import PARSERS_BY_FORMAT, RejectedInputError
from citeweave.sources.records import ID_TYPES
from citeweave.sources.scratch import temporary_tables
from citeweave.sources.separators import CRLF_SEPARATOR
from citeweave.streaming.citations import (
    DistinctEdgesJob,
    MostCitedJob,
    ReferenceListsJob,
)
from citeweave.streaming.closure import ClosureJob
from citeweave.streaming.feeds import read_feed, read_text_feed
from citeweave.streaming.keyed_table import JsonFilesJob, JsonLoadJob, UpsertJob

_citation_feed = partial(read_feed, schema=tables.SCHEMAS["citations"])

# Maps each streaming job name to its job class and feed reader.
_STREAMS = {
    "load-json-files": (JsonFilesJob, read_text_feed),
    "load-json-lines": (
        JsonLoadJob,
        partial(read_feed, schema=tables.SCHEMAS["dump_json_lines"]),
    ),
    "upsert": (UpsertJob, partial(read_feed, schema=tables.SCHEMAS["paper_puts"])),
    "distinct-edges": (DistinctEdgesJob, _citation_feed),
    "closure": (ClosureJob, _citation_feed),
    "most-cited": (MostCitedJob, _citation_feed),
    "reference-lists": (ReferenceListsJob, _citation_feed),
}

_ARGUMENTS = {
    "id_type": {"choices": ID_TYPES, "help": "how ids are checked and compared"},
    "paths": {"metavar": "input", "help": "dump file, folder or quoted glob"},
    "int_paths": {"help": "tagged dump with integer ids: file, folder or quoted glob"},
    "string_paths": {"help": "tagged dump with text ids: file, folder or quoted glob"},
    "ids": {"nargs": "+", "help": "keys of the papers"},
    "start": {"help": "key at which the page begins"},
    "dump_format": {"choices": PARSERS_BY_FORMAT, "help": "format of the dump"},
    "table": {"help": "path of the paper table"},
    "target": {"help": "path of the table to write"},
    "output": {"help": "folder for the report"},
    "pairs_folder": {"help": "folder for the two-hop pair files"},
    "pairs_path": {"help": "file, folder or quoted glob of citing,cited lines"},
    "puts": {"help": "Parquet files of keyed writes"},
    "requests": {"help": "Parquet files of gets and scans"},
    "states": {"help": "path of the table of open and closed citations"},
    "job": {"choices": _STREAMS, "help": "which tables to maintain"},
    "feed": {"help": "folder in which the files arrive"},
    "folder": {"help": "folder for the job's tables and progress"},
    "name": {
        "choices": queries.get_available_queries(),
        "metavar": "name",
        "help": "see the command 'list'",
    },
    "data_dir": {"help": "folder of Parquet tables"},
    "--output": {"help": "folder for the report"},
    "--format": {
        "dest": "dump_format",
        "choices": PARSERS_BY_FORMAT,
        "help": "format of the dump",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad record instead of quarantining it",
    },
    "--crlf": {
        "dest": "separator",
        "action": "store_const",
        "const": CRLF_SEPARATOR,
        "help": "blank CRLF lines separate the records of all files; saves the pass that finds this out",
    },
    "--strategy": {"choices": STRATEGIES, "help": "how to find the closed citations"},
    "--initial": {"help": "keyed table to start from"},
    "--files": {"type": int, "help": "the most files to write"},
    "--limit": {"type": int, "help": "papers per page"},
    "--fraction": {"type": float, "help": "share of the rows to draw"},
    "--seed": {"type": int, "help": "selects another sample"},
    "--interval": {
        "help": "keep running, with a batch every such interval, for example '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "the most files in one micro-batch"},
    "--save": {"metavar": "TABLE", "help": "write the whole result to this table"},
}


def _read_paper_puts(spark: SparkSession, path: str) -> DataFrame:
    return snapshots.read_table(spark, path, tables.SCHEMAS["paper_puts"])


def _upsert(
    spark: SparkSession, table: str, puts: str, initial: str | None = None
) -> DataFrame:
    """Upsert a batch of puts into the keyed table."""
    return loads.apply_puts(spark, table, _read_paper_puts(spark, puts), initial)


def _serve(
    spark: SparkSession,
    table: str,
    puts: str,
    requests: str,
    output: str,
    initial: str | None = None,
) -> DataFrame:
    """Apply a batch of puts, then serve a batch of get and scan requests."""
    requests_df = snapshots.read_table(spark, requests, tables.SCHEMAS["key_requests"])
    return service.serve(
        spark, table, _read_paper_puts(spark, puts), requests_df, output, initial
    )


def _update_citation_states(
    spark: SparkSession, table: str, puts: str, states: str
) -> DataFrame:
    """Apply a batch of puts and update the saved open/closed citation states."""
    return edge_states.update_edge_states(
        spark, table, _read_paper_puts(spark, puts), states
    )


def _run_stream(
    spark: SparkSession,
    job: str,
    feed: str,
    folder: str,
    initial: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update tables incrementally from a feed, resuming from the last checkpoint."""
    job_class, reader = _STREAMS[job]
    if initial and job_class is not UpsertJob:
        raise SystemExit("--initial applies only to the job 'upsert'.")
    stream_job = (
        UpsertJob(spark, folder, initial) if initial else job_class(spark, folder)
    )
    stream_job.start(
        reader(spark, feed, files_per_batch=files_per_batch), interval
    ).awaitTermination()
    return stream_job.result()


def _run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    return queries.get_available_queries()[name](spark, data_dir)


_COMMANDS = {
    "closure-from-dump": (
        closure_reports.closure_from_dump,
        "id_type paths --output --format --strict --crlf --strategy",
    ),
    "load": (loads.load_dump, "paths dump_format table --strict --crlf"),
    "closure-from-table": (
        closure_reports.closure_from_table,
        "table --output --strategy",
    ),
    "closure-via-pairs": (closure_reports.closure_via_pair_files, "table pairs_folder"),
    "load-then-closure": (
        closure_reports.load_then_closure,
        "paths dump_format table output --strict --crlf",
    ),
    "study": (closure_reports.closure_study, "paths output --crlf"),
    "live-study": (
        live_study.live_study,
        "paths feed table output --crlf --files-per-batch",
    ),
    "yearly-report": (live_study.yearly_report, "table output"),
    "merge-editions": (editions.merge_editions, "int_paths string_paths output --crlf"),
    "order": (ordered_table.order_table, "table target --files"),
    "bucket": (ordered_table.bucket_table, "table target --files"),
    "get": (ordered_table.get_papers, "table ids"),
    "scan": (ordered_table.scan_range, "table start --limit"),
    "ingest": (loads.ingest_metadata, "paths dump_format table --strict --crlf"),
    "upsert": (_upsert, "table puts --initial"),
    "serve": (_serve, "table puts requests output --initial"),
    "unpack": (loads.unpack_table, "table target"),
    "sample": (loads.cut_trial_table, "table target --fraction --seed"),
    "check-pairs": (closure_reports.check_pair_files, "pairs_path table"),
    "save-states": (edge_states.save_edge_states, "table states"),
    "update-states": (_update_citation_states, "table puts states"),
    "stream": (_run_stream, "job feed folder --initial --interval --files-per-batch"),
    "query": (_run_query, "name data_dir"),
}


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="citeweave", description="Citation-graph analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (job, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_help_summary(job),
            description=_get_help_summary(job),
            argument_default=argparse.SUPPRESS,
        )
        for arg_name in [*arg_names.split(), "--save"]:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    save_path = args.pop("save", None)
    if command == "list":
        for name, query in queries.get_available_queries().items():
            print(f"{name:28}{_get_help_summary(query)}")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger("citeweave").setLevel(logging.INFO)
    job, _ = _COMMANDS[command]
    try:
        with temporary_tables():
            result = job(build_session(f"citeweave {command}"), **args)
            (snapshots.write_table(result, save_path) if save_path else result).show(
                truncate=80
            )
    except RejectedInputError as error:
        print(f"Rejected input: {error}", file=sys.stderr)
        return 1
    return 0
