"""Run a job on a store, run a named query, or look at a maintained table."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import Parameter, getdoc, signature

from pyspark.sql import DataFrame

from unitledger.catalog import JOBS, get_output_tables, get_named_queries
from unitledger.plans.extract.jobs import FAILURE, SUCCESS
from unitledger.session import start_session
from unitledger.sources.tables import Tables
from unitledger.sources.workspace import Workspace
from unitledger.streaming.runner import StreamSourceConfig

# argparse settings for each job parameter. A job exposes only the options in its function signature.
_OPTIONS = {
    "mode": {"help": "which stages to run; by default ALL"},
    "path": {
        "help": "a distributor file or a folder of them; by default the pos_rows table"
    },
    "charset": {
        "help": "character set of the files without a byte-order mark; by default UTF-8"
    },
    "one_by_one": {
        "action": "store_true",
        "help": "judge each load of a file by its own rows alone",
    },
    "file_name": {"help": "only this distributor file"},
    "status": {"help": "only rows with this status"},
    "order_number": {"type": int, "help": "only this order"},
    "contract_number": {"help": "only this contract"},
    "batches": {"type": int, "nargs": "+", "help": "resale batch ids"},
    "hour": {"type": int, "help": "hour of day; large orders wait for the evening"},
    "queued_before": {
        "type": date.fromisoformat,
        "help": "leave the lines queued from this day on",
    },
    "amount_limit": {
        "type": int,
        "help": "reject the new unit rows whose price reaches this",
    },
    "partitions": {"type": int, "help": "ranges of orders in a table"},
    "buckets": {"type": int, "help": "files in each range"},
    "size_limit": {"type": int, "help": "take fewer orders than this"},
    "cutoff": {"type": date.fromisoformat, "help": "last registration day to release"},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "training_end": {
        "type": date.fromisoformat,
        "help": "learn from shipments before this day",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 0 on success, 2 on failure."""
    options = _build_parser().parse_args(argv)
    try:
        _write_or_show(options.run(options), options.output)
    except Exception:
        logging.getLogger("unitledger").exception("%s failed", options.command)
        return FAILURE
    return SUCCESS


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default a few rows are shown",
    )
    common_parser.add_argument(
        "--master", help="Spark master, when not started through spark-submit"
    )
    store_parser = ArgumentParser(add_help=False, parents=[common_parser])
    store_parser.add_argument(
        "--store", required=True, help="folder of the tables that jobs maintain"
    )
    store_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="by default today",
    )

    parser = ArgumentParser(prog="unitledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="Run a named query, changing nothing."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query_parser.set_defaults(
        run=lambda options: get_named_queries()[options.name](
            start_session(options.master), options.data
        )
    )
    table_parser = subparsers.add_parser(
        "table",
        parents=[store_parser],
        help="Read the current rows of a maintained table.",
    )
    table_parser.add_argument(
        "name",
        choices=sorted(get_output_tables()),
        metavar="name",
        help="one of %(choices)s",
    )
    table_parser.set_defaults(
        run=lambda options: _create_workspace(options).read(
            get_output_tables()[options.name]
        )
    )
    for name, job in JOBS.items():
        description = getdoc(job).replace("``", "")
        _add_job_options(
            subparsers.add_parser(
                name,
                parents=[store_parser],
                help=description.split("\n")[0],
                description=description,
            ),
            job,
        )
    return parser


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    parser.set_defaults(run=_run_job)
    for name, parameter in signature(job).parameters.items():
        if name in _OPTIONS:
            option_kwargs = (
                {"required": True}
                if parameter.default is Parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **option_kwargs, **_OPTIONS[name]
            )
        elif name == "arrivals":
            parser.add_argument(
                "--interval",
                help="such as '1 minute'; by default the stream stops once caught up",
            )
            parser.add_argument("--files-per-batch", type=int)


def _create_workspace(options: Namespace) -> Workspace:
    return Workspace(
        Tables.load(start_session(options.master), options.data, options.run_date),
        options.store,
    )


def _run_job(options: Namespace) -> DataFrame | None:
    job = JOBS[options.command]
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in _OPTIONS
    }
    if "arrivals" not in signature(job).parameters:
        return job(_create_workspace(options), **job_kwargs)
    source_config = StreamSourceConfig(
        options.data, options.files_per_batch, options.interval
    )
    job(_create_workspace(options), source_config, **job_kwargs).awaitTermination()
    return None


def _write_or_show(result_df: DataFrame | None, output_path: str | None) -> None:
    if result_df is None:
        return
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
