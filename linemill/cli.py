"""Run Spark jobs on raw text. The exit status is 0 if everything succeeded, and 1 otherwise."""

import argparse
import inspect
import logging
import shlex
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from linemill.functions.routing import PrefixBuckets
from linemill.jobs.runner import JOBS, JobRequest, Outcome, validate_requests, run_jobs
from linemill.plans import files, logs, orders, traffic, words
from linemill.session import build_session
from linemill.sinks.tables import write_table
from linemill.sources.text import read_lines_stream
from linemill.storage.filesystem import raise_if_exists
from linemill.streaming.logs import (
    HourlyAccessStream,
    LogCleaningStream,
    LogRoutingStream,
)
from linemill.streaming.traffic import FlowDeduplicationStream, FlowTotalsStream
from linemill.streaming.words import WordCountStream

logger = logging.getLogger(__name__)

REPORTS = {
    name: plan
    for module in (words, traffic, orders, logs, files)
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming jobs whose only input is a directory of text files.
STREAMS = {
    "word_count_stream": WordCountStream,
    "flow_totals_stream": FlowTotalsStream,
    "flow_deduplication_stream": FlowDeduplicationStream,
    "log_cleaning_stream": LogCleaningStream,
    "log_routing_stream": LogRoutingStream,
    "access_hourly_stream": HourlyAccessStream,
}


def rule(text: str) -> tuple[str, str]:
    """Parse ``TEXT=ROUTE``; the text may itself contain equals signs."""
    substring, route = text.rsplit("=", 1)
    return substring, route


def prefix_buckets(text: str) -> PrefixBuckets:
    """Parse ``PREFIX=N,...``."""
    prefixes = {prefix: int(bucket) for prefix, bucket in map(rule, text.split(","))}
    return PrefixBuckets(prefixes, default=max(prefixes.values()) + 1)


_BOOLEAN_FLAG = {"action": argparse.BooleanOptionalAction}

# argparse settings for each keyword-only parameter of a job or stream.
_OPTIONS = {
    "combine": {**_BOOLEAN_FLAG, "help": "count words in the task that reads them"},
    "group_bytes": {
        "type": int,
        "help": "how many bytes of small files one task reads",
    },
    "bucketed": {**_BOOLEAN_FLAG, "help": "write one output per phone prefix bucket"},
    "buckets": {
        "type": prefix_buckets,
        "metavar": "PREFIX=N,...",
        "help": "the bucket of each prefix; other phones go to the next number",
    },
    "from_totals": {
        **_BOOLEAN_FLAG,
        "help": "the input is the output of flow_totals_job",
    },
    "strict": {
        **_BOOLEAN_FLAG,
        "help": "fail on a malformed line instead of quarantining it",
    },
    "min_fields": {"type": int, "help": "how many fields a line needs to be kept"},
    "substring": {"help": "literal text that sends a line to the target output"},
    "rules": {
        "type": rule,
        "nargs": "+",
        "metavar": "TEXT=ROUTE",
        "help": "first match wins",
    },
    "lookup": {**_BOOLEAN_FLAG, "help": "take the products from --product-file"},
    "product_file": {"help": "the product file of a lookup join"},
    "order_name": {
        "help": "the name, without extension, of the files that hold orders"
    },
    "target_bytes": {"type": int, "help": "the size of the files to write"},
    "decompress": {
        **_BOOLEAN_FLAG,
        "help": "inflate valid .gz, .bz2 and .deflate files",
    },
    "recursive": {**_BOOLEAN_FLAG, "help": "list the files in subfolders too"},
    "dated": {**_BOOLEAN_FLAG, "help": "add a log_date, taken from each file's path"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit status."""
    try:
        args = vars(_build_parser().parse_args(argv))
    except SystemExit as exc:
        return 1 if exc.code else 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    command = args.pop("command")
    try:
        return 0 if command(build_session(), **args) else 1
    except (AnalysisException, OSError, ValueError) as error:
        logger.error("%s", error)
    except Exception:
        logger.exception("the job failed")
    return 1


def _run_job(
    spark: SparkSession, job: str, source: str, output: str, **options
) -> bool:
    validate_requests(spark, [JobRequest(job, source, output, options)])
    JOBS[job](spark, source, output, **options)
    return True


def _run_list(spark: SparkSession, job_list: str, parallel: int) -> bool:
    lines = Path(job_list).read_text(encoding="utf-8").splitlines()
    command_lines = (shlex.split(line, comments=True) for line in lines)
    requests = [
        _parse_job_request(command_line)
        for command_line in command_lines
        if command_line
    ]
    statuses = run_jobs(spark, requests, parallel)
    for request, status in zip(requests, statuses):
        print(f"{request.job}\t{request.output}\t{status.value}")
    return Outcome.FAILED not in statuses


def _run_stream(
    spark: SparkSession,
    stream: str,
    inbox: str,
    store: str,
    every: str | None,
    **options,
) -> bool:
    job = STREAMS[stream](spark, store, **options)
    session = job.source_session()
    lines = read_lines_stream(session, inbox, raw=job.takes_raw_lines)
    if every is None:
        job.catch_up(lines)
    else:
        job.start(lines, processingTime=every)
        session.streams.awaitAnyTermination()
    return True


def _run_report(spark: SparkSession, name: str, data_dir: str, output: str) -> bool:
    raise_if_exists(spark, output)
    write_table(REPORTS[name](spark, data_dir), output)
    return True


def _parse_job_request(command_line: list[str]) -> JobRequest:
    parser = argparse.ArgumentParser(prog="job list", add_help=False)
    _add_job_commands(parser.add_subparsers(required=True, metavar="JOB"))
    try:
        options = vars(parser.parse_args(command_line))
    except SystemExit:
        raise ValueError(f"not a valid job: {shlex.join(command_line)}") from None
    del options["command"]
    return JobRequest(
        options.pop("job"), options.pop("source"), options.pop("output"), options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_job_commands(subparsers)
    _add_stream_commands(subparsers)

    run = subparsers.add_parser(
        "run", help="Run a list of jobs, or finish it after a stop."
    )
    run.add_argument(
        "job_list", help="a text file with one job per line, as on this command line"
    )
    run.add_argument(
        "--parallel", type=int, default=1, help="how many jobs may run at a time"
    )
    run.set_defaults(command=_run_list)

    report = subparsers.add_parser(
        "report",
        help="Analyse a folder of archived tables and write the result as Parquet.",
        epilog="\n".join(
            f"{name}\n    {_get_docstring_summary(plan)}"
            for name, plan in REPORTS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the names below"
    )
    report.add_argument("data_dir", help="the folder that holds the tables")
    report.add_argument("output", help="a folder that does not exist yet")
    report.set_defaults(command=_run_report)
    return parser


def _add_job_commands(subparsers) -> None:
    for name, job in JOBS.items():
        parser = _add_command(subparsers, name, job)
        parser.add_argument("source", help="an input file, folder or glob")
        parser.add_argument("output", help="a folder that does not exist yet")
        parser.set_defaults(command=_run_job, job=name)


def _add_stream_commands(subparsers) -> None:
    for name, stream in STREAMS.items():
        parser = _add_command(subparsers, name, stream)
        parser.add_argument("inbox", help="the folder in which text files land")
        parser.add_argument("store", help="the folder for results and checkpoints")
        parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        parser.set_defaults(command=_run_stream, stream=name)


def _add_command(subparsers, name: str, target: Callable) -> argparse.ArgumentParser:
    func = getattr(target, "func", target)
    parser = subparsers.add_parser(
        name, help=_get_docstring_summary(func), description=func.__doc__
    )
    for param in inspect.signature(target).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=param.default is param.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[param.name],
            )
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace("`", "")
