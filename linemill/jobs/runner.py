"""Run file jobs by name, with support for resuming an interrupted run."""

import inspect
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from enum import Enum
from functools import partial
from pathlib import PurePosixPath
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from linemill.jobs import files, logs, orders, traffic, words
from linemill.storage import filesystem

logger = logging.getLogger(__name__)

JOBS: dict[str, Callable[..., Any]] = {
    "word_count_job": words.count_words_in_files,
    "small_files_word_count_job": words.count_words_in_small_files,
    "flow_totals_job": traffic.total_traffic,
    "flow_totals_bucketed_job": partial(traffic.total_traffic, bucketed=True),
    "flow_sort_job": traffic.sort_traffic,
    "flow_rank_job": traffic.rank_traffic,
    "log_cleaning_job": logs.clean_log,
    "log_routing_job": logs.route_log,
    "log_multi_route_job": logs.route_log_by_rules,
    "log_clean_and_route_job": logs.clean_and_route_log,
    "order_join_folder_job": orders.join_orders,
    "order_join_lookup_job": partial(orders.join_orders, lookup=True),
    "file_inventory_job": files.take_inventory,
    "load_lines_job": files.load_lines,
    "archive_job": files.archive_lines,
    "compaction_job": files.compact_small_files,
}

# Name prefixes expected in a job's output: part files, hidden entries and partition directories.
_OUTPUT_ENTRY_PATTERN = re.compile(r"part-|[_.]|(bucket|route|name)=")


class Outcome(Enum):
    """The final status of a job in a run."""

    COMMITTED = "committed"
    ALREADY_COMMITTED = "already committed"
    FAILED = "failed"


@dataclass(frozen=True)
class JobRequest:
    """A job to run: its name in `JOBS`, its paths and its keyword options."""

    job: str
    source: str
    output: str
    options: Mapping[str, Any] = field(default_factory=dict)

    def paths(self, spark: SparkSession) -> tuple[list[str], str]:
        """Return the job's fully qualified input paths and output path."""
        raw_paths = filter(None, [self.source, self.options.get("product_file")])
        inputs = [filesystem.qualify_path(spark, path) for path in raw_paths]
        return inputs, filesystem.qualify_path(spark, self.output)


def run_jobs(
    spark: SparkSession, requests: Sequence[JobRequest], max_workers: int = 1
) -> list[Outcome]:
    """Run up to ``max_workers`` jobs concurrently, skipping those whose output is committed.

    All requests are validated before anything is written. A job that reads an earlier job's output
    waits for it, and a failure blocks only downstream jobs. An output without a success marker is
    left over from an interrupted run: it is renamed to a hidden path for inspection, and the job
    is rerun from scratch.
    """
    validate_requests(spark, requests)

    def run_job(request: JobRequest, dependencies: list[Future]) -> Outcome:
        if filesystem.is_committed(spark, request.output):
            return Outcome.ALREADY_COMMITTED
        if any(dependency.result() is Outcome.FAILED for dependency in dependencies):
            logger.error(
                "%s was not run: the job that makes its input failed", request.job
            )
            return Outcome.FAILED
        return _run_from_scratch(spark, request)

    futures: dict[str, Future] = {}
    pool = ThreadPoolExecutor(max_workers)
    try:
        for request in requests:
            inputs, output = request.paths(spark)
            dependencies = [
                future
                for path, future in futures.items()
                if _overlaps_any(path, inputs)
            ]
            thread_target = inheritable_thread_target(spark)(run_job)
            futures[output] = pool.submit(thread_target, request, dependencies)
        return [future.result() for future in futures.values()]
    finally:
        pool.shutdown(cancel_futures=True)


def validate_requests(spark: SparkSession, requests: Sequence[JobRequest]) -> None:
    """Raise on unknown jobs or options, missing inputs, or outputs that overlap other paths."""
    seen_inputs, seen_outputs = [], []
    for request in requests:
        _validate_options(request)
        inputs, output = request.paths(spark)
        for path in inputs:
            if not (
                _overlaps_any(path, seen_outputs) or filesystem.glob_exists(spark, path)
            ):
                raise FileNotFoundError(f"{request.job}: no such input: {path}")
        seen_inputs += inputs
        if _overlaps_any(output, seen_inputs):
            raise ValueError(
                f"{request.job}: {request.output} overlaps the input of a job"
            )
        if _overlaps_any(output, seen_outputs):
            raise ValueError(
                f"{request.job}: another job also writes to {request.output}"
            )
        seen_outputs.append(output)


def _validate_options(request: JobRequest) -> None:
    if request.job not in JOBS:
        raise ValueError(f"unknown job {request.job!r}; choose from {', '.join(JOBS)}")
    signature = inspect.signature(JOBS[request.job])
    try:
        bound_args = signature.bind(
            None, request.source, request.output, **request.options
        )
    except TypeError as error:
        raise ValueError(f"{request.job}: {error}") from error
    bound_args.apply_defaults()
    if "lookup" in bound_args.kwargs:
        orders.check_join_mode(
            bound_args.kwargs["lookup"], bound_args.kwargs["product_file"]
        )


def _run_from_scratch(spark: SparkSession, request: JobRequest) -> Outcome:
    try:
        if _is_job_output(spark, request.output):
            parent, _, name = filesystem.qualify_path(spark, request.output).rpartition(
                "/"
            )
            backup_path = f"{parent}/_{name}.unfinished-{uuid.uuid4().hex[:8]}"
            logger.warning(
                "%s is unfinished; keeping it as %s", request.output, backup_path
            )
            filesystem.rename(spark, request.output, backup_path)
        JOBS[request.job](spark, request.source, request.output, **request.options)
    except Exception:
        logger.exception("%s failed", request.job)
        return Outcome.FAILED
    return Outcome.COMMITTED


def _is_job_output(spark: SparkSession, output: str) -> bool:
    """Return whether ``output`` is a directory containing only job output entries.

    Anything else at that path is treated as user data, which the job refuses to overwrite.
    """
    names = filesystem.names_in(spark, output)
    return filesystem.is_folder(spark, output) and all(
        map(_OUTPUT_ENTRY_PATTERN.match, names)
    )


def _overlaps_any(path: str, others: Sequence[str]) -> bool:
    """Return whether ``path`` equals, contains or is nested under any of ``others``."""
    target = PurePosixPath(path)
    return any(
        target.is_relative_to(o) or PurePosixPath(o).is_relative_to(target)
        for o in others
    )
