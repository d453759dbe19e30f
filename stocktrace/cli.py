"""Command-line interface with one subcommand per job and an option for each job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException

from stocktrace.errors import StocktraceError
from stocktrace.model import SCENARIOS, Period
from stocktrace.plans.registry import Job, discover_jobs
from stocktrace.session import build_session
from stocktrace.sources.catalog import WRITE_MODES, Target
from stocktrace.sources.generator import Sizes

MAX_DISPLAY_ROWS = 20


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp. A time zone is required so the result is host-independent."""
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        raise argparse.ArgumentTypeError(f"{text} needs a time zone")
    return parsed


# Flag and argparse settings for each job parameter that maps to a single option.
OPTIONS: dict[str, tuple[str, dict[str, Any]]] = {
    "source": (
        "--data",
        {"help": "folder with one <table>.parquet each, or catalog:NAMESPACE"},
    ),
    "output": ("--output", {"help": "folder for the tables that the job stores"}),
    "suite_dir": (
        "--suites",
        {"help": "folder of suite files, instead of the suites table"},
    ),
    "log_dir": (
        "--log",
        {"help": "folder of a recorded run log, instead of the runs table"},
    ),
    "review_file": (
        "--reviews",
        {"help": "CSV file or folder of verdicts on recorded runs"},
    ),
    "scenario": ("--scenario", {"choices": SCENARIOS}),
    "mode": (
        "--mode",
        {"choices": WRITE_MODES, "help": "whether owned tables may be replaced"},
    ),
    "strict": ("--strict", {"action": "store_true", "help": "fail on the first fault"}),
    "resume": (
        "--resume",
        {"action": "store_true", "help": "continue an existing log"},
    ),
    "identity_alias": (
        "--identity",
        {"help": "alias of whoever asked, stored with each run"},
    ),
    "transport": (
        "--transport",
        {"help": "how the agent was reached, stored with each run"},
    ),
    "case_ids": (
        "--cases",
        {"nargs": "+", "help": "ids of the cases that ask for the report"},
    ),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "most files in a micro-batch"},
    ),
    "statement": (
        "--sql-file",
        {"type": Path, "help": "SQL to run instead of the built-in"},
    ),
    "sizes": (
        "--sizes",
        {"type": int, "nargs": 3, "metavar": ("SUPPLIERS", "PRODUCTS", "ORDERS")},
    ),
    "as_of": ("--as-of", {"type": instant, "help": "ISO-8601 instant with a zone"}),
    "period": (
        "--period",
        {
            "type": instant,
            "nargs": 2,
            "metavar": ("START", "END"),
            "help": "ISO-8601 instants with a zone; the end is excluded",
        },
    ),
}

OPTION_CONVERTERS = {
    "period": lambda bounds: Period(*bounds),
    "sizes": lambda counts: Sizes(*counts),
    "statement": lambda path: path.read_text(encoding="utf-8"),
}


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    """Run one job, write its result or show the first rows, and return the exit code."""
    jobs = jobs or discover_jobs()
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    try:
        job_kwargs = _build_job_arguments(options)
    except (ValueError, OSError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stocktrace").setLevel(logging.INFO)
    spark = build_session(options["master"], dict(options["conf"]))
    try:
        result_df = jobs[options["job"]](spark, **job_kwargs)
        if options["result"]:
            result_df.write.save(
                options["result"], format=options["format"], header=True
            )
        else:
            result_df.show(MAX_DISPLAY_ROWS, truncate=60)
    except (StocktraceError, AnalysisException) as error:
        print(f"stocktrace: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stocktrace", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        summary = doc.splitlines()[0].replace("%", "%%")
        _add_options(subparsers.add_parser(name, help=summary, description=doc), job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        required = parameter.default is inspect.Parameter.empty
        if name in OPTIONS:
            flag, settings = OPTIONS[name]
            parser.add_argument(flag, dest=name, required=required, **settings)
        elif name == "target":
            parser.add_argument(
                "--namespace", required=required, help="catalog namespace to use"
            )
            parser.add_argument(
                "--confirm", help="the namespace again, to allow writing to it"
            )
            parser.add_argument(
                "--location", help="where to create a missing namespace"
            )
    parser.add_argument(
        "--result", help="new folder for the result, instead of showing it"
    )
    parser.add_argument("--format", default="parquet", help="file format of the result")
    parser.add_argument("--master", help="Spark master URL")
    parser.add_argument(
        "--conf", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )


def _build_job_arguments(options: dict[str, Any]) -> dict[str, Any]:
    job_kwargs = {
        name: options[name] for name in OPTIONS if options.get(name) is not None
    }
    for name in job_kwargs.keys() & OPTION_CONVERTERS.keys():
        job_kwargs[name] = OPTION_CONVERTERS[name](job_kwargs[name])
    if options.get("namespace"):
        job_kwargs["target"] = Target(
            options["namespace"], options["confirm"], options["location"]
        )
    elif options.get("confirm") or options.get("location"):
        raise ValueError("--confirm and --location need --namespace")
    return job_kwargs
