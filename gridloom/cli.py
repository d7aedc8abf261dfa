"""Command-line interface. Run with `python -m gridloom <job> ...` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from gridloom.jobs import audit, kmeans, multiply, partitioning
from gridloom.session import build_session
from gridloom.sources.text import InvalidInputError, InvalidLinePolicy

JOBS = {
    "kmeans-step": kmeans.run_step,
    "kmeans-step-combined": kmeans.run_combined_step,
    "kmeans-iterate": kmeans.run_iterations,
    "kmeans-chain": kmeans.run_chain,
    "partition-bfs": partitioning.run_bfs,
    "partition-propagate": partitioning.run_propagation,
    "multiply": multiply.run_multiply,
    "audit": audit.run_audit,
}

_HELP = {
    "points": "file or folder of x,y lines",
    "centroids": "file or folder of x,y lines to start from",
    "graph": "file or folder of id,n1,n2,... lines",
    "left": "file or folder of the left matrix's i,j,v lines",
    "right": "file or folder of the right matrix's i,j,v lines",
    "kind": f"what the files hold: {', '.join(audit.PARSERS)}",
    "files": "file or folder to check",
    "scratch": "folder for the vertex state of each round",
    "output": "folder for the result; it must not exist yet",
    "steps": "number of k-means steps",
    "runs": "number of single-step runs",
    "seed_lines": "the vertices of so many first lines are the seeds",
    "max_depth": "greatest number of hops from a seed",
    "rounds": "number of rounds that labels spread for",
    "resume": "carry on from what a stopped run has stored",
}
_PREVIEW_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    Required job parameters become positional arguments, and the rest become options.
    """
    parser = argparse.ArgumentParser(
        prog="gridloom", description="Run one of the file jobs."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter.name, parameter.default)
    return parser


def _add_argument(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    option = f"--{name.replace('_', '-')}"
    if isinstance(default, InvalidLinePolicy):
        parser.add_argument(
            "--strict", action="store_true", help="fail on an invalid line"
        )
        parser.add_argument(
            "--quarantine", help="folder for invalid lines (OUTPUT-quarantine)"
        )
    elif isinstance(default, bool):
        parser.add_argument(option, action="store_true", help=_HELP[name])
    elif isinstance(default, int):
        parser.add_argument(
            option, type=int, default=default, help=f"{_HELP[name]} ({default})"
        )
    else:
        parser.add_argument(name, help=_HELP[name])


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print a preview of its result, and return the exit code."""
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    master = args.pop("master")
    if "strict" in args:
        args["screening"] = InvalidLinePolicy(
            args.pop("quarantine"), args.pop("strict")
        )

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = JOBS[job_name](build_session(f"gridloom {job_name}", master), **args)
    except (AnalysisException, FileExistsError, InvalidInputError) as error:
        print(f"gridloom {job_name}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(_PREVIEW_ROWS, truncate=False)
    else:
        print(result)
    return 0
