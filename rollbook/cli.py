"""Command-line interface: ``rollbook list`` and ``rollbook run <job>``."""

from __future__ import annotations

import argparse
import inspect
import tomllib
from collections.abc import Sequence

from rollbook.jobs import GROUPS, JOBS
from rollbook.rules import Rules
from rollbook.session import build_session
from rollbook.sources.delimited import SubmissionError
from rollbook.sources.tables import bindings_from_toml
from rollbook.storage import get_overwrite_writer


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Row values are never printed because they contain personal data."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_job_list())
        return
    try:
        source = (
            bindings_from_toml(args.source)
            if args.source.endswith(".toml")
            else args.source
        )
        options = _job_options(args)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    try:
        result_df = JOBS[args.job](build_session(args.cores), source, **options)
        if not args.no_result:
            get_overwrite_writer(result_df, f"{args.output.rstrip('/')}/result").save(
                format="parquet"
            )
    except (FileExistsError, SubmissionError, ValueError) as error:
        parser.exit(1, f"rollbook: {error}\n")
    print(f"{args.job} is done; see {args.output}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Student-record jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a job and store its result as Parquet"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--source",
        required=True,
        help="a folder of <table>.parquet, or a TOML file of locations",
    )
    run_parser.add_argument(
        "--output",
        required=True,
        help="the job's own folder; the result goes to <output>/result",
    )
    run_parser.add_argument(
        "--rules", help="a TOML file of the institution's settings and codes"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another parameter of the job, written as in TOML, such as census_date=2016-10-01",
    )
    run_parser.add_argument(
        "--no-result",
        action="store_true",
        help="keep only the job's own files, as suits a stream that runs often",
    )
    run_parser.add_argument(
        "--cores", type=int, help="run on this many local cores, not on a cluster"
    )
    return parser


def _format_job_list() -> str:
    lines = []
    for group, jobs in GROUPS.items():
        lines.append(f"{group}:")
        lines += [
            f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines).replace("``", "")


def _job_options(args: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments and validate them against its signature."""
    signature = inspect.signature(JOBS[args.job])
    rules = Rules.from_toml(args.rules) if args.rules else Rules()
    common_options = {"rules": rules, "output": args.output}
    options = tomllib.loads("\n".join(args.set))
    options |= {
        name: value
        for name, value in common_options.items()
        if name in signature.parameters
    }
    try:
        signature.bind("spark", "source", **options)
    except TypeError as error:
        raise ValueError(f"{args.job}: {error}") from error
    return options
