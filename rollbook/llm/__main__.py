"""The command line for corpus jobs: ``python -m rollbook.llm <job> --source ... --output ...``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from rollbook.llm.queries import JOBS
from rollbook.session import build_session
from rollbook.storage import get_overwrite_writer


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet to ``<output>/result``."""
    parser = argparse.ArgumentParser(
        prog="rollbook.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        help_text = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(job.__name__, help=help_text)
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--source", required=True, help="a folder of <table>.parquet"
        )
        job_parser.add_argument("--output", required=True, help="the job's own folder")
        job_parser.add_argument(
            "--cores", type=int, help="run on this many local cores"
        )
    args = parser.parse_args(argv)

    output_dir = args.output.rstrip("/")
    writes_files = "output" in inspect.signature(args.job).parameters
    options = {"output": f"{output_dir}/archives"} if writes_files else {}
    result_df = args.job(build_session(args.cores), args.source, **options)
    get_overwrite_writer(result_df, f"{output_dir}/result").save(format="parquet")


if __name__ == "__main__":
    main()
