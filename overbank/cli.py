"""Run a job by name: ``python -m overbank event_summary --data <table directory>``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from overbank.plans.registry import Jobs, discover_jobs
from overbank.session import build_session
from overbank.sources.exports import FORMATS, write_table


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="overbank", description="Run one job. Without a name, list them all."
    )
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="job")
    parser.add_argument(
        "--data",
        nargs="+",
        help="the folders of the input tables; the first with a table is used",
    )
    parser.add_argument(
        "--result",
        help="a new folder for the result; without it the first rows are printed",
    )
    parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="the format of --result"
    )
    parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as output_dir=/models or radius=2",
    )
    args = parser.parse_args(argv)

    if args.job is None:
        print(
            "\n".join(
                f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in sorted(jobs.items())
            )
        )
        return
    if args.data is None:
        parser.error("--data is required to run a job")
    job, job_kwargs = jobs[args.job], dict(args.set)
    try:
        inspect.signature(job).bind("spark", args.data, **job_kwargs)
    except TypeError as error:
        parameter_names = (
            ", ".join(list(inspect.signature(job).parameters)[2:]) or "none"
        )
        parser.error(f"{args.job}: {error}. Its parameters are: {parameter_names}")

    result_df = job(build_session(), args.data, **job_kwargs)
    if args.result:
        write_table(result_df, args.result, args.format)
    else:
        result_df.show(truncate=False)


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
