"""Command-line interface: ``routeloom <job> --input <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import asdict, replace

from routeloom.jobs import get_all_jobs
from routeloom.session import build_session
from routeloom.sinks.tables import write_table
from routeloom.sources.landing import register_landed_files
from routeloom.streaming.runner import Pace

_REGISTER = register_landed_files.__name__


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="routeloom", description="Build and analyse transit feeds."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    for job_name, job_fn in {
        _REGISTER: register_landed_files,
        **get_all_jobs(),
    }.items():
        description = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("--input", required=True, help="folder to read")
        subparser.add_argument("--output", required=True, help="folder to write under")
        parameters = inspect.signature(job_fn).parameters
        if "validate" in parameters:
            subparser.add_argument(
                "--validate",
                action=argparse.BooleanOptionalAction,
                default=True,
                help="report findings",
            )
        if "loads" in parameters:
            default = parameters["loads"].default
            subparser.add_argument(
                "--loads", type=int, default=default, help="replay in this many steps"
            )
        if "holdout_from" in parameters:
            default = parameters["holdout_from"].default
            subparser.add_argument(
                "--holdout-from",
                default=default,
                help="train on rows before this instant",
            )
        if "limits" in parameters:
            for limit, default in asdict(parameters["limits"].default).items():
                subparser.add_argument(
                    f"--{limit.replace('_', '-')}", type=float, default=default
                )
        if "pace" in parameters:
            subparser.add_argument(
                "--restart", dest="restart_dir", help="folder that records progress"
            )
            subparser.add_argument(
                "--interval", help='keep running, with a batch every e.g. "1 minute"'
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=Pace.files_per_batch
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to ``<output>/results/<job>``."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("input")
    out_dir = options.pop("output")
    spark = build_session()
    if job_name == _REGISTER:
        print(f"{register_landed_files(spark, data_dir, out_dir).count()} new files")
        return

    job_fn = get_all_jobs()[job_name]
    parameters = inspect.signature(job_fn).parameters
    if "out_dir" in parameters:
        options["out_dir"] = out_dir
    if "limits" in parameters:
        defaults = parameters["limits"].default
        options["limits"] = replace(
            defaults, **{limit: options.pop(limit) for limit in asdict(defaults)}
        )
    if "pace" in parameters:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    path = f"{out_dir}/results/{job_name}"
    print(
        f"{write_table(job_fn(spark, data_dir, **options), path).count()} rows in {path}"
    )
