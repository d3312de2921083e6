"""Command-line interface: ``python -m routeloom.llm <job> --input <folder> --output <folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from routeloom.llm import queries
from routeloom.session import build_session
from routeloom.sinks.tables import write_table

JOBS = (
    queries.rule_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.exact_copy_groups,
    queries.near_copy_groups,
    queries.credential_report,
    queries.personal_data_report,
    queries.source_mix,
    queries.chat_examples,
    queries.token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job and write its result to ``<output>/results/<job>``."""
    parser = argparse.ArgumentParser(
        prog="routeloom.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("--input", required=True, help="folder to read")
        subparser.add_argument("--output", required=True, help="folder to write under")
        subparser.set_defaults(run=job)
    options = parser.parse_args(argv)
    path = f"{options.output}/results/{options.job}"
    print(
        f"{write_table(options.run(build_session(), options.input), path).count()} rows in {path}"
    )


if __name__ == "__main__":
    main()
