"""Command-line interface for the corpus jobs. See `python -m holdfast.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from holdfast.llm import jobs
from holdfast.session import build_session

JOBS = (
    jobs.dedup_lines,
    jobs.mix_documents,
    jobs.extract_pages,
    jobs.identify_languages,
    jobs.dedup_embeddings,
    jobs.search_embeddings,
    jobs.flag_toxic_documents,
    jobs.dedup_documents,
    jobs.score_documents,
    jobs.tokenize_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="holdfast.llm", description="Jobs on training data for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument(
            "--data", required=True, metavar="DIR", help="the folder of input tables"
        )
        job_parser.add_argument(
            "--out",
            required=True,
            metavar="DIR",
            help="a new folder for the result, as Parquet",
        )
        job_parser.add_argument(
            "--master", help="the Spark master; leave out under spark-submit"
        )
        job_parser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    arguments.job(build_session(arguments.master), arguments.data).write.parquet(
        arguments.out
    )


if __name__ == "__main__":
    main()
