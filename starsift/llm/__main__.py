"""Command-line interface for the corpus jobs: ``python -m starsift.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from starsift.llm import queries
from starsift.session import build_session
from starsift.sources.tables import Table

JOBS = (
    queries.document_languages,
    queries.toxicity_scores,
    queries.duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.secret_spans,
    queries.license_report,
    queries.packed_sequences,
    queries.document_shards,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="starsift.llm", description="Prepare a text corpus as training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument("--data", required=True, help="folder with the tables")
        subparser.add_argument(
            "--output", required=True, help="folder to write the result to"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = build_session(f"starsift {args.job.__name__}")
    table = Table(spark, args.output)
    table.replace(args.job(spark, args.data))
    print(*table.folders())


if __name__ == "__main__":
    main()
