"""Run a predefined corpus job on a dataset folder and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from martmill.llm import queries
from martmill.operators.scratch import scratch_scope
from martmill.session import start_session

_JOBS = (
    queries.quality_verdicts,
    queries.simhash_groups,
    queries.suffix_dedup,
    queries.secret_findings,
    queries.toxicity_scores,
    queries.ngram_scores,
    queries.token_counts,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line, then clean up its intermediate tables."""
    parser = argparse.ArgumentParser(prog="python -m martmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data", help="folder with the dataset's Parquet tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = start_session()
    with scratch_scope(spark):
        args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
