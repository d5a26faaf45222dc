"""Command-line entry point for the corpus jobs: ``python -m tillhouse.llm JOB DATA_DIR RESULT_DIR``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.session import build_session

JOBS = (
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.license_notices,
    queries.personal_data,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.token_export,
    queries.source_mix,
    queries.benchmark_contamination,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Training-corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument("data_dir", help="the folder of the corpus tables")
        command.add_argument(
            "result_dir", help="a new folder for the result, as Parquet"
        )
        if job is queries.token_export:
            command.add_argument("output_dir", help="a new folder for the token files")
        command.set_defaults(job=job)
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    result_dir = args.pop("result_dir")
    job(SparkSession.getActiveSession() or build_session(), **args).write.parquet(
        result_dir
    )


if __name__ == "__main__":
    main()
