"""Command-line entry point: ``python -m riskloom.llm <query> --tables <folder> --save <path>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.llm import queries
from riskloom.session import start_session

QUERIES = (
    queries.main_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.shingle_duplicates,
    queries.embedding_duplicates,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.token_counts,
    queries.packed_sequences,
    queries.token_file_index,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="riskloom.llm",
        description="Prepare a text corpus for training.",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="holds <table>.parquet for each input table",
    )
    parser.add_argument(
        "--save",
        required=True,
        metavar="PATH",
        help="the new Parquet folder for the result",
    )
    args = parser.parse_args(argv)
    queries_by_name[args.name](spark or start_session(), args.tables).write.parquet(
        args.save
    )


if __name__ == "__main__":
    main()
