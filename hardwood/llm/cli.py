"""Command-line interface: ``python -m hardwood.llm <job> --tables <folder> --save-to <folder>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hardwood.llm import queries
from hardwood.session import build_session, materialize_as_table

JOBS = {
    "toxicity": queries.toxicity_scores,
    "substring-dedup": queries.texts_without_repeated_passages,
    "line-dedup": queries.texts_without_repeated_lines,
    "sentence-pieces": queries.piece_segmentations,
    "language-id": queries.document_languages,
    "mixing": queries.source_mix,
    "embedding-dedup": queries.embedding_duplicates,
    "top-k-search": queries.nearest_embeddings,
    "lm-scoring": queries.language_model_scores,
    "simhash": queries.simhash_duplicates,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hardwood.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--tables", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--save-to", required=True, help="a new Parquet folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    materialize_as_table(args.job(spark, args.tables), args.save_to)
