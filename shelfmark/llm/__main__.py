"""Run a ready-made training-data query on a folder of tables, and write its result as Parquet."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from shelfmark.llm import queries
from shelfmark.sources import storage

QUERIES = {
    query.__name__: query
    for query in (
        queries.document_sketches,
        queries.source_mix,
        queries.embedding_duplicates,
        queries.token_digests,
        queries.simhash_duplicates,
        queries.toxicity_scores,
        queries.archived_pages,
        queries.document_languages,
        queries.secret_findings,
        queries.page_texts,
    )
}

parser = ArgumentParser(prog="shelfmark.llm", description=__doc__)
parser.add_argument("name", choices=QUERIES, metavar="name", help="one of: %(choices)s")
parser.add_argument("data_dir", help="folder that holds the tables")
parser.add_argument("output", help="new folder for the result")


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command in the given session."""
    storage.require_absent(spark, args.output)
    QUERIES[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    arguments = parser.parse_args()
    with SparkSession.builder.appName(
        f"shelfmark {arguments.name}"
    ).getOrCreate() as session:
        run(session, arguments)
