"""Build the author network, and predict authors for unattributed books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from shelfmark.functions.columns import total
from shelfmark.jobs.report import log, report_table
from shelfmark.operators import attribution, network
from shelfmark.plans.scratch import materialize
from shelfmark.sources.inputs import load_books


def run_network(
    spark: SparkSession, input_path: str, year_window: int = network.YEAR_WINDOW
) -> DataFrame:
    """Return each connected author's in- and out-degree, and log the network size and the top five authors by each."""
    author_fields = materialize(
        network.extract_author_fields(load_books(spark, input_path)).drop(
            "release_date"
        )
    )
    n_books, n_author_years = author_fields.agg(
        count("*"), count_distinct("author", "release_year")
    ).first()
    degrees = materialize(
        network.author_degrees(
            network.distinct_author_years(author_fields), year_window
        )
    )
    n_edges = degrees.agg(total("out_degree")).first()[0]

    log.info("Books: %d, author-years: %d, edges: %d", n_books, n_author_years, n_edges)
    if n_author_years == 0:
        log.warning(
            "No book in %s has both an author and a valid release date", input_path
        )
    if n_edges > 0:
        report_table("Most influenced authors", network.top_influenced_authors(degrees))
        report_table(
            "Most influential authors", network.top_influential_authors(degrees)
        )
    return degrees


def run_attribution(books: DataFrame) -> DataFrame:
    """Return the predicted authors and log the accuracy on held-out books."""
    attributions = materialize(attribution.attribute_authors(books))
    report_table(
        "Accuracy on held-out books", attribution.held_out_accuracy(attributions)
    )
    return attributions
