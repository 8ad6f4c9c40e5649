"""Build a corpus catalogue, and update a stored catalogue incrementally."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions import headers
from shelfmark.jobs.report import log, report_table
from shelfmark.operators import catalogue, deliveries
from shelfmark.operators.deliveries import VERSION_COLUMNS, VERSION_SCHEMA
from shelfmark.plans.scratch import materialize
from shelfmark.sources.inputs import load_books
from shelfmark.sources.storage import join_path
from shelfmark.sources.stored import StoredTable
from shelfmark.sources.tables import SCHEMAS

FIELDS = ("title", "release_date", "language", "encoding", "release_year")


def run_catalogue(spark: SparkSession, input_path: str) -> DataFrame:
    """Return the catalogue, and log books per year, the most common languages and the mean title length."""
    entries = materialize(
        catalogue.book_metadata(load_books(spark, input_path, skip_empty=True))
    )
    report_table("Books per release year", catalogue.books_per_year(entries))
    report_table("Commonest languages", catalogue.top_languages(entries))
    log.info("Mean title length: %s", catalogue.avg_title_length(entries).first()[0])
    return entries


def _with_catalogue_fields(versions: DataFrame) -> DataFrame:
    return versions.select(*VERSION_COLUMNS, *headers.catalogue_fields())


class StoredCatalogue:
    """A catalogue persisted in a directory. Deliveries can be applied in any order and with any batching."""

    def __init__(self, spark: SparkSession, store_dir: str):
        schema = ", ".join([VERSION_SCHEMA, *(f"{name} string" for name in FIELDS)])
        self.entries = StoredTable(
            spark, join_path(store_dir, "entries"), schema, ["file_name"]
        )
        rejected_schema = SCHEMAS["book_arrivals"] + ", reason string"
        self.rejected = StoredTable(
            spark, join_path(store_dir, "rejected"), rejected_schema, ["delivery_id"]
        )

    def add_corpus(self, books: DataFrame) -> None:
        """Run the initial load from the existing books. Subsequent calls are no-ops."""
        self._merge(
            "corpus", _with_catalogue_fields(deliveries.books_to_versions(books))
        )

    def apply(self, batch_id: str, delivery_batch: DataFrame) -> None:
        """Merge a batch's upserts and deletes, and quarantine its invalid deliveries in ``rejected``."""
        self.rejected.upsert(
            f"deliveries-{batch_id}", deliveries.rejected_deliveries(delivery_batch)
        )
        versions = _with_catalogue_fields(
            deliveries.deliveries_to_versions(delivery_batch)
        )
        self._merge(f"deliveries-{batch_id}", deliveries.latest_versions(versions))

    def read(self) -> DataFrame:
        """Return the current catalogue. ``delivery_id`` is null for books not updated since the initial load."""
        return deliveries.drop_deleted(self.entries.read()).select(
            "file_name", *FIELDS, "delivery_id"
        )

    def _merge(self, batch_id: str, versions: DataFrame) -> None:
        self.entries.merge(batch_id, versions, deliveries.superseding_versions)
