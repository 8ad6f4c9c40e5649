"""Change data capture (CDC) feed for the corpus.

A delivery has ``delivery_id, file_name, change_kind, modified_at, arrived_at, text``. Deliveries may be
late or duplicated. The version with the greatest ``(modified_at, delivery_id)`` is kept for each file, so
the result is independent of arrival order. A stored book has a null delivery id, so a delivery with the
same timestamp supersedes it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from shelfmark.operators.network import (
    YEAR_WINDOW,
    extract_author_fields,
    compare_degrees,
    distinct_author_years,
)
from shelfmark.plans.scratch import materialize

# Columns that identify a book version. Deletes are kept as tombstones so an older put cannot restore the book.
VERSION_COLUMNS = ("file_name", "modified_at", "delivery_id", "is_deleted")
VERSION_SCHEMA = "file_name string, modified_at timestamp_ntz, delivery_id bigint, is_deleted boolean"


def is_put() -> Column:
    """Return whether a delivery is an upsert."""
    return col("change_kind") == "put"


def rejection_reason() -> Column:
    """Return the reason a delivery fails validation, or null if it is valid."""
    return (
        when(col("file_name").isNull(), "no_file_name")
        .when(col("modified_at").isNull(), "no_modified_at")
        .when(col("change_kind").isin("put", "delete"), None)
        .otherwise("unknown_change_kind")
    )


def valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that pass validation, including duplicates."""
    return deliveries.filter(rejection_reason().isNull())


def rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return invalid deliveries with all their columns and a ``reason``, deduplicated by ``delivery_id``."""
    rejected = deliveries.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )
    return rejected.dropDuplicates(["delivery_id"])


def deliveries_to_versions(deliveries: DataFrame) -> DataFrame:
    """Convert valid deliveries to version rows, including their ``text``."""
    return (
        valid_deliveries(deliveries)
        .withColumn("is_deleted", ~is_put())
        .select(*VERSION_COLUMNS, "text")
    )


def books_to_versions(books: DataFrame) -> DataFrame:
    """Convert stored books (``file_name, modified_at, text``) to version rows."""
    versions = books.withColumns(
        {"delivery_id": lit(None).cast("bigint"), "is_deleted": lit(False)}
    )
    return versions.select(*VERSION_COLUMNS, "text")


def _version_sort_key() -> Column:
    return struct("modified_at", "delivery_id")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each file. Partial aggregation avoids skew from frequently updated files.

    To avoid shuffling ``text``, replace it with the fields derived from it before calling this.
    """
    latest = max_by(struct(*versions.columns), _version_sort_key())
    return versions.groupBy("file_name").agg(latest.alias("winner")).select("winner.*")


def superseding_versions(versions: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ``versions`` (one per file) that are newer than their match in ``current`` or have no match."""
    current_sort_keys = current.select(
        "file_name", _version_sort_key().alias("standing")
    )
    joined = versions.join(current_sort_keys, "file_name", "left")
    return joined.filter(
        col("standing").isNull() | (_version_sort_key() > col("standing"))
    ).drop("standing")


def drop_deleted(versions: DataFrame) -> DataFrame:
    """Filter out tombstones."""
    return versions.filter(~col("is_deleted"))


def signed_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``old`` versions with ``change`` -1 and their ``new`` replacements with +1, excluding tombstones."""
    return (
        drop_deleted(old)
        .withColumn("change", lit(-1))
        .unionByName(drop_deleted(new).withColumn("change", lit(1)))
    )


def author_degrees_refresh(
    books: DataFrame, deliveries: DataFrame, window: int = YEAR_WINDOW
) -> DataFrame:
    """Return ``author, degree_before, degree_after``, comparing degrees before and after applying the deliveries."""
    versions = books_to_versions(books).unionByName(deliveries_to_versions(deliveries))
    fields = materialize(
        extract_author_fields(versions, *VERSION_COLUMNS).drop("release_date")
    )
    before = distinct_author_years(fields.filter(col("delivery_id").isNull()))
    return compare_degrees(
        before, distinct_author_years(drop_deleted(latest_versions(fields))), window
    )
