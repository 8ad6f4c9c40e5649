"""Streaming jobs over the delivery feed. Late deliveries are never dropped."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    current_timestamp,
    explode,
    lit,
    make_dt_interval,
    size,
    sqrt,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState

from shelfmark.functions import headers
from shelfmark.functions.columns import total
from shelfmark.functions.words import words
from shelfmark.operators import deliveries, network, similarity
from shelfmark.operators.deliveries import is_put
from shelfmark.operators.tfidf import TfidfModel, norm, tokenize, with_sentinel_token
from shelfmark.plans.scratch import materialize
from shelfmark.streaming.base import StreamJob, deduplicate_deliveries

LATE_AFTER_SECONDS = 3600
GROUP_SCHEMA = "language string, release_year string"


def _catalogue_count_deltas(versions_df: DataFrame) -> DataFrame:
    """Return ``language, release_year, change``: +1 for each new active book version and -1 for each superseded one.

    The state store holds the latest version of every file, so a batch only touches its own files. Each task
    first deduplicates its rows to the latest versions, to avoid skew from frequently updated files.
    """
    state_schema = versions_df.drop("file_name").schema
    state_cols = state_schema.names
    output_cols = ["language", "release_year", "change"]

    def keep_latest_versions(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            yield pdf.sort_values(["microsecond", "delivery_id"]).drop_duplicates(
                "file_name", keep="last"
            )

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        current_version = tuple(state.get) if state.exists else ()
        incoming_version = max(
            row
            for pdf in pdfs
            for row in zip(*(pdf[name].tolist() for name in state_cols))
        )
        if incoming_version > current_version:
            state.update(incoming_version)
            deltas = pd.DataFrame(
                [
                    (*row, sign)
                    for row, sign in ((current_version, -1), (incoming_version, 1))
                    if row
                ]
            )
            deltas.columns = [*state_cols, "change"]
            yield deltas.loc[~deltas["is_deleted"], output_cols]

    by_file = versions_df.mapInPandas(keep_latest_versions, versions_df.schema).groupBy(
        "file_name"
    )
    return by_file.applyInPandasWithState(
        update_state,
        f"{GROUP_SCHEMA}, change bigint",
        state_schema,
        "update",
        "NoTimeout",
    )


class LiveCatalogueCounts(StreamJob):
    """Maintain ``language, release_year, count`` over the latest version of each delivered book, unless deleted."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, f"{GROUP_SCHEMA}, count bigint", ["language", "release_year"]
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        # Use numeric epoch time because pandas cannot represent every timestamp.
        epoch_seconds = (
            col("modified_at") - lit("1970-01-01").cast("timestamp_ntz")
        ).cast("decimal(20, 6)")
        versions_df = deliveries.deliveries_to_versions(stream_df).select(
            "file_name",
            (epoch_seconds * 1_000_000).cast("bigint").alias("microsecond"),
            "delivery_id",
            "is_deleted",
            headers.language("text").alias("language"),
            headers.release_year("text").alias("release_year"),
        )
        return _catalogue_count_deltas(versions_df)

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        self.table.increment(batch_id, "count", batch_df)

    def read(self) -> DataFrame:
        return self.table.read().where(col("count") > 0)


class DailyArrivals(StreamJob):
    """Count puts, deletes, late deliveries and delivered words per ``change_day``. Late data updates its event date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after_seconds: int = LATE_AFTER_SECONDS,
    ):
        schema = "change_day date, n_puts bigint, n_deletes bigint, n_late bigint, n_words bigint"
        super().__init__(spark, folder, schema, ["change_day"])
        self.late_after_seconds = late_after_seconds

    def updates(self, stream_df: DataFrame) -> DataFrame:
        deadline = col("modified_at") + make_dt_interval(
            secs=lit(self.late_after_seconds)
        )
        events_df = deliveries.valid_deliveries(stream_df).select(
            "delivery_id",
            to_date("modified_at").alias("change_day"),
            is_put().alias("is_put"),
            (col("arrived_at") > deadline).alias("is_late"),
            when(is_put(), size(words("text"))).alias("n_words"),
        )
        by_day = deduplicate_deliveries(events_df).groupBy("change_day")
        return by_day.agg(
            count_if("is_put").alias("n_puts"),
            count_if(~col("is_put")).alias("n_deletes"),
            count_if("is_late").alias("n_late"),
            total("n_words").alias("n_words"),
        )


class ArrivalScores(StreamJob):
    """Score each put once against a target book in the stored corpus, as ``delivery_id, file_name, cosine_sim``."""

    def __init__(
        self,
        folder: str,
        model: TfidfModel,
        books: DataFrame,
        target: str = similarity.DEFAULT_TARGET,
    ):
        schema = "delivery_id bigint, file_name string, cosine_sim double"
        super().__init__(books.sparkSession, folder, schema, ["delivery_id"])
        self.model = model
        self.target_vector = materialize(
            similarity.unit_target_vector(model, books, target)
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        # Avoid shuffling text to deduplicate: duplicates contribute equal sums, so correcting by their count is enough.
        puts_df = stream_df.where(is_put()).withColumn(
            "batch_time", current_timestamp()
        )
        tokenized_df = with_sentinel_token(
            tokenize(puts_df, "delivery_id", "file_name", "batch_time")
        )
        n_copies = count_if(col("term_key") == xxhash64(lit(None).cast("string")))
        dot_product = F.sum(col("weight") * col("unit_weight"))
        return (
            similarity.join_vector_weights(self.model, tokenized_df, self.target_vector)
            .groupBy("delivery_id", "file_name")
            .agg(
                similarity.cosine(dot_product, norm() * sqrt(n_copies)).alias(
                    "cosine_sim"
                ),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        super().store(batch_id, batch_df.where("is_new").drop("is_new"))


class NewAuthorYears(StreamJob):
    """Track ``author, release_year, n_deliveries, n_links`` for the records that puts add to a stored network.

    ``n_links`` is the number of existing records that would share an edge with the new record.
    """

    def __init__(
        self, folder: str, books: DataFrame, window: int = network.YEAR_WINDOW
    ):
        schema = "author string, release_year int, n_deliveries bigint, n_links bigint"
        super().__init__(books.sparkSession, folder, schema, ["author", "release_year"])
        self.window = window
        self.stored_years = materialize(
            network.author_years(books)
            .groupBy("author")
            .agg(collect_list("release_year").alias("years"))
        )
        years_df = self.stored_years.select(explode("years").alias("release_year"))
        self.in_reach = materialize(
            network.count_records_in_range(
                years_df, {"n_in_reach": network.window_offsets(window)}
            )
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        valid_df = network.extract_author_fields(
            stream_df.where(is_put()), "delivery_id"
        ).where(network.is_valid_record())
        delivery_counts_df = (
            deduplicate_deliveries(valid_df).groupBy("author", "release_year").count()
        )

        year = col("release_year")
        author_years = coalesce("years", array())
        n_same_author = size(
            F.filter(
                author_years,
                lambda author_year: F.abs(author_year - year) <= self.window,
            )
        )
        return (
            delivery_counts_df.join(self.stored_years, "author", "left")
            .where(~array_contains(author_years, year))
            .join(broadcast(self.in_reach), "release_year", "left")
            .select(
                "author",
                "release_year",
                col("count").alias("n_deliveries"),
                (coalesce("n_in_reach", lit(0)) - n_same_author).alias("n_links"),
            )
        )
