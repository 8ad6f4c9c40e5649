"""Shared support for streaming jobs: checkpoint and table locations, and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from shelfmark.sources.storage import join_path
from shelfmark.sources.stored import StoredTable

DEDUPLICATION_SALT_BUCKETS = 64


def deduplicate_deliveries(stream_df: DataFrame) -> DataFrame:
    """Keep the first row per ``delivery_id``. No watermark is set, because deliveries may be arbitrarily late.

    Streaming deduplication has no map-side combine, so rows are first deduplicated on a salted key.
    This avoids skew when a producer repeatedly resends the same delivery.
    """
    salted_df = stream_df.withColumn(
        "lane", spark_partition_id() % DEDUPLICATION_SALT_BUCKETS
    )
    return (
        salted_df.dropDuplicates(["delivery_id", "lane"])
        .drop("lane")
        .dropDuplicates(["delivery_id"])
    )


class StreamJob(ABC):
    """Base class for streaming jobs that upsert changed rows into a stored table.

    The checkpoint and the table share one folder. Restarting with the same folder resumes the job: Spark
    replays an unfinished batch with its original batch ID, and the table skips IDs it has already committed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self.folder = folder
        self.table = StoredTable(spark, join_path(folder, "table"), schema, keys)

    @abstractmethod
    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into a streaming DataFrame of updates."""

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        """Write one micro-batch of updates, evaluating it exactly once."""
        self.table.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        """Read the current result table."""
        return self.table.read()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.updates(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", join_path(self.folder, "checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.find(str(batch_id)):
            # A replayed batch must still be evaluated for Spark's state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(str(batch_id), batch_df)
