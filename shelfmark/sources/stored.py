"""Versioned result storage with incremental, exactly-once batch updates.

Each batch is written to its own subfolder and is committed once Spark writes the success marker.
Nothing is overwritten, renamed or deleted, so an interrupted run leaves the last committed state readable on
any file system, and replaying a batch is a no-op. Concurrent writers to the same folder are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from shelfmark.plans.joins import broadcast_if_small
from shelfmark.plans.scratch import materialize, release
from shelfmark.sources import storage
from shelfmark.sources.tables import empty_table

_BATCH_ID = re.compile(r"[A-Za-z0-9_-]+")
_VERSION_FOLDER = re.compile(rf"([0-9]{{10}})\.({_BATCH_ID.pattern})\.[0-9a-f]+")


class BatchVersion(NamedTuple):
    """A committed batch. Versions are numbered from 0 in commit order."""

    number: int
    batch_id: str
    path: str


class VersionedBatchStore:
    """An append-only store with one subfolder per committed batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._known: list[BatchVersion] = []
        self._by_batch: dict[str, BatchVersion] = {}

    def versions(self, first: int = 0) -> list[BatchVersion]:
        """Return the committed versions in order, starting at version number ``first``."""
        self._refresh()
        return self._known[first:]

    def find(self, batch_id: str) -> BatchVersion | None:
        """Return the version written by a batch, or None if the batch has not been committed."""
        self._refresh()
        return self._by_batch.get(batch_id)

    def commit(
        self, batch_id: str, write_fn: Callable[[BatchVersion], None]
    ) -> BatchVersion:
        """Call ``write_fn`` to write the next version, unless the batch is already committed."""
        if not _BATCH_ID.fullmatch(batch_id):
            raise ValueError(
                f"A batch id takes only letters, digits, '-' and '_': {batch_id!r}"
            )
        if existing_version := self.find(batch_id):
            return existing_version
        version_number = self._next_number()
        folder_name = f"{version_number:010d}.{batch_id}.{uuid.uuid4().hex[:12]}"
        version = BatchVersion(
            version_number, batch_id, storage.join_path(self.root, folder_name)
        )
        write_fn(version)
        return version

    def _refresh(self) -> None:
        """Load newly committed versions. Versions are immutable, so only the first call lists the whole folder."""
        while new_versions := self._complete(
            f"{self._next_number():010d}.*" if self._known else "*"
        ):
            self._known += new_versions
            self._by_batch |= {version.batch_id: version for version in new_versions}

    def _next_number(self) -> int:
        return self._known[-1].number + 1 if self._known else 0

    def _complete(self, name_pattern: str) -> list[BatchVersion]:
        matches = map(
            _VERSION_FOLDER.fullmatch,
            storage.list_completed_folders(self.spark, self.root, name_pattern),
        )
        versions = [
            BatchVersion(int(m[1]), m[2], storage.join_path(self.root, m[0]))
            for m in matches
            if m
        ]
        if len({version.number for version in versions}) < len(versions):
            raise OSError(f"Two writers have stored the same version in {self.root}")
        return versions


class StoredTable(VersionedBatchStore):
    """A merge-on-read Parquet table with unique, non-null keys.

    Each batch writes a delta containing only its changed rows. Every ``snapshot_every``-th version is a full
    snapshot, which bounds the number of folders that a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        super().__init__(spark, root)
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def rows_of(self, version: BatchVersion) -> DataFrame:
        """Read the rows written by one version, which include every row that it changed."""
        return self.spark.read.schema(self.schema).parquet(version.path)

    def read(
        self, before: BatchVersion | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state immediately before the version given as ``before``.

        ``keys_of`` restricts the result to the keys of a stored batch. Unless that batch is large, its keys are
        broadcast to filter rows during the scan, so the rest of the table is not shuffled.
        """
        self._refresh()
        end = before.number if before else len(self._known)
        if end == 0:
            return empty_table(self.spark, self.schema)
        version_dfs = map(
            self.rows_of, self._known[end - 1 - (end - 1) % self.snapshot_every : end]
        )
        if keys_of is not None:
            keys_df = broadcast_if_small(keys_of.select(*self.keys))
            return self._latest(
                [
                    df.join(keys_df, self.keys, "left_semi").select(*df.columns)
                    for df in version_dfs
                ]
            )
        snapshot_df, *delta_dfs = version_dfs
        return self._overlay(snapshot_df, delta_dfs)

    def upsert(self, batch_id: str, df: DataFrame) -> BatchVersion:
        """Insert or replace rows by key, unless the batch is already committed. ``df`` is evaluated once."""

        def write_version(version: BatchVersion) -> None:
            is_snapshot = (
                version.number > 0 and version.number % self.snapshot_every == 0
            )
            output_df = self._latest([self.read(), df]) if is_snapshot else df
            output_df.write.options(**storage.SUCCESS_MARKER_OPTIONS).parquet(
                version.path
            )

        return self.commit(batch_id, write_version)

    def merge(
        self,
        batch_id: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``merge_fn(df, existing rows with matching keys)``, unless the batch is already committed.

        ``df`` is evaluated once, provided that ``merge_fn`` uses it once.
        """
        if self.find(batch_id):
            return
        if not self._known:
            self.upsert(batch_id, merge_fn(df, self.read()))
            return
        batch_df = materialize(df)
        self.upsert(batch_id, merge_fn(batch_df, self.read(keys_of=batch_df)))
        release(batch_df)

    def increment(self, batch_id: str, count_col: str, deltas_df: DataFrame) -> None:
        """Increment each key's count by the sum of its ``change`` values, unless the batch is already committed."""

        def apply_deltas(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
            new_count = coalesce(count_col, lit(0)) + col("change")
            return batch_df.join(existing_df, self.keys, "left").select(
                *self.keys, new_count.alias(count_col)
            )

        net_deltas_df = deltas_df.groupBy(*self.keys).agg(
            F.sum("change").alias("change")
        )
        self.merge(batch_id, net_deltas_df.filter(col("change") != 0), apply_deltas)

    def follow(
        self,
        source: "StoredTable",
        count_col: str,
        delta_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Incrementally update this table's counts from every unprocessed batch of ``source``.

        ``delta_fn(old_df, new_df)`` receives the source rows that a batch replaced and those it wrote, and returns
        the deltas for :meth:`increment`. If a run stops between the two tables' commits, the next run catches up.
        """
        self._refresh()
        for version in source.versions(first=len(self._known)):
            new_df = source.rows_of(version)
            self.increment(
                version.batch_id,
                count_col,
                delta_fn(source.read(before=version, keys_of=new_df), new_df),
            )

    def _overlay(self, snapshot_df: DataFrame, delta_dfs: list[DataFrame]) -> DataFrame:
        if not delta_dfs:
            return snapshot_df
        changed_keys_df = reduce(DataFrame.unionByName, delta_dfs).select(*self.keys)
        unchanged_df = snapshot_df.join(changed_keys_df, self.keys, "left_anti")
        return unchanged_df.unionByName(self._latest(delta_dfs)).select(
            *snapshot_df.columns
        )

    def _latest(self, version_dfs: list[DataFrame]) -> DataFrame:
        if len(version_dfs) == 1:
            return version_dfs[0]
        columns = version_dfs[0].columns
        union_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_age", lit(-i)) for i, df in enumerate(version_dfs)),
        )
        return (
            union_df.groupBy(*self.keys)
            .agg(min_by(struct(*columns), "_age").alias("row"))
            .select("row.*")
        )
