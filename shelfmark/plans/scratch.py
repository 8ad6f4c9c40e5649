"""Materialize reused intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in this application's own folder below ``spark.checkpoint.dir``.

    The folder lasts until the application ends.
    """
    checkpoint_dir = _get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if run_key not in _run_folders:
        _run_folders[run_key] = storage.make_temporary_folder(
            spark, checkpoint_dir, "shelfmark"
        )
    return storage.join_path(_run_folders[run_key], f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to the scratch directory as Parquet and return a DataFrame that reads it back.

    Unlike caching, this truncates the lineage, holds no executor memory, allows column pruning, and gives
    the optimizer accurate size statistics.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _table_folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by :func:`materialize`, ignoring any other DataFrames.

    A released table must not be read again.
    """
    for table in tables:
        if path := _table_folders.pop(table, None):
            storage.remove_temporary_folder(table.sparkSession, path)
