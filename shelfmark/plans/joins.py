"""Joins that choose a strategy based on measured table size and key skew."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BinaryType, FractionalType, StringType

from shelfmark.functions.columns import total

BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024
TILE_ROWS = 2048
MOST_TILED_KEYS = 100_000
MOST_TILED_TASKS = 100_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle whose downstream work is large relative to its size in bytes.

    Adaptive query execution (AQE) sizes partitions by bytes alone and would coalesce this work into a few tasks.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_table_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression estimating the memory a table uses as the build side of a join.

    Assumes string, binary and numeric columns.
    """
    var_length_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    fixed_bytes = lit(32 + 8 * len(rows.columns)).cast("bigint")
    return total(
        sum(
            (coalesce(octet_length(name), lit(0)) for name in var_length_cols),
            fixed_bytes,
        )
    )


def _measure_table_bytes(rows: DataFrame) -> int:
    return rows.agg(estimate_table_bytes(rows)).first()[0]


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the table is small enough to broadcast. This scans the table, so it should be materialized."""
    return _measure_table_bytes(rows) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Hint a broadcast join if the table is within the broadcast limit, or a sort-merge join otherwise.

    In a sort-merge join, AQE handles skewed keys on the other side. If ``n_bytes`` is omitted, the table is
    scanned to measure its size, so it should be materialized.
    """
    n_bytes = _measure_table_bytes(rows) if n_bytes is None else n_bytes
    return broadcast(rows) if n_bytes <= BROADCAST_LIMIT_BYTES else rows.hint("merge")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile_rows: int = TILE_ROWS,
    n_tasks: int = 1,
) -> DataFrame:
    """Perform a salted inner equi-join that distributes keys skewed on either or both sides across tasks.

    Each side of a hot key is salted into buckets of about ``tile_rows`` rows, and each pair of buckets (a tile)
    is joined independently. Other keys join as usual, so the result matches a plain join. Both sides are read
    twice, once to count their keys. The hot key list is broadcast, so it holds only hashes of the hottest keys.

    For a large result, set ``n_tasks`` above :func:`get_shuffle_partitions`. It is capped at
    ``MOST_TILED_TASKS``, beyond which each task processes more tiles.
    """
    n_tasks = max(
        get_shuffle_partitions(left.sparkSession), min(n_tasks, MOST_TILED_TASKS)
    )
    key_hashes = left.select(
        xxhash64(key).alias("_key"), lit(True).alias("is_left")
    ).unionByName(
        right.select(xxhash64(key).alias("_key"), lit(False).alias("is_left"))
    )
    hot_keys = broadcast(
        key_hashes.groupBy("_key")
        .agg(
            ceil(count_if("is_left") / tile_rows).alias("_left_pieces"),
            ceil(count_if(~col("is_left")) / tile_rows).alias("_right_pieces"),
        )
        .filter(greatest("_left_pieces", "_right_pieces") > 1)
        .orderBy(greatest("_left_pieces", "_right_pieces").desc(), "_key")
        .limit(MOST_TILED_KEYS)
    )
    join_keys = [key, "_left_piece", "_right_piece"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_buckets, n_other_buckets = (
            greatest(f"_{name}_pieces", lit(1)) for name in (side, other_side)
        )
        # The salt must be deterministic across task retries, and computed doubles may differ in the last bit.
        hash_cols = [
            field.name
            for field in df.schema
            if not isinstance(field.dataType, FractionalType)
        ]
        return (
            df.withColumn("_key", xxhash64(key))
            .join(hot_keys, "_key", "left")
            .select(
                *df.columns,
                pmod(xxhash64(*hash_cols), n_buckets).alias(f"_{side}_piece"),
                explode(sequence(lit(0), n_other_buckets - 1)).alias(
                    f"_{other_side}_piece"
                ),
            )
            .repartition(n_tasks, *join_keys)
        )

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), join_keys)
        .drop(*join_keys[1:])
    )


def skew_safe_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, broadcasting ``right`` if its measured size allows and salting hot keys otherwise."""
    if fits_broadcast(right):
        return left.join(broadcast(right), key)
    return tiled_join(left, right, key)
