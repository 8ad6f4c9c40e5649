"""Ranking helpers that never move an unbounded number of rows into a single partition.

For deterministic results, every ``order`` must be a total ordering, i.e. end in a unique column.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfmark.functions.columns import array_literal
from shelfmark.plans.scratch import materialize

Order = Sequence[Column | str]


def top_k(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a one-based ``rank``. Each task emits only its local top ``k``."""
    top_rows = rows.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_rows.withColumn("rank", (monotonically_increasing_id() + 1).cast("int"))


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a one-based ``rank``.

    Spark also applies the limit before the shuffle, so even a very large group shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def with_running_totals(rows: DataFrame, order: Order, **exprs: Column) -> DataFrame:
    """Add an inclusive running total of each integer expression, in a column named after its keyword.

    Rows are range-partitioned. Each partition computes a local running total, offset by the sum of all
    preceding partitions. Only the partition totals, one row each, are collected to the driver.
    """
    # Range boundaries are sampled, so materialize the partitions to keep them consistent across both reads.
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    sums = partitioned.groupBy("_range").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    sums_by_range = {row["_range"]: row for row in sums.collect()}
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_total(name: str) -> Column:
        preceding_ids = range(max(sums_by_range, default=0))
        offsets = accumulate(
            (
                sums_by_range[i][name] if i in sums_by_range else 0
                for i in preceding_ids
            ),
            initial=0,
        )
        return array_literal(offsets, "bigint")[col("_range")] + F.sum(
            exprs[name]
        ).over(running_window)

    return partitioned.withColumns(
        {name: build_running_total(name) for name in exprs}
    ).drop("_range")


def with_position(rows: DataFrame, order: Order) -> DataFrame:
    """Add a zero-based global row number as ``position``."""
    numbered = with_running_totals(rows, order, position=lit(1))
    return numbered.withColumn("position", col("position") - 1)
