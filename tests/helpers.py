"""Helpers for building small test tables and comparing results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_books_df(spark: SparkSession, texts: dict) -> DataFrame:
    return table(spark, texts.items(), "file_name string, text string")


def make_lines_df(spark: SparkSession, *lines) -> DataFrame:
    return table(
        spark,
        [("a.txt", i, line) for i, line in enumerate(lines)],
        SCHEMAS["text_lines"],
    )


def write_parquet(rows, table_name: str, path) -> str:
    pq.write_table(arrow_table(rows, SCHEMAS[table_name]), path)
    return str(path)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles to nine significant digits."""

    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)]

    actual, expected = (
        rows_of(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_doubles = isinstance(left, float) and isinstance(right, float)
            assert (
                math.isclose(left, right, abs_tol=1e-12)
                if both_doubles
                else left == right
            ), (actual_row, expected_row)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
