"""An implicit representation of the author network, for running graph algorithms without materializing edges.

Authors are connected only through release years, so each step of an algorithm aggregates authors into one
value per year (at most 9,999 values), and the next step maps those values back to the authors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    explode,
    sort_array,
    transform,
)

from shelfmark.functions.columns import array_literal
from shelfmark.operators.network import window_offsets, count_links
from shelfmark.plans.scratch import materialize


@dataclass(frozen=True)
class Careers:
    """A materialized table with one row per author, plus the sorted ``years`` that index all per-year arrays.

    ``authors`` has the columns ``author``, sorted ``years``, ``degree`` and ``own_pairs``, which counts ordered pairs
    of the author's own years within the window. Per-year totals include these self-pairs, but they are not edges.
    """

    authors: DataFrame
    years: np.ndarray
    window: int

    @classmethod
    def of(cls, records: DataFrame, window: int) -> "Careers":
        """Build and materialize careers from distinct ``author, release_year`` records."""
        author_window = (
            Window.partitionBy("author")
            .orderBy("release_year")
            .rangeBetween(*window_offsets(window))
        )
        authors = materialize(
            count_links(records, {"links": window_offsets(window)})
            .withColumn("own_pairs", count("*").over(author_window))
            .groupBy("author")
            .agg(
                sort_array(collect_list("release_year")).alias("years"),
                F.sum("links").alias("degree"),
                F.sum("own_pairs").alias("own_pairs"),
            )
        )
        years = authors.select(explode("years").alias("year")).distinct().collect()
        return cls(
            authors, np.array(sorted(row.year for row in years), dtype=np.int64), window
        )

    @property
    def linked(self) -> DataFrame:
        """Authors with at least one edge."""
        return self.authors.filter(col("degree") > 0)

    def total_per_year(self, authors: DataFrame, amount: Column) -> np.ndarray:
        """For each year, sum ``amount`` over the given authors with a release in that year."""
        records = authors.withColumn("amount", amount).select(
            explode("years").alias("year"), "amount"
        )
        totals = dict(records.groupBy("year").sum("amount").collect())
        return np.array([totals.get(year, 0) for year in self.years], dtype=float)

    def within_window(self, values: np.ndarray) -> np.ndarray:
        """Compute a rolling sum over ``window`` years on either side of each year. Axis 0 is the year axis."""
        prefix_sums = np.insert(np.cumsum(values, axis=0), 0, 0, axis=0)
        start = np.searchsorted(self.years, self.years - self.window)
        return (
            prefix_sums[
                np.searchsorted(self.years, self.years + self.window, side="right")
            ]
            - prefix_sums[start]
        )

    def values_of_years(self, values: np.ndarray) -> Column:
        """Map each of an author's ``years`` to its entry in the per-year ``values`` array."""
        years = array_literal(self.years.tolist(), "int")
        lookup = array_literal(
            values.tolist(), "double" if values.dtype.kind == "f" else "bigint"
        )
        return transform("years", lambda year: lookup[array_position(years, year) - 1])
