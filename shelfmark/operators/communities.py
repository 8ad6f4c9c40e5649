"""Detect communities of densely linked authors by greedy modularity optimization.

Authors are initially grouped by connected component and decade of first release. Each author then moves to
the adjacent group with the highest modularity gain, and finally groups are merged greedily. A change is kept
only if it increases modularity. Links to a group are derived from its per-year record counts, so edges are
never materialized, and the number of groups is bounded by the year range rather than the corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, posexplode, struct, when

from shelfmark.functions.columns import array_literal
from shelfmark.operators.careers import Careers
from shelfmark.operators.network import YEAR_WINDOW
from shelfmark.operators.network_graph import label_year_components
from shelfmark.plans.components import name_groups
from shelfmark.plans.joins import broadcast_if_small
from shelfmark.plans.scratch import materialize, release

# Convergence threshold: stop moving authors once an iteration's modularity gain no longer exceeds this.
MIN_MODULARITY_GAIN = 1e-3


@dataclass(frozen=True)
class _Grouping:
    """An assignment of authors to ``group`` IDs, with per-group aggregates."""

    authors: DataFrame
    in_reach: (
        np.ndarray
    )  # [year, group]: number of the group's records within the window of that year.
    edges: np.ndarray  # [source group, target group]: edge count.

    @classmethod
    def of(cls, careers: Careers, authors: DataFrame) -> "_Grouping":
        """Collect totals by group and year. An author's self-pairs are counted once, under their first year."""
        records = authors.select(
            "group", "own_pairs", posexplode("years").alias("nth", "year")
        )
        totals = records.groupBy("group", "year").agg(
            count("*"), F.sum(when(col("nth") == 0, col("own_pairs")).otherwise(0))
        )
        group, year, n_records, self_pairs = np.array(totals.collect()).T
        year_counts = np.zeros((len(careers.years), group.max() + 1))
        year_counts[np.searchsorted(careers.years, year), group] = n_records
        window_counts = careers.within_window(year_counts)
        return cls(
            authors,
            window_counts,
            year_counts.T @ window_counts - np.diag(np.bincount(group, self_pairs)),
        )

    @property
    def modularity(self) -> float:
        edge_fractions = self.edges / self.edges.sum()
        return np.trace(edge_fractions) - np.sum(edge_fractions.sum(axis=1) ** 2)


def _group_by_first_decade(careers: Careers) -> DataFrame:
    """Group linked authors by connected component and decade of first release."""
    keys = np.column_stack([careers.years // 10, label_year_components(careers)])
    year_to_group = np.unique(keys, axis=0, return_inverse=True)[1].ravel()
    return careers.linked.withColumn("group", careers.values_of_years(year_to_group)[0])


def _move_authors(careers: Careers, grouping: _Grouping) -> DataFrame:
    """Assign each author to the current or adjacent group with the highest modularity gain."""
    years, groups = np.nonzero(grouping.in_reach)
    counts = pa.table(
        {
            "year": careers.years[years],
            "option": groups,
            "n_records": grouping.in_reach[years, groups],
        }
    )
    window_counts = broadcast_if_small(
        grouping.authors.sparkSession.createDataFrame(counts), 3 * counts.nbytes
    )

    is_current_group = (col("option") == col("group")).cast("int")
    n_links = F.sum("n_records") - is_current_group * col("own_pairs")
    group_degrees = array_literal(grouping.edges.sum(axis=1).tolist(), "double")
    other_members_degree = group_degrees[col("option")] - is_current_group * col(
        "degree"
    )
    gain = n_links - col("degree") * other_members_degree / float(grouping.edges.sum())
    author_cols = ["author", "years", "degree", "own_pairs"]
    return (
        grouping.authors.repartition("author")
        .withColumn("year", explode("years"))
        .join(window_counts, "year")
        .groupBy(*author_cols, "group", "option")
        .agg(gain.alias("gain"))
        .groupBy(*author_cols)
        .agg(F.max(struct("gain", "option"))["option"].alias("group"))
    )


def _merge_groups(edges: np.ndarray) -> np.ndarray:
    """Greedily merge the best pair of groups while modularity improves, and return each group's final label."""
    edge_fractions = edges / edges.sum()
    gains = edge_fractions - np.outer(
        edge_fractions.sum(axis=1), edge_fractions.sum(axis=0)
    )
    np.fill_diagonal(gains, -np.inf)
    merged_into = np.arange(len(edges))
    while gains.max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        gains[target, :] = gains[:, target] = gains[target] + gains[source]
        gains[source, :] = gains[:, source] = -np.inf
        merged_into[merged_into == source] = target
    return merged_into


def author_communities(records: DataFrame, window: int = YEAR_WINDOW) -> DataFrame:
    """Return ``author, community`` for authors with an edge. Each community is named after its first author."""
    careers = Careers.of(records, window)
    if careers.linked.isEmpty():
        return careers.linked.select("author", col("author").alias("community"))

    best = _Grouping.of(careers, _group_by_first_decade(careers))
    gain = np.inf
    while gain > MIN_MODULARITY_GAIN:
        candidate = _Grouping.of(careers, materialize(_move_authors(careers, best)))
        gain = candidate.modularity - best.modularity
        best, discarded = (candidate, best) if gain > 0 else (best, candidate)
        release(discarded.authors)

    label = array_literal(_merge_groups(best.edges).tolist(), "int")[col("group")]
    communities = name_groups(
        best.authors.select("author", label.alias("label")), "author", "label"
    )
    return communities.select("author", col("first_member").alias("community"))
