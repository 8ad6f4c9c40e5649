"""PageRank, connected components and shortest-path distances in the author network."""

from collections.abc import Callable
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_min, col, desc, explode, lit, when

from shelfmark.operators.careers import Careers
from shelfmark.operators.network import YEAR_WINDOW
from shelfmark.plans.components import connected_components, name_groups

DAMPING = 0.85
UNREACHED = 2**31 - 1


def author_pagerank(
    records: DataFrame,
    window: int = YEAR_WINDOW,
    damping: float = DAMPING,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compute PageRank as ``author, score`` for authors with an edge, with relative error within ``tolerance``."""
    if not 0 <= damping < 1:
        raise ValueError(f"Damping must be at least 0 and below 1: {damping}")
    careers = Careers.of(records, window)
    reset_prob = (1 - damping) / max(careers.linked.count(), 1)

    def compute_edge_score(year_contributions: np.ndarray) -> Column:
        """Return an author's PageRank contribution per edge, given the total contributions per year."""
        incoming = careers.values_of_years(careers.within_window(year_contributions))
        incoming_total = aggregate(incoming, lit(0.0), lambda acc, x: acc + x)
        return (reset_prob + damping * incoming_total) / (
            col("degree") + damping * col("own_pairs")
        )

    def update_contributions(year_contributions: np.ndarray) -> np.ndarray:
        return careers.total_per_year(
            careers.linked, compute_edge_score(year_contributions)
        )

    # Halve the tolerance because normalising the scores to sum to 1 can double their error.
    converged = _solve_fixed_point(
        update_contributions, len(careers.years), tolerance / 2
    )
    scores = careers.linked.select(
        "author", (compute_edge_score(converged) * col("degree")).alias("score")
    )
    return scores.withColumn(
        "score", col("score") / scores.agg(F.sum("score")).scalar()
    )


def _solve_fixed_point(
    step: Callable[[np.ndarray], np.ndarray],
    size: int,
    tolerance: float,
    max_iterations: int = 500,
) -> np.ndarray:
    """Find the fixed point of ``step(x) = base + K x``, where ``K`` is a contraction with non-negative entries.

    A residual below ``tolerance * base`` in every entry guarantees a relative error below ``tolerance``. Each
    estimate is a least-squares combination of all previous results (Anderson acceleration), which greatly
    reduces the number of Spark jobs.
    """
    base = step(np.zeros(size))
    is_active = base > 0
    estimate = base
    results = [base]
    residuals = [np.ones(is_active.sum())]
    for _ in range(max_iterations):
        results.append(step(estimate))
        residuals.append((results[-1] - estimate)[is_active] / base[is_active])
        if np.all(np.abs(residuals[-1]) <= tolerance):
            return results[-1]
        coefficients = np.linalg.lstsq(
            np.diff(residuals, axis=0).T, residuals[-1], rcond=None
        )[0]
        estimate = results[-1] - coefficients @ np.diff(results, axis=0)
    raise ArithmeticError(
        f"PageRank did not reach a tolerance of {tolerance} in {max_iterations} steps"
    )


def label_year_components(careers: Careers) -> np.ndarray:
    """Return a connected component label for each year.

    An era is a run of years with no gap wider than the window, so all of its authors are connected. This
    reduces the problem to a graph of eras, linked by authors with releases in more than one.
    """
    era_by_year = np.cumsum(
        np.diff(careers.years, prepend=careers.years[:1]) > careers.window
    )
    eras = careers.authors.select(careers.values_of_years(era_by_year).alias("eras"))
    era_pairs = eras.select(
        col("eras")[0].alias("first"), explode("eras").alias("later")
    )
    era_edges = era_pairs.filter(col("first") != col("later")).distinct()
    component_by_era = dict(connected_components(era_edges).collect())
    return np.array(
        [component_by_era.get(era, era) for era in era_by_year], dtype=np.int64
    )


def author_components(records: DataFrame, window: int = YEAR_WINDOW) -> DataFrame:
    """Return ``author, component, component_size``. Each component is named after its first author."""
    careers = Careers.of(records, window)
    labelled = careers.authors.withColumn(
        "label", careers.values_of_years(label_year_components(careers))[0]
    )
    return name_groups(labelled, "author", "label").toDF(
        "author", "component", "component_size"
    )


def author_hops(records: DataFrame, window: int = YEAR_WINDOW) -> DataFrame:
    """Return ``author, source_author, hops``: BFS distance from the highest-degree author, null if unreachable."""
    careers = Careers.of(records, window)
    source = careers.authors.orderBy(desc("degree"), "author").first()

    # For each year, the number of hops needed to reach all of its authors.
    hops_to_year = np.full(len(careers.years), UNREACHED)
    is_frontier_year = np.isin(careers.years, source.years if source else [])
    for hop in count(1):
        is_newly_reached = (careers.within_window(is_frontier_year) > 0) & (
            hops_to_year == UNREACHED
        )
        if not is_newly_reached.any():
            break
        hops_to_year[is_newly_reached] = hop
        frontier = careers.authors.filter(
            array_min(careers.values_of_years(hops_to_year)) == hop
        )
        is_frontier_year = careers.total_per_year(frontier, lit(1)) > 0

    source_author = lit(source and source.author).cast("string")
    distance = array_min(careers.values_of_years(hops_to_year))
    hops = when(col("author") == source_author, 0).when(distance < UNREACHED, distance)
    return careers.authors.select(
        "author", source_author.alias("source_author"), hops.cast("int").alias("hops")
    )
