"""General-purpose column expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    from_json,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

SCORE_SCALE = 1_000_000


def quantize_score(score: Column | str) -> Column:
    """Round a non-negative score to an integer number of millionths.

    Rankings sort on this value so that Spark's floating-point summation order cannot affect ties.
    """
    score = col(score) if isinstance(score, str) else score
    return floor(score * SCORE_SCALE + 0.5)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def pushdown_barrier(*columns: Column) -> Column:
    """Project named columns through a generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    rescans each text once per reference. It cannot push a filter through a generator.
    """
    return inline(array(struct(*columns)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def array_literal(values: Iterable[float | str], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call; ``lit`` makes one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
