"""Deterministic sampling without replacement from populations of any size, as column expressions over counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmark.functions.columns import let, uniform_hash

# Outcomes this many standard deviations from the mean have negligible probability at double precision.
TAIL_DEVIATIONS = 10


def _sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)


def hypergeometric(
    n_good: Column, n_bad: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of good items among ``n_draws`` drawn without replacement from ``n_good + n_bad``.

    Uses the Gumbel-max trick: a single pass over the outcomes updates the log-probability, adds Gumbel noise
    and keeps the argmax. The cost grows with the square root of the mean.
    """
    mean = n_draws * (n_good / greatest(n_good + n_bad, lit(1)))
    half_width = TAIL_DEVIATIONS * (sqrt(mean) + 1)
    min_k = greatest(lit(0), n_draws - n_bad, floor(mean - half_width))
    max_k = least(n_good, n_draws, ceil(mean + half_width))

    def make_state(log_prob: Column, best: Column) -> Column:
        return struct(log_prob.alias("log_chance"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("value"), outcome.alias("outcome"))

    def update_state(acc: Column, k: Column) -> Column:
        noise = -log(-log(uniform_hash(seed, k)))
        pmf_ratio = (n_good - k) / (k + 1) * (n_draws - k) / (n_bad - n_draws + k + 1)
        best = greatest(acc["best"], make_candidate(acc["log_chance"] + noise, k))
        return make_state(acc["log_chance"] + log(pmf_ratio), best)

    initial_state = make_state(lit(0.0), make_candidate(lit(float("-inf")), min_k))
    return aggregate(
        sequence(min_k, max_k),
        initial_state,
        update_state,
        lambda acc: acc["best"]["outcome"],
    )


def multivariate_hypergeometric(
    counts: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample how many of ``n_draws`` items fall in each category, given a non-empty array of category counts.

    The categories are bisected repeatedly, and one hypergeometric sample splits each group's draws between its halves.
    """

    def make_group(group_counts: Column, group_draws: Column) -> Column:
        return struct(
            group_counts.alias("counts"), group_draws.cast("bigint").alias("draws")
        )

    def split_group(group: Column, group_seed: Column) -> Column:
        group_counts = group["counts"]
        midpoint = shiftright(size(group["counts"]), 1)
        left = F.slice(group_counts, 1, midpoint)
        right = F.slice(group_counts, midpoint + 1, size(group_counts))
        params = struct(
            _sum(left).alias("good"), _sum(right).alias("bad"), group_seed.alias("seed")
        )
        left_draws = let(
            params,
            lambda p: hypergeometric(p["good"], p["bad"], group["draws"], p["seed"]),
        )
        halves = let(
            left_draws,
            lambda n: array(make_group(left, n), make_group(right, group["draws"] - n)),
        )
        return when(midpoint > 0, halves).otherwise(array(group))

    def split_all_groups(groups: Column, depth: Column) -> Column:
        return flatten(
            transform(
                groups, lambda group, i: split_group(group, xxhash64(seed, depth, i))
            )
        )

    depths = sequence(lit(0), ceil(log2(size(counts))))
    return aggregate(
        depths,
        array(make_group(counts, n_draws)),
        split_all_groups,
        lambda groups: groups["draws"],
    )
