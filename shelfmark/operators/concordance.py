"""Keyword-in-context (KWIC) search: find exact phrase matches and their surrounding tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    flatten,
    inline,
    least,
    lit,
    pmod,
    size,
    struct,
    transform,
)

from shelfmark.functions.cleaning import tokens
from shelfmark.functions.columns import array_literal, let
from shelfmark.operators.tfidf import tokenize
from shelfmark.plans.joins import skew_safe_join
from shelfmark.plans.scratch import materialize

CONTEXT_TOKENS = 5
# Fixed number of hash buckets for first tokens, so the prefilter grows only with the distinct phrase lengths.
FILTER_BUCKETS = 2**14


def _hash_bucket(token: Column) -> Column:
    return pmod(F.hash(token), lit(FILTER_BUCKETS))


def phrase_concordance(
    books: DataFrame, phrases: DataFrame, context_size: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return ``phrase_id, file_name, position, left_context, right_context`` for all matches, including overlaps.

    Books are scanned once. A prefilter on hashed first tokens selects candidate start positions and phrase
    lengths. Only those candidates are exploded into rows and joined with the phrases.
    """
    queries = materialize(
        phrases.select("phrase_id", tokens("phrase").alias("words"))
    ).filter(size("words") > 0)
    lengths_by_bucket = [[] for _ in range(FILTER_BUCKETS)]
    for bucket, length in (
        queries.select(_hash_bucket(col("words")[0]), size("words"))
        .distinct()
        .collect()
    ):
        lengths_by_bucket[bucket].append(length)
    length_lookup = array_literal(lengths_by_bucket, "array<int>")

    def extract_candidates(body: Column) -> Column:
        def join_tokens(offset: Column, n_tokens: Column | int) -> Column:
            return array_join(F.slice(body, offset + 1, n_tokens), " ")

        def build_candidate(start: Column, length: Column) -> Column:
            n_before = least(start, lit(context_size))
            return struct(
                join_tokens(start, length).alias("passage"),
                start.cast("bigint").alias("position"),
                join_tokens(start - n_before, n_before).alias("left_context"),
                join_tokens(start + length, context_size).alias("right_context"),
            )

        def get_candidates_at(token: Column, start: Column) -> Column:
            valid_lengths = F.filter(
                length_lookup[_hash_bucket(token)],
                lambda length: start + length <= size(body),
            )
            return transform(
                valid_lengths, lambda length: build_candidate(start, length)
            )

        return flatten(transform(body, get_candidates_at))

    candidates = tokenize(books).select(
        "file_name", inline(let(col("tokens"), extract_candidates))
    )
    normalized_phrases = queries.select(
        "phrase_id", array_join("words", " ").alias("passage")
    )
    matches = skew_safe_join(candidates, normalized_phrases, "passage")
    return matches.select(
        "phrase_id", "file_name", "position", "left_context", "right_context"
    )
