"""Near-duplicate detection using SimHash and a meet-in-the-middle search.

Two fingerprints within Hamming distance d share a *variant* within ceil(d / 2) bits of both. Each distinct
fingerprint therefore emits all variants within that radius, equal variants are shuffled to the same partition,
and the colliding fingerprints are verified.

A maximum distance of 3 gives 2,081 variants per fingerprint, most of which share a prefix. The shuffle key is
therefore a variant's low-bit prefix (its *cell*), and all variants of one fingerprint in one cell are shuffled as
a single row that the receiving task expands. A skewed cell's key is extended until the cell fits in a task. This
always terminates, because the number of fingerprints sharing a full variant cannot exceed the number of variants
per fingerprint.
"""

import math
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    explode,
    isnull,
    lit,
    shiftleft,
    struct,
    to_json,
    xxhash64,
)

from shelfmark.functions.columns import array_literal
from shelfmark.llm.components import union_find, with_component_ids
from shelfmark.llm.lookup import salted_left_join
from shelfmark.llm.tables import null_to_empty, row_struct
from shelfmark.plans.joins import broadcast_if_small, get_shuffle_partitions
from shelfmark.plans.scratch import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLES_PER_BATCH = 65_536

# The maximum number of variants that one task expands at a time.
VARIANTS_PER_CELL = 2_000_000
MIN_CELL_BITS = 10
EXTRA_CELL_BITS = 4


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    ).astype(">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if it is set in the XXH64 of over half of the word shingles.

    Only A to Z are lower-cased, and every occurrence of a shingle is counted. A text shorter than a shingle is
    treated as one shingle. Null texts and texts with no words have fingerprint 0.
    """

    def compute_simhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return arrow_udf(compute_simhashes, "bigint")(null_to_empty(text).cast("binary"))


def _flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return every bitmask with at most ``max_flips`` of the given bits set."""
    masks = [
        sum(1 << bit for bit in subset)
        for n in range(max_flips + 1)
        for subset in combinations(bits, n)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, n) for n in range(radius + 1))


def _extend_cell_key(variants: DataFrame, bits: range, radius: int) -> DataFrame:
    """Extend the ``cell`` key with each variant of ``bits``. ``spare`` is the number of flips left for later bits."""
    masks = array_literal(
        [_flip_masks(bits, n_flips).tolist() for n_flips in range(radius + 1)],
        "array<bigint>",
    )
    original_bits = col("fingerprint").bitwiseAND(
        shiftleft(lit(2 ** len(bits) - 1).cast("bigint"), bits.start)
    )
    return variants.withColumn("flip", explode(masks[col("spare")])).select(
        "fingerprint",
        lit(bits.stop).alias("cell_bits"),
        col("cell").bitwiseOR(original_bits.bitwiseXOR(col("flip"))).alias("cell"),
        (col("spare") - bit_count("flip")).alias("spare"),
    )


def _variant_cells(
    fingerprints: DataFrame, radius: int, max_cell_variants: int
) -> DataFrame:
    """Bucket all variants within ``radius`` bits of the fingerprints into one row per fingerprint and cell."""
    n_cells = (
        2 * fingerprints.count() * _hamming_ball_size(BITS, radius) // max_cell_variants
    )
    bits = range(max(n_cells.bit_length(), MIN_CELL_BITS))
    variants = fingerprints.select(
        "fingerprint", lit(0).cast("bigint").alias("cell"), lit(radius).alias("spare")
    )
    completed = []
    while True:
        variants = _extend_cell_key(variants, bits, radius)
        variant_counts = array_literal(
            [_hamming_ball_size(BITS - bits.stop, n) for n in range(radius + 1)],
            "bigint",
        )
        cell_sizes = variants.groupBy("cell").agg(
            F.sum(variant_counts[col("spare")]).alias("load")
        )
        skewed_cells = materialize(
            cell_sizes.filter(col("load") > max_cell_variants).select("cell")
        )
        if bits.stop == BITS or skewed_cells.count() == 0:
            return reduce(DataFrame.unionByName, completed, variants)
        skewed_cells = broadcast_if_small(skewed_cells)
        completed.append(variants.join(skewed_cells, "cell", "left_anti"))
        variants = variants.join(skewed_cells, "cell", "left_semi")
        bits = range(bits.stop, min(bits.stop + EXTRA_CELL_BITS, BITS))


def _find_collisions(
    bases: np.ndarray, flips_left: np.ndarray, flip_masks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct candidate pairs, linking each row that shares a variant to the row nearest that variant.

    ``bases`` holds each row's fingerprint with its prefix replaced by the cell key. If two rows collide at a
    variant on a shortest path between them, both are within the maximum distance of that variant's nearest row,
    so these pairs give the same connected components as all pairs would.
    """
    row_groups = [
        np.flatnonzero(flips_left == n).astype(np.int32) for n in range(len(flip_masks))
    ]
    variants = np.concatenate(
        [
            (bases[rows, None] ^ masks).ravel()
            for rows, masks in zip(row_groups, flip_masks)
        ]
    )
    row_ids = np.concatenate(
        [np.repeat(rows, len(masks)) for rows, masks in zip(row_groups, flip_masks)]
    )
    order = np.argsort(variants)
    is_duplicate = np.diff(variants[order]) == 0
    collisions = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    prefix_flips = len(flip_masks) - 1 - flips_left[row_ids[collisions]]
    suffix_flips = np.bitwise_count(
        (variants[collisions] ^ bases[row_ids[collisions]]).view(np.uint64)
    )
    collisions = collisions[
        np.lexsort(
            (row_ids[collisions], prefix_flips + suffix_flips, variants[collisions])
        )
    ]
    nearest = collisions[np.searchsorted(variants[collisions], variants[collisions])]
    return np.divmod(
        np.unique(row_ids[collisions].astype(np.int64) * len(bases) + row_ids[nearest]),
        len(bases),
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_variants: int = VARIANTS_PER_CELL,
) -> DataFrame:
    """Return ``a, b`` edges that connect near-duplicates among distinct fingerprints.

    The edges give the same connected components as all pairs within ``max_distance`` bits. Each cell emits a
    spanning forest of its verified pairs, which avoids listing every pair in a cluster of near-duplicates.
    """
    radius = math.ceil(max_distance / 2)
    mask_cache: dict[int, list[np.ndarray]] = {}

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        cell_bits = cell["cell_bits"][0].as_py()
        hashes = cell["fingerprint"].to_numpy()
        if cell_bits not in mask_cache:
            mask_cache[cell_bits] = [
                _flip_masks(range(cell_bits, BITS), n_flips)
                for n_flips in range(radius + 1)
            ]
        bases = (hashes >> cell_bits << cell_bits) | cell["cell"].to_numpy()
        left, right = _find_collisions(
            bases, cell["spare"].to_numpy(), mask_cache[cell_bits]
        )
        is_match = (
            np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64))
            <= max_distance
        )
        roots = hashes[
            union_find(np.arange(len(hashes)), left[is_match], right[is_match])
        ]
        return pa.table({"a": hashes, "b": roots}).filter(hashes != roots)

    cells = _variant_cells(fingerprints, radius, max_cell_variants)
    repartitioned = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), "cell_bits", "cell"
    )
    return repartitioned.groupBy("cell_bits", "cell").applyInArrow(
        find_cell_edges, "a bigint, b bigint"
    )


def _fingerprint_groups(
    hashes: DataFrame, member_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum member (``first_id``) and its group's (``component_id``)."""
    distinct = materialize(
        hashes.groupBy("fingerprint").agg(F.min(member_col).alias("first_id"))
    )
    return with_component_ids(
        distinct, "fingerprint", find_near_duplicate_edges(distinct, max_distance)
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every ``doc_id, text`` row, including duplicates.

    ``component_id`` is the smallest id reachable in steps of at most ``max_distance`` bits. It is null only if
    every id in the group is null. Null and empty texts have fingerprint 0 and are matched like any other text.
    """
    hashes = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    groups = _fingerprint_groups(hashes, "doc_id", max_distance).select(
        "fingerprint", "component_id"
    )
    return salted_left_join(hashes, groups, "fingerprint", spread_by="doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each :func:`near_duplicates` group.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    member = struct(
        isnull("doc_id").alias("has_no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    hashes = docs.select(
        member.alias("member"), fingerprint("text", shingle_words).alias("fingerprint")
    )
    groups = _fingerprint_groups(hashes, "member", max_distance)
    # A string key lets the deduplication and the join share one shuffle of the texts; a struct key does not.
    canonical_keys = groups.filter(col("first_id") == col("component_id")).select(
        to_json("first_id").alias("member")
    )
    deduped = docs.select(to_json(member).alias("member"), row_struct()).dropDuplicates(
        ["member"]
    )
    return deduped.join(canonical_keys, "member", "left_semi").select("row.*")
