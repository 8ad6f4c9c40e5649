"""Near-duplicate detection for embeddings, using HNSW search with audited recall.

1. Deduplicate and count exact copies, then hash each label's vectors into shards of bounded size.
2. Build and materialize an HNSW graph for each shard.
3. Process each pair of shards within a label in one task, querying one shard's graph with the other's vectors.
   Each shard is also paired with itself. The beam width is first doubled until an audit against brute force passes.
4. Verify candidates in double precision. Each task emits edge counts and a spanning forest rather than all pairs.
5. Merge the forests into connected components.

A label with ``n`` distinct vectors takes about ``n**2 / (2 * shard_size)`` searches, so very large labels should be
partitioned further, for example by cluster.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfmark.llm.batches import lengths_to_offsets
from shelfmark.llm.components import union_find, with_component_ids
from shelfmark.llm.hnsw import BATCH_SIZE, DEGREE, Graph, layer_sizes
from shelfmark.llm.lookup import salted_left_join
from shelfmark.llm.tables import digest
from shelfmark.plans.joins import broadcast_if_small, get_shuffle_partitions
from shelfmark.plans.scratch import materialize, release

SHARD_SIZE = 8192
MATCH_SCHEMA = "vector binary, root binary, n_links bigint, audited_recall double"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and recall settings for the near-duplicate search.

    A recall audit runs ``audit_size`` real queries and as many synthetic ones. If even ``widest_beam`` does not reach
    ``least_recall``, the shard pair falls back to exact comparison.
    """

    least_cosine: float = 0.98
    least_recall: float = 0.99
    audit_size: int = 256
    first_beam: int = 16
    widest_beam: int = 256


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _unit_vectors(shard: pa.Table) -> np.ndarray:
    return _normalize_rows(
        pc.list_flatten(shard["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(shard), -1)
    )


def _link_offsets(n_vectors: int) -> np.ndarray:
    """Return the offsets of each vector's adjacency lists, stored one per layer from the bottom up."""
    return lengths_to_offsets(
        (np.arange(n_vectors)[:, None] < layer_sizes(n_vectors)).sum(axis=1)
    )


def _index_shard(shard: pa.Table) -> pa.Table:
    """Add the shard's HNSW graph as ``leader`` and ``links``. Sorting by digest puts the vectors in random order."""
    shard = shard.sort_by("vector")
    graph = Graph.build(_unit_vectors(shard))
    offsets = _link_offsets(len(shard))
    adjacency = np.empty((offsets[-1], DEGREE), np.int32)
    for level, layer in enumerate(reversed(graph.layers)):
        adjacency[offsets[: len(layer)] + level] = layer
    links = pa.ListArray.from_arrays(offsets * DEGREE, adjacency.ravel())
    return shard.append_column(
        "leader", pa.array(graph.leader, pa.int32())
    ).append_column("links", links)


def _load_graph(shard: pa.Table, vectors: np.ndarray) -> Graph:
    adjacency = pc.list_flatten(shard["links"]).to_numpy().reshape(-1, DEGREE)
    offsets = _link_offsets(len(shard))
    layers = [
        adjacency[offsets[:size] + level]
        for level, size in enumerate(reversed(layer_sizes(len(shard))))
    ]
    return Graph(vectors.astype(np.float32), layers[::-1], shard["leader"].to_numpy())


def tune_beam_width(
    graph: Graph,
    index_vectors: np.ndarray,
    query_vectors: np.ndarray,
    config: SearchConfig,
) -> tuple[int | None, float]:
    """Return the first beam width that passes the audit (None for exact comparison) and its mean recall per query.

    Real matches may be too rare to measure recall, so the audit also generates synthetic queries, each just within
    the similarity threshold of an indexed vector.
    """
    rng = np.random.default_rng(0)
    real_queries, anchors = (
        side[rng.permutation(len(side))[: config.audit_size]]
        for side in (query_vectors, index_vectors)
    )
    noise = (
        0.99
        * math.sqrt(1 - config.least_cosine**2)
        * _normalize_rows(rng.standard_normal(anchors.shape))
    )
    queries = np.vstack([real_queries, _normalize_rows(anchors + noise)])
    is_true_match = queries @ index_vectors.T >= config.least_cosine - 1e-12
    queries = queries[is_true_match.any(axis=1)]
    is_true_match = is_true_match[is_true_match.any(axis=1)]

    beam_width = config.first_beam
    while beam_width <= config.widest_beam:
        is_found = (
            graph.candidates(queries, config.least_cosine, beam_width) & is_true_match
        )
        if (
            recall := np.mean(is_found.sum(axis=1) / is_true_match.sum(axis=1))
        ) >= config.least_recall:
            return beam_width, float(recall)
        beam_width *= 2
    return None, 1.0


def _verify_candidates(
    is_candidate: np.ndarray,
    query_vectors: np.ndarray,
    index_vectors: np.ndarray,
    min_cosine: float,
):
    """Return the row and column indices of candidates whose double-precision cosine meets the threshold."""
    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    is_match = is_candidate[np.ix_(rows, columns)] & (
        query_vectors[rows] @ index_vectors[columns].T >= min_cosine
    )
    matched_rows, matched_columns = np.nonzero(is_match)
    return rows[matched_rows], columns[matched_columns]


def _match_shards(shard_pair: pa.Table, config: SearchConfig) -> pa.Table:
    """Query the ``host`` shard's graph with the ``guest`` shard's vectors, returning one row per matched vector."""
    shard_pair = shard_pair.sort_by([("shard", "ascending"), ("vector", "ascending")])
    vectors = _unit_vectors(shard_pair)
    copies = shard_pair["copies"].to_numpy()
    n_indexed = pc.sum(pc.equal(shard_pair["shard"], shard_pair["host"])).as_py()
    index_vectors = vectors[:n_indexed]
    query_offset = n_indexed % len(shard_pair)
    graph = _load_graph(shard_pair[:n_indexed], index_vectors)
    beam_width, recall = tune_beam_width(
        graph, index_vectors, vectors[query_offset:], config
    )

    root = np.arange(len(shard_pair))
    n_links = np.zeros(len(shard_pair), np.int64)
    for start in range(query_offset, len(shard_pair), BATCH_SIZE):
        batch = np.arange(start, min(start + BATCH_SIZE, len(shard_pair)))
        # Within one shard, count each pair only once, from the vector with the higher index.
        is_candidate = np.arange(n_indexed) < batch[:, None]
        if beam_width:
            is_found = graph.candidates(vectors[batch], config.least_cosine, beam_width)
            is_candidate &= (
                is_found
                if query_offset
                else is_found | (graph.leader[batch, None] == graph.leader)
            )
        rows, neighbours = _verify_candidates(
            is_candidate, vectors[batch], index_vectors, config.least_cosine
        )
        np.add.at(n_links, batch[rows], copies[neighbours])
        np.add.at(n_links, neighbours, copies[batch[rows]])
        root = union_find(root, batch[rows], neighbours)

    columns = [
        shard_pair["vector"],
        shard_pair["vector"].take(root),
        n_links,
        np.full(len(shard_pair), recall),
    ]
    return pa.table(
        columns, names=["vector", "root", "n_links", "audited_recall"]
    ).filter(n_links > 0)


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding`` with digests of the comparison ``group`` and the ``vector`` (null if invalid)."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return embeddings.select(
        "vec_id",
        "embedding",
        digest(to_json(struct("label", F.size("embedding")))).alias("group"),
        when(is_valid, digest(to_json(struct("label", "embedding")))).alias("vector"),
    )


def _find_matches(
    deduplicated: DataFrame, config: SearchConfig, shard_size: int
) -> DataFrame:
    """Search every shard pair within each group and return the materialized matches."""
    n_partitions = get_shuffle_partitions(deduplicated.sparkSession)
    shard_counts = materialize(
        deduplicated.groupBy("group").agg(
            ceil(count("*") / shard_size).alias("n_shards")
        )
    )
    sharded = deduplicated.drop("first_id").join(
        broadcast_if_small(shard_counts), "group"
    )
    sharded = sharded.withColumn("shard", pmod(xxhash64("vector"), col("n_shards")))
    shards = sharded.repartition(n_partitions, "group", "shard").groupBy(
        "group", "shard"
    )
    indexed = materialize(
        shards.applyInArrow(
            _index_shard, f"{sharded.schema.toDDL()}, leader int, links array<int>"
        )
    )

    def match_pair(shard_pair: pa.Table) -> pa.Table:
        return _match_shards(shard_pair, config)

    replicated = indexed.withColumn(
        "partner", explode(sequence(lit(0), col("n_shards") - 1))
    ).withColumns(
        {
            "host": least("shard", "partner"),
            "guest": greatest("shard", "partner"),
            "links": when(col("shard") <= col("partner"), col("links")),
        }
    )
    shard_pairs = replicated.repartition(
        n_partitions, "group", "host", "guest"
    ).groupBy("group", "host", "guest")
    matches = materialize(shard_pairs.applyInArrow(match_pair, MATCH_SCHEMA))
    release(shard_counts, indexed)
    return matches


def find_near_duplicates(
    embeddings: DataFrame,
    config: SearchConfig = SearchConfig(),
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept, audited_recall`` for each ``vec_id, embedding, label`` row.

    Only vectors with the same label and dimension are compared. A row has no matches if its label or vector is
    null, or the vector is empty, zero or has a null or non-finite element. Duplicate rows match each other.

    ``n_links`` counts the other rows that match directly. ``component_id`` is the minimum id in the connected
    component, and ``kept`` flags the rows with that id. ``audited_recall`` is the lowest recall among the searches
    that found the row's matches, or null if no search found any.
    """
    if not 0 < config.least_cosine <= 1:
        raise ValueError(
            f"The least cosine must lie above 0 and at most at 1: {config.least_cosine}"
        )
    hashed = materialize(_with_digests(embeddings))
    first_values = [first(name).alias(name) for name in ("group", "embedding")]
    grouped = hashed.filter(col("vector").isNotNull()).groupBy("vector")
    deduplicated = materialize(
        grouped.agg(
            *first_values, count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
    )

    matches = _find_matches(deduplicated, config, shard_size)
    links = matches.filter(col("vector") != col("root")).select("vector", "root")
    match_stats = matches.groupBy("vector").agg(
        F.sum("n_links").alias("n_links"),
        F.min("audited_recall").alias("audited_recall"),
    )
    vectors = with_component_ids(
        deduplicated.select("vector", "copies", "first_id"), "vector", links
    )
    vectors = vectors.join(match_stats, "vector", "left")
    joined = salted_left_join(
        hashed.select("vec_id", "vector"), vectors, "vector", spread_by="vec_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        (coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        "audited_recall",
    )
