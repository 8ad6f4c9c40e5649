"""Group duplicates by computing connected components.

Edges are hashed into partitions of bounded size, and union-find runs on each partition independently. Each vertex
is then merged into the lowest-hash vertex it is connected to in any partition, and the process repeats on the
contracted graph. Edges of high-degree vertices are spread across partitions like any others.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, pmod, xxhash64

from shelfmark.llm.lookup import salted_left_join
from shelfmark.plans.scratch import materialize, release

EDGES_PER_PARTITION = 500_000


def union_find(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each vertex's updated root (its smallest connected vertex) after adding edges ``(src[i], dst[i])``."""
    root = root.copy()
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
    return root


def _union_find_partition(links: pa.Table) -> pa.Table:
    endpoints = pa.chunked_array(links["a"].chunks + links["b"].chunks).combine_chunks()
    hash_order = np.argsort(
        np.concatenate([links["a_hash"].to_numpy(), links["b_hash"].to_numpy()])
    )
    encoded = endpoints.take(hash_order).dictionary_encode()
    vertex_indices = np.empty(len(endpoints), np.intp)
    vertex_indices[hash_order] = encoded.indices.to_numpy()
    root = union_find(
        np.arange(len(encoded.dictionary)), *vertex_indices.reshape(2, -1)
    )
    return pa.table(
        {"vertex": encoded.dictionary, "into": encoded.dictionary.take(root)}
    )


def _merge_targets(links: DataFrame, n_partitions: int, iteration: int) -> DataFrame:
    """Return the merge target (``into``) of each vertex that has an edge."""
    vertex_type = links.schema["a"].dataType.simpleString()
    hashes = {
        f"{endpoint}_hash": xxhash64(endpoint, lit(iteration)) for endpoint in "ab"
    }
    partitions = links.withColumns(
        {**hashes, "part": pmod(xxhash64("a", "b"), lit(n_partitions))}
    ).groupBy("part")
    local_roots = partitions.applyInArrow(
        _union_find_partition, f"vertex {vertex_type}, into {vertex_type}"
    )
    return local_roots.groupBy("vertex").agg(
        min_by("into", xxhash64("into", lit(iteration))).alias("into")
    )


def _contract_edges(links: DataFrame, targets: DataFrame) -> DataFrame:
    # Both sides of these joins are freshly shuffled, so AQE can split partitions skewed by high-degree vertices.
    for endpoint in "ab":
        links = (
            links.join(targets.toDF(endpoint, "into"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("into", endpoint)
        )
    return (
        links.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def label_components(
    links: DataFrame, links_per_part: int = EDGES_PER_PARTITION, iteration: int = 0
) -> DataFrame:
    """Return ``vertex, label`` for each vertex in a two-column edge list, with one unique label per component."""
    links = materialize(links.toDF("a", "b"))
    n_partitions = max(math.ceil(links.count() / links_per_part), 1)
    labels = targets = materialize(
        _merge_targets(links, n_partitions, iteration).toDF("vertex", "label")
    )
    if n_partitions > 1:
        next_labels = label_components(
            _contract_edges(links, targets), links_per_part, iteration + 1
        )
        relabelled = salted_left_join(
            targets,
            next_labels.toDF("label", "later_label"),
            "label",
            spread_by="vertex",
        )
        labels = materialize(
            relabelled.select("vertex", coalesce("later_label", "label").alias("label"))
        )
        release(targets, next_labels)
    release(links)
    return labels


def with_component_ids(
    vertices: DataFrame, vertex_col: str, links: DataFrame
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each vertex's component, to a materialized vertex table."""
    labels = label_components(links)
    labelled = materialize(
        labels.toDF(vertex_col, "label").join(
            vertices.select(vertex_col, "first_id"), vertex_col
        )
    )
    release(labels)
    min_ids = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = salted_left_join(
        labelled, min_ids, "label", spread_by=vertex_col
    ).select(vertex_col, "component_id")
    return vertices.join(components, vertex_col, "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
