"""Size-limited stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from shelfmark.functions.columns import uniform_hash
from shelfmark.plans.joins import broadcast_if_small
from shelfmark.plans.scratch import materialize, release


@dataclass(frozen=True)
class SampleLimit:
    """Maximum row count and total text size in bytes for a sample. Texts are never truncated to fit."""

    rows: int
    text_bytes: int = 32 * 1024 * 1024


def assign_fold(n_folds: int) -> Column:
    """Assign each row to a fold using the CRC-32 of its ``doc_id`` as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def stratified_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> pa.Table:
    """Sample ``text, label`` rows in reproducible random order, roughly balancing labels where counts allow.

    ``labels`` has ``doc_id, label``, and ``docs`` has ``doc_id, text`` and optionally the same ``label``. Only the
    selected texts are shuffled. Rows with a null id or label, empty texts and duplicates are excluded.
    """
    labels = labels.dropna()
    label_counts = materialize(labels.groupBy("label").count())
    # Each label has about one row per unit of priority, so the filter leaves few rows to sort.
    priority = uniform_hash("doc_id", "label") * col("count")
    ranked = labels.join(broadcast_if_small(label_counts), "label").select(
        "doc_id", "label", priority.alias("priority")
    )
    selected = (
        ranked.filter(col("priority") < 4 * limit.rows)
        .orderBy("priority")
        .limit(limit.rows)
    )

    texts = docs.filter(octet_length("text").between(1, limit.text_bytes))
    joined = texts.join(
        broadcast(selected), [name for name in labels.columns if name in docs.columns]
    )
    deduped = joined.groupBy("text", "label").agg(F.min("priority").alias("priority"))
    sample = materialize(
        deduped.withColumn(
            "turn", struct("priority", xxhash64("text", "label").alias("hash"))
        )
    )

    candidates = (
        sample.select("turn", octet_length("text").alias("size"))
        .orderBy("turn")
        .limit(limit.rows)
        .collect()
    )
    n_within_limit = np.count_nonzero(
        np.cumsum([row.size for row in candidates]) <= limit.text_bytes
    )
    last_priority, last_hash = (
        candidates[n_within_limit - 1].turn if candidates else (0.0, 0)
    )
    cutoff = struct(
        lit(last_priority).alias("priority"),
        lit(last_hash).cast("bigint").alias("hash"),
    )
    collected = (
        sample.filter(col("turn") <= cutoff).select("text", "label", "turn.*").toArrow()
    )
    release(label_counts, sample)
    return collected.sort_by([("priority", "ascending"), ("hash", "ascending")]).select(
        ["text", "label"]
    )
