"""Mixing sources to target weights, in built-in expressions only.

1. A budget of words is shared among the sources by weight, no source being repeated beyond a limit.
2. Each source's documents are put in a seeded random order. That order, repeated as far as the target needs,
   is cut into blocks of equal length, whose number is the source's exact quota.
3. A binary tree over the output shards divides the quotas. Every node draws its left half's share from the
   multivariate hypergeometric distribution, so shards are equal in size and composed as if all blocks had been
   shuffled together, although only counts were handled.
4. Each shard takes its own range of every source's permuted blocks, and shuffles their documents locally.

Until the very end only ids and sizes move, and a large source is numbered by many tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zip_with,
)

from shelfmark.functions.columns import array_literal, let, total
from shelfmark.llm.hypergeometric import multivariate_hypergeometric
from shelfmark.llm.tables import WORD, digest, null_to_empty, row_struct
from shelfmark.plans.joins import broadcast_if_small, get_shuffle_partitions
from shelfmark.plans.ranking import with_position, with_running_totals
from shelfmark.plans.scratch import materialize

# A node of the tree holds one count per source in a single row, so their number is checked against this.
MAX_SOURCES = 1_000_000
MIN_SHARDS = 64
WORDS_PER_SHARD = 2**25
LEVELS_PER_SHUFFLE = 6
LARGE_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixConfig:
    """The mix has ``budget`` times the corpus's words, and holds no source more than ``max_epochs`` times.

    Without ``n_shards``, there are enough shards for each to hold at most about ``WORDS_PER_SHARD``.
    """

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    n_shards: int | None = None
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``documents`` has ``doc_id, size, source_size, target, place`` for every input row. ``draws`` has ``doc_id,
    place, epoch, taken, shard, position`` for every use of a document, of which it takes the first ``taken``
    words. ``place`` tells documents with words apart even if their ids do not.
    """

    documents: DataFrame
    draws: DataFrame
    n_shards: int

    def usage(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken, shards`` for every input row, over all its draws."""
        used = self.draws.groupBy("place").agg(
            F.sum("taken").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        with_words = self.documents.filter(col("size") > 0).join(used, "place", "left")
        return with_words.unionByName(
            self.documents.filter(col("size") == 0), allowMissingColumns=True
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            coalesce("shards", array()).alias("shards"),
        )


def repeating_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """``source, weight``: the pattern, repeated over the sources in code point order with null last."""
    sources = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    return sources.select(
        "source",
        array_literal(pattern, "double")[col("position") % len(pattern)].alias(
            "weight"
        ),
    )


def _source_key() -> Column:
    """A key of fixed size under which the null source joins like any other."""
    return digest(to_json(struct("source"))).alias("source_key")


def _with_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each source's ``target``: the words per unit of weight rise until they absorb the full sources' excess."""
    n_sources, n_words = sources.agg(count("*"), total("source_size")).first()
    if n_sources > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES:,} sources, not {n_sources:,}; group them first"
        )
    limit = (col("source_size") * recipe.max_epochs).cast("double")
    level = 0.0
    while True:
        is_full = col("weight") * level >= limit
        totals = total(when(is_full, limit)), total(when(~is_full, col("weight")))
        settled, open_weight = sources.agg(*totals).first()
        raised = (
            (recipe.budget * n_words - settled) / open_weight if open_weight else level
        )
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", least(limit, col("weight") * level))
        level = raised


def _source_quotas(
    sizes: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """One row per source: its ``target``, that in whole ``words`` and as a ``quota`` of blocks, and its ``start``."""
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    given = weights.groupBy(_source_key()).agg(F.max(weight).alias("weight"))
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        materialize(sources.join(given, "source_key", "left").fillna({"weight": 0.0})),
        recipe,
    )
    words = F.round("target").cast("bigint")
    return with_running_totals(sources, ["source_key"], end=col("source_size")).select(
        "source_key",
        "source_size",
        "target",
        (col("end") - col("source_size")).alias("start"),
        words.alias("words"),
        ceil(words / recipe.block_words).alias("quota"),
    )


def _block_range(source_key: Column, first_block: Column, n_blocks: Column) -> Column:
    return struct(
        source_key.alias("source_key"),
        first_block.alias("first_block"),
        n_blocks.alias("n_blocks"),
    )


def _split_node(n_blocks: int, n_shards: int, seed: int) -> Column:
    """The two halves of a node that covers the shards from ``shard`` up to ``end_shard`` and holds ``shares``."""
    first, end = col("shard"), col("end_shard")
    middle = shiftright(first + end, 1)

    def blocks_before(shard: Column) -> Column:
        return shard * (n_blocks // n_shards) + least(shard, lit(n_blocks % n_shards))

    def node(start: Column, stop: Column, shares: Column) -> Column:
        held = F.filter(shares, lambda share: share["n_blocks"] > 0)
        return struct(
            start.alias("shard"), stop.alias("end_shard"), held.alias("shares")
        )

    def halves(drawn: Column) -> Column:
        left = zip_with(
            "shares",
            drawn,
            lambda it, n: _block_range(it["source_key"], it["first_block"], n),
        )
        right = zip_with(
            "shares",
            drawn,
            lambda it, n: _block_range(
                it["source_key"], it["first_block"] + n, it["n_blocks"] - n
            ),
        )
        return array(node(first, middle, left), node(middle, end, right))

    room = blocks_before(middle) - blocks_before(first)
    return let(
        multivariate_hypergeometric(
            col("shares.n_blocks"), room, xxhash64(lit(seed), first, end)
        ),
        halves,
    )


def split_quotas(quotas: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """``shard, source_key, first_block, n_blocks``: the ``quota`` of each ``source_key``, divided among shards.

    A source's ranges are disjoint and cover its quota. The shards differ in size by one block at most.
    """
    children = _split_node(quotas.agg(total("quota")).first()[0], n_shards, seed)
    everything = _block_range(col("source_key"), lit(0).cast("bigint"), col("quota"))
    nodes = quotas.filter(col("quota") > 0).agg(
        lit(0).cast("bigint").alias("shard"),
        lit(n_shards).cast("bigint").alias("end_shard"),
        sort_array(collect_list(everything)).alias("shares"),
    )
    for levels_below in reversed(range((n_shards - 1).bit_length())):
        nodes = nodes.filter(F.size("shares") > 0).select(inline(children))
        if levels_below % LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "shard"
            )
    return nodes.select("shard", inline("shares"))


def _permute_block(block: Column, seed: int) -> Column:
    """A block's number in a seeded permutation of its source's quota, with which no larger prime shares a factor."""
    scattered = block.cast("decimal(17, 0)") * LARGE_PRIME + xxhash64(
        lit(seed), "source_key"
    )
    return pmod(scattered, greatest("quota", lit(1))).cast("bigint")


def _draw_documents(
    documents: DataFrame, recipe: MixConfig, whole_documents: bool
) -> DataFrame:
    """Every use of a document within its source's target, with the permuted ``block`` in which it begins."""
    begins = (
        col("epoch") * col("source_size") + col("place") - col("size") - col("start")
    )
    taken = least("size", col("words") - begins)
    if whole_documents:
        taken = when(2 * taken >= col("size"), col("size"))
    uses = documents.withColumn(
        "epoch", explode(sequence(lit(0), lit(recipe.max_epochs - 1)))
    )
    block = _permute_block(floor(begins / recipe.block_words), recipe.seed).alias(
        "block"
    )
    return uses.select(
        "doc_id", "source_key", "place", "epoch", taken.alias("taken"), block
    ).filter("taken > 0")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    recipe: MixConfig = MixConfig(),
    whole_documents: bool = False,
) -> MixPlan:
    """Plan a mix of ``doc_id, source, text`` rows by a table of ``source, weight``. Reruns give the same plan.

    Each source meets its target to the word, by taking only a part of the last document drawn. With
    ``whole_documents``, that document is instead taken whole if at least half of it fits, and else not at all.

    Null is a source like any other, and a source without a positive weight gives nothing. Null and wordless
    texts have size 0 and are never drawn. Repeated rows are separate documents.
    """
    size = regexp_count(null_to_empty("text"), lit(WORD)).cast("bigint")
    sizes = materialize(docs.select("doc_id", _source_key(), size.alias("size")))
    quotas = materialize(_source_quotas(sizes, weights, recipe))

    permutation = [
        "source_key",
        xxhash64(lit(recipe.seed), "doc_id", "size"),
        "doc_id",
        "size",
    ]
    placed = with_running_totals(sizes, permutation, place=col("size"))
    documents = materialize(placed.join(broadcast_if_small(quotas), "source_key"))

    n_shards = recipe.n_shards or max(
        math.ceil(quotas.agg(total("words")).first()[0] / WORDS_PER_SHARD), MIN_SHARDS
    )
    block = explode(sequence("first_block", col("first_block") + col("n_blocks") - 1))
    blocks = split_quotas(quotas, n_shards, recipe.seed).select(
        "source_key", "shard", block.alias("block")
    )
    shuffled = Window.partitionBy("shard").orderBy(
        xxhash64(lit(recipe.seed), "place", "epoch"), "place", "epoch"
    )
    # The blocks all stem from one row, so the planner would take them for few enough to broadcast.
    draws = _draw_documents(documents, recipe, whole_documents).join(
        blocks.hint("merge"), ["source_key", "block"]
    )
    position = (row_number().over(shuffled) - 1).alias("position")
    return MixPlan(
        documents.select("doc_id", "size", "source_size", "target", "place"),
        draws.select("doc_id", "place", "epoch", "taken", "shard", position),
        n_shards,
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """The mixed corpus: whole rows with all their columns, once per draw, each shard as one partition in its order."""
    # Rows go by their content here, since ids may be null or repeated.
    rows = docs.select(row_struct()).withColumn("doc_id", digest(to_json("row")))
    mix = plan_mix(
        rows.select("doc_id", "row.source", "row.text"),
        weights,
        recipe,
        whole_documents=True,
    )
    mixed = rows.dropDuplicates(["doc_id"]).join(mix.draws, "doc_id")
    shards = mixed.repartitionById(mix.n_shards, col("shard").cast("int"))
    return shards.sortWithinPartitions("position").select("row.*")
