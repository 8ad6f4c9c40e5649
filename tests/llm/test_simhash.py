"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import defaultdict

import pytest

from shelfmark.llm import simhash
from shelfmark.llm.components import label_components
from tests.helpers import assert_same_rows, table
from tests.llm import plain
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_column_shuffles,
)

ORIGINAL = generate_text(1, 900).split()
NEAR_DUPLICATE_ROWS = [
    (100 + i, " ".join([*ORIGINAL[: 20 * i], "changed", *ORIGINAL[20 * i + 1 :]]))
    for i in range(25)
]
DUPLICATE_ROWS = [
    (
        300 - i,
        generate_text(2).upper() if i % 2 else generate_text(2).replace(" ", "\n\t"),
    )
    for i in range(30)
]


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def partition(pairs) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def test_fingerprints_and_groups_match_brute_force(spark):
    rows = (
        [row for row in EDGE_CASE_TEXTS if row[0] is not None]
        + NEAR_DUPLICATE_ROWS
        + DUPLICATE_ROWS
    )
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [signed(plain.simhash(text)) for _, text in rows]
    groups = plain.hamming_groups(doc_ids, fingerprints)
    assert len(set(groups)) < len(set(fingerprints))

    null_id_rows = [(None, generate_text(9)), (None, "")]
    expected = [
        *zip(doc_ids, fingerprints, groups),
        (None, signed(plain.simhash(generate_text(9))), None),
        (None, 0, 1),
    ]
    assert_same_rows(
        simhash.near_duplicates(documents(spark, rows + null_id_rows)), expected
    )


@pytest.mark.parametrize(
    ("radius", "cell_variants"), [(3, 40_000), (2, simhash.VARIANTS_PER_CELL)]
)
def test_groups_match_brute_force_with_random_bit_flips_and_skewed_cells(
    spark, radius, cell_variants
):
    rng = random.Random(radius)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = centres + [
        flip_random_bits(centre, 1 + i % 5) for i, centre in enumerate(centres)
    ]
    fingerprints += [flip_random_bits(centres[0], 2 + i % 3) for i in range(70)] + [
        centres[1] ^ 0b111,
        centres[2] ^ 0b111 << 61,
    ]
    fingerprints = sorted(set(map(signed, fingerprints)))

    edges_df = simhash.find_near_duplicate_edges(
        table(spark, zip(fingerprints), "fingerprint bigint"), radius, cell_variants
    )
    expected = partition(
        zip(fingerprints, plain.hamming_groups(fingerprints, fingerprints, radius))
    )
    assert partition(label_components(edges_df).collect()) == expected


@pytest.mark.parametrize("step", [0b111 << 20, 0b111 << 61])
def test_keeps_distance_three_edge_when_both_endpoints_have_closer_neighbours(
    spark, step
):
    chain = [1 << 30, 1 << 40 | step, 0, step]
    # The second chain is distant in Hamming space and reversed, so no processing order favours both chains.
    chains = [
        list(map(signed, chain)),
        [signed(value ^ 0xFF << 48) for value in reversed(chain)],
    ]
    fingerprints_df = table(
        spark, zip(chains[0] + chains[1]), "fingerprint bigint"
    ).coalesce(1)
    assert partition(
        label_components(simhash.find_near_duplicate_edges(fingerprints_df)).collect()
    ) == set(map(frozenset, chains))


def test_labels_path_and_star_components_spanning_partitions(spark):
    path = random.Random(0).sample(range(60), 60)
    edges_df = table(
        spark,
        [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 199))],
        "a int, b int",
    )
    labels_df = label_components(edges_df, links_per_part=40)
    assert partition(labels_df.collect()) == {
        frozenset(path),
        frozenset(range(100, 200)),
    }


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS + DUPLICATE_ROWS + [(None, generate_text(2))]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {*EDGE_CASE_TEXTS, DUPLICATE_ROWS[-1]}
        - {EDGE_CASE_TEXTS[1], EDGE_CASE_TEXTS[2]},
    )


def test_deduplication_shuffles_text_column_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        len(
            find_column_shuffles(
                simhash.drop_near_duplicates(documents(spark, DUPLICATE_ROWS)), "text"
            )
        )
        == 1
    )


def test_empty_input_has_no_duplicates(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
