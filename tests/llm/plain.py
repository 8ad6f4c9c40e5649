"""Naive reference implementations of the operators, written from their specifications."""

import hashlib
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import xxhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_component_ids(ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Return the minimum ID in each vertex's connected component, given an adjacency matrix."""
    min_ids = np.array(ids)
    while not np.array_equal(
        updated_ids := np.where(adjacency, min_ids, min_ids[:, None]).min(axis=1),
        min_ids,
    ):
        min_ids = updated_ids
    return min_ids.tolist()


def simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_groups(
    ids: list[int], fingerprints: list[int], radius: int = 3
) -> list[int]:
    unsigned = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return connected_component_ids(
        ids, np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius
    )


def cosine_groups(rows: list[tuple], threshold: float = 0.98) -> list[tuple]:
    """Return ``vec_id, n_links, component_id, kept`` for ``vec_id, embedding, label`` rows with valid vectors."""
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors.astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= threshold) & (labels[:, None] == labels)
    min_ids = connected_component_ids(ids, adjacency)
    return [
        (int(i), int(n), min_id, i == min_id)
        for i, n, min_id in zip(ids, adjacency.sum(axis=1) - 1, min_ids)
    ]


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *match.span())
            for match in re.finditer(assign_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def mix_targets(sizes: Counter) -> dict[str | None, float]:
    """Allocate 150% of the total size across sources by cyclic weights 5, 2, 1, capping each at twice its size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    active_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            source: budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return {
                source: float(target) for source, target in (targets | shares).items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del active_weights[source]
