"""Brute-force Python reference implementations used to verify the Spark results."""

import math
import re
from collections import Counter

import numpy as np
import regex

from tests.helpers import read_table_rows


def body_tokens(text: str | None) -> list[str]:
    text = text or ""
    if start_marker := re.search(r"(?i)\*{3}\s*start of", text):
        text = text[start_marker.end() :]
    if end_marker := re.search(r"(?i)\*{3}\s*(start|end) of", text):
        text = text[: end_marker.start()]
    return regex.findall(r"[\p{L}\p{N}_]+", text.lower())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def normalized_tfidf(data_dir: str) -> tuple[list[str], np.ndarray]:
    """Return the book file names and a dense matrix with one L2-normalized TF-IDF row per book."""
    stop_words = {row["word"] for row in read_table_rows(data_dir, "stop_words")}
    term_counts = {
        row["file_name"]: Counter(
            token for token in body_tokens(row["text"]) if token not in stop_words
        )
        for row in read_table_rows(data_dir, "book_files")
    }
    doc_freq = Counter(term for terms in term_counts.values() for term in terms)
    term_index = {term: i for i, term in enumerate(doc_freq)}
    matrix = np.zeros((len(term_counts), len(term_index)))
    for row, terms in zip(matrix, term_counts.values()):
        for term, tf in terms.items():
            row[term_index[term]] = tf * math.log(
                (len(term_counts) + 1) / (doc_freq[term] + 1)
            )
    return list(term_counts), normalize_rows(matrix)


def edge_counts(
    records: list[tuple[str, int]], window: int
) -> tuple[list[str], np.ndarray]:
    """Return the sorted authors and an adjacency matrix of the edge counts between them."""
    authors = sorted({author for author, _ in records})
    counts = np.zeros((len(authors), len(authors)))
    for src_author, src_year in records:
        for dst_author, dst_year in records:
            if src_author != dst_author and abs(src_year - dst_year) <= window:
                counts[authors.index(src_author), authors.index(dst_author)] += 1
    return authors, counts


def shortest_path_lengths(adjacency: np.ndarray) -> np.ndarray:
    """Compute all-pairs shortest path lengths with Floyd-Warshall. Unreachable pairs have infinite distance."""
    distances = np.where(adjacency, 1, np.inf)
    np.fill_diagonal(distances, 0)
    for k in range(len(distances)):
        distances = np.minimum(distances, distances[:, [k]] + distances[k])
    return distances


def modularity(adjacency: np.ndarray, labels: list) -> float:
    edge_fractions = adjacency / adjacency.sum()
    same_community = np.array(
        [[src_label == dst_label for dst_label in labels] for src_label in labels]
    )
    return (
        edge_fractions
        - np.outer(edge_fractions.sum(axis=1), edge_fractions.sum(axis=0))
    )[same_community].sum()
