"""Check queries against hand-computed results on a small archive. All names and texts are synthetic.

book    author  year  body
10.txt  Ann     2000  apple apple pear
b.txt   Bob     2003  apple plum
c.txt   Cy      2007  plum the plum
d.txt   Di      2000  fig        (excluded from the author network because the date has no day)
e.txt   (null text)
"""

import math

import pytest

from shelfmark.queries.index import QUERIES
from tests.helpers import assert_same_rows, write_parquet
from tests.odd_archive import STORED_AT, make_book_text, make_delivery

TABLES = {
    "book_files": [
        ("10.txt", make_book_text("apple apple pear", "Ann", "May 1, 2000"), STORED_AT),
        ("b.txt", make_book_text("apple plum", "Bob", "May 1, 2003"), STORED_AT),
        (
            "c.txt",
            make_book_text("plum the plum", "Cy", "May 1, 2007", "French"),
            STORED_AT,
        ),
        ("d.txt", make_book_text("fig", "Di", "May, 2000"), STORED_AT),
        ("e.txt", None, STORED_AT),
    ],
    "text_lines": [
        ("x.txt", 20, "Title: Late"),
        ("x.txt", 0, "Title: Oak"),
        ("x.txt", 40, "the oak's Oak"),
        ("y.txt", 0, "Release Date: May, 1999"),
        ("y.txt", 30, None),
    ],
    "lyric_lines": [("song.txt", 0, "la")] * 2,
    "book_arrivals": [
        make_delivery(1, "b.txt", "delete", 1, None),
        make_delivery(
            2, "f.txt", "put", 1, make_book_text("kiwi", "Flo", "May 1, 1999")
        ),
    ],
    "stop_words": [("the",)],
    "search_phrases": [(1, "Apple!"), (2, "the, PLUM"), (3, None), (4, "pear apple")],
}

# IDF for document frequencies of 1 and 2 out of five books, and the L2 norms of two books' TF-IDF vectors.
RARE, COMMON = math.log(6 / 2), math.log(6 / 3)
ANN = math.hypot(2 * COMMON, RARE)
BOB = math.hypot(COMMON, COMMON)
ANN_TO_BOB = 2 * COMMON * COMMON / (ANN * BOB)
BOB_TO_CY = math.sqrt(0.5)
PEAR_APPLE_NORM = math.hypot(COMMON, RARE)

# Titles have 14, 13, 15, 6 and 0 characters.
SUMMARY = [
    (None, None, 5, 48 / 5),
    *[("English", None, 3, 11.0), ("French", None, 1, 15.0), ("", None, 1, 0.0)],
    *[
        (None, "2000", 2, 10.0),
        (None, "2003", 1, 13.0),
        (None, "2007", 1, 15.0),
        (None, "", 1, 0.0),
    ],
    *[
        ("English", "2000", 2, 10.0),
        ("English", "2003", 1, 13.0),
        ("French", "2007", 1, 15.0),
        ("", "", 1, 0.0),
    ],
]

EXPECTED = {
    "vector_norms": [
        ("10.txt", ANN),
        ("b.txt", BOB),
        ("c.txt", 2 * COMMON),
        ("d.txt", RARE),
        ("e.txt", 0.0),
    ],
    "book_keywords": [
        *[("10.txt", 1, "apple", 2 * COMMON), ("10.txt", 2, "pear", RARE)],
        *[("b.txt", 1, "apple", COMMON), ("b.txt", 2, "plum", COMMON)],
        *[("c.txt", 1, "plum", 2 * COMMON), ("d.txt", 1, "fig", RARE)],
    ],
    "term_trends_by_year": [
        *[
            ("2000", 1, "apple", 2 * COMMON, 1),
            ("2000", 2, "fig", RARE, 1),
            ("2000", 3, "pear", RARE, 1),
        ],
        *[
            ("2003", 1, "apple", COMMON, 1),
            ("2003", 2, "plum", COMMON, 1),
            ("2007", 1, "plum", 2 * COMMON, 1),
        ],
    ],
    "phrase_search": [
        *[(1, 1, "10.txt", 2 * COMMON / ANN), (1, 2, "b.txt", math.sqrt(0.5))],
        *[(2, 1, "c.txt", 1.0), (2, 2, "b.txt", math.sqrt(0.5))],
        (4, 1, "10.txt", (2 * COMMON**2 + RARE**2) / (ANN * PEAR_APPLE_NORM)),
        (4, 2, "b.txt", COMMON**2 / (BOB * PEAR_APPLE_NORM)),
    ],
    # Each body starts with the text after "START OF" on the marker line, which is "THE" here.
    "phrase_concordance": [
        *[(1, "10.txt", 1, "the", "apple pear"), (1, "10.txt", 2, "the apple", "pear")],
        *[
            (1, "b.txt", 1, "the", "plum"),
            (2, "c.txt", 0, "", "the plum"),
            (2, "c.txt", 2, "the plum", ""),
        ],
    ],
    "similar_contemporaries": [
        *[("Ann", 1, "Bob", ANN_TO_BOB), ("Cy", 1, "Bob", BOB_TO_CY)],
        *[("Bob", 1, "Cy", BOB_TO_CY), ("Bob", 2, "Ann", ANN_TO_BOB)],
    ],
    "approx_nearest_books": [
        *[("10.txt", "b.txt", ANN_TO_BOB), ("b.txt", "10.txt", ANN_TO_BOB)],
        *[("b.txt", "c.txt", BOB_TO_CY), ("c.txt", "b.txt", BOB_TO_CY)],
    ],
    "catalogue_summary": [
        (language, encoding, *rest)
        for language, *rest in SUMMARY
        for encoding in (None, "")
    ],
    "catalogue_from_lines": [
        ("x.txt", "Oak", "", "", "", "", 3),
        ("y.txt", "", "May, 1999", "", "", "1999", 2),
    ],
    "corpus_counts": [
        ("book_files", 5, 5),
        ("text_lines", 5, 2),
        ("lyric_lines", 2, 1),
    ],
    "top_words_per_file": [
        *[("x.txt", 1, "oak", 2, 2 / 6), ("x.txt", 2, "title", 2, 2 / 6)],
        *[("x.txt", 3, "late", 1, 1 / 6), ("x.txt", 4, "oaks", 1, 1 / 6)],
        *[
            ("y.txt", 1, "date", 1, 1 / 3),
            ("y.txt", 2, "may", 1, 1 / 3),
            ("y.txt", 3, "release", 1, 1 / 3),
        ],
    ],
    "network_input_audit": [
        *[
            ("10.txt", "accepted", "Ann", "May 1, 2000"),
            ("b.txt", "accepted", "Bob", "May 1, 2003"),
        ],
        *[
            ("c.txt", "accepted", "Cy", "May 1, 2007"),
            ("d.txt", "catalogue_date_only", "Di", "May, 2000"),
        ],
        ("e.txt", "no_text", None, None),
    ],
    "network_window_sweep": [
        (window, *metrics)
        for window, metrics in enumerate(
            [(0, 0, 0)] * 3 + [(2, 2, 1)] + [(4, 3, 2)] * 3 + [(6, 3, 2)] * 4
        )
    ],
    "top_network_authors": [
        (ranking, *row)
        for ranking in ("influenced", "influential")
        for row in [(1, "Bob", 2, 2), (2, "Ann", 1, 1), (3, "Cy", 1, 1)]
    ],
    "author_degrees_refresh": [
        ("Ann", 1, 1),
        ("Bob", 2, 0),
        ("Cy", 1, 0),
        ("Flo", 0, 1),
    ],
}


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in TABLES.items():
        write_parquet(rows, table_name, archive_dir / f"{table_name}.parquet")
    return str(archive_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, archive, name):
    assert_same_rows(QUERIES[name](spark, archive), EXPECTED[name])


def test_full_rank_latent_space_preserves_cosine_similarity_over_shared_terms(
    spark, archive
):
    [nearest] = (
        QUERIES["latent_similar_books"](spark, archive)
        .filter("latent_cosine > 1e-3")
        .collect()
    )
    assert nearest == ("10.txt", "b.txt", pytest.approx(math.sqrt(0.5), abs=1e-4), 1)
