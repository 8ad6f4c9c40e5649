"""Tests for header field extraction, including quirks that catalogue users rely on."""

from datetime import date

import pytest

from shelfmark.functions import headers
from shelfmark.operators import audits, catalogue
from tests.helpers import assert_same_rows, make_books_df, rows_of, table


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Title: Alpha, Beta \r\nAuthor: Doe, Jane\r\nRelease Date: March 1, 2011\r\nLanguage: English\r\n",
            ("Alpha, Beta", "March 1, 2011", "English", "Doe"),
        ),
        (
            "The Project Made EBook of Gamma, by X\nRelease Date: March 1, 2011 [EBook #10]\n",
            ("Gamma", "March 1, 2011", "", None),
        ),
        (
            "The Project Made EBook of Delta\r\nRelease Date: August, 1989\r\n",
            ("", "August, 1989", "", None),
        ),
        ("Subtitle: Sub\nTitle: Main\nAUTHOR:  A \u00a0 B \n", ("Sub", "", "", "A B")),
        (
            "Title:\nLanguage: French\nRelease Date: 1 March 2011\n",
            ("Language: French", "", "French", None),
        ),
        ("Author: , x\n", ("", "", "", "")),
        ("Authors: A and B", ("", "", "", None)),
        (
            "body " * 100_000 + "\nTitle: At the very end",
            ("At the very end", "", "", None),
        ),
        (None, ("", "", "", None)),
    ],
    ids=range(9),
)
def test_extracts_header_fields(spark, text, expected):
    fields = (
        extract("text")
        for extract in (
            headers.title,
            headers.release_date,
            headers.language,
            headers.author,
        )
    )
    assert rows_of(make_books_df(spark, {"a": text}).select(*fields)) == [expected]


@pytest.mark.parametrize("parser_policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_parse_full_date_accepts_only_valid_complete_dates(
    spark, configure, parser_policy
):
    configure("spark.sql.legacy.timeParserPolicy", parser_policy)
    expected = {
        "March 1, 2011": date(2011, 3, 1),
        "mARCH\u00a0 01,\t2011 \r": date(2011, 3, 1),
        "February 29, 2000": date(2000, 2, 29),
        "October 10, 1582": date(1582, 10, 10),
        "January 1, 0001": date(1, 1, 1),
    } | dict.fromkeys(
        [
            "February 29, 1900",
            "March 0, 2011",
            "Mar 1, 2011",
            "March 1, 11",
            "March 1, 0000",
            "March, 2011",
        ]
        + ["March 1, 2011 [EBook #10]", "March 1 2011", "March ١, 2011", ""]
    )
    books = make_books_df(spark, {line: f"Release Date: {line}" for line in expected})
    assert (
        dict(
            books.select(
                "file_name", headers.parse_full_date(headers.extract_date_line("text"))
            ).collect()
        )
        == expected
    )


def test_books_per_year_sorts_ascending_with_missing_year_first(spark):
    books = make_books_df(
        spark, {"a": "Release Date: May 2001", "b": None, "c": "Release Date: May 1999"}
    )
    assert rows_of(catalogue.books_per_year(catalogue.book_metadata(books))) == [
        ("", 1),
        ("1999", 1),
        ("2001", 1),
    ]


def test_avg_title_length_counts_code_points(spark):
    books = make_books_df(spark, {"a": "Title: 𠮷é!", "b": "no header"})
    assert rows_of(catalogue.avg_title_length(catalogue.book_metadata(books))) == [
        (1.5,)
    ]


def test_encoding_audit_compares_declared_and_detected_encodings(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    header = b"Character set encoding: UTF-8 \r\n"
    files = [
        b"",
        b"plain\x00",
        header,
        header + "é".encode(),
        b"\xef\xbb\xbf" + header,
        header + b"\xe9",
        b"\xed\xa0\x80",
    ]
    header_len = len(header)
    assert_same_rows(
        audits.encoding_audit(table(spark, zip(files), "raw_bytes binary")),
        [
            ("", "empty", 1, 0, 0),
            ("", "ascii", 1, 0, 6),
            ("", "other", 1, 0, 3),
            ("UTF-8", "ascii", 1, 0, header_len),
            ("UTF-8", "utf8", 2, 1, 2 * header_len + 5),
            ("UTF-8", "other", 1, 0, header_len + 1),
        ],
    )
