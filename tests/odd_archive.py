"""A small test archive of edge-case rows. All names, texts and malformed values are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

from tests.helpers import write_parquet

STORED_AT = datetime(2025, 3, 1, 23, 30)


def make_book_text(
    body: str,
    author: str = "Ada Ash",
    release_date: str = "March 1, 2000",
    language: str = "English",
) -> str:
    header = f"Title: On {body[:12]}\r\nAuthor: {author}\r\nRelease Date: {release_date}\r\nLanguage: {language}\r\n"
    return (
        f"{header}*** START OF THE ***\r\n{body}\r\n*** END OF THE BOOK ***\r\nfooter"
    )


def make_delivery(
    sequence_number: int,
    file_name: str | None,
    operation: str | None,
    offset_hours: float | None,
    text: str | None,
    delay: int = 0,
):
    """Build a change event that occurs ``offset_hours`` after ``STORED_AT`` and arrives ``delay`` seconds later."""
    modified_at = (
        None if offset_hours is None else STORED_AT + timedelta(hours=offset_hours)
    )
    return (
        sequence_number,
        file_name,
        operation,
        modified_at,
        (modified_at or STORED_AT) + timedelta(seconds=delay),
        text,
    )


BOOKS = {
    "10.txt": make_book_text("apple apple banana ΟΔΟΣ"),
    "100.txt": make_book_text(
        "apple apple banana ΟΔΟΣ", "Bo  Birch, Jr.", "MAY 05, 2005"
    ),
    "2.txt": make_book_text(
        "Apple, apple; BANANA! οδος", "Bo\u00a0Birch", "May 5, 2011", "English, French"
    ),
    "3.txt": make_book_text(
        "banana cherry we're café_2 cafe\u0301", "Cy Cedar", "February 29, 2016"
    ),
    "4.txt": make_book_text(
        "cherry cherry durian İ 𠮷", "Cy Cedar", "February 30, 2001", "english"
    ),
    "5.txt": make_book_text("the a", "Di Dogwood", "June 1, 1400"),
    "6.txt": make_book_text("elder", ", nobody", "July 4, 2003"),
    "7.txt": make_book_text("durian apple", "Ed Elm", "March 1, 2003 [EBook #7]"),
    "8.txt": make_book_text("fig apple", "Ada Ash", "January 1, 0000"),
    "9.txt": make_book_text("fig fig grape", "Ada Ash", "December 31, 9999"),
    "11.txt": make_book_text("grape elder", "Ivy Ilex", "January 1, 0001"),
    "12.txt": make_book_text("grape", "Jo Juniper", "January 1, 0006"),
    "null.txt": None,
    "empty.txt": "",
    "marks.txt": "?!",
    "ü b.txt": "\ufeffThe Project Made EBook of Gamma, by X\rTitle:\rLanguage:\tWelsh \rgrape\rfig",
    "𠮷.txt": "x *** END OF y ***start of apple *** START OF z",
    "ﬁ.txt": "Subtitle: Sub\nTitle: Main\nAuthor:\nFay Fir\nRelease Date: August,\r\n 1989\nCharacter set encoding: X",
}

TEXT_LINES = [
    ("200.txt", 2**40, "far away"),
    ("200.txt", 0, "\ufeffThe Project Made eBook of Delta"),
    ("200.txt", 40, "It's well-known\tcafé 42"),
    ("200.txt", 70, None),
    ("200.txt", 300_000, "42 !"),
    ("200.txt", 900_000, 'IT\'S "quoted" back\\slash null'),
    ("b.txt", 90, "Title: Later"),
    ("b.txt", 30, "TITLE: \t First\t "),
    ("b.txt", 10, "Title:"),
    (
        "b.txt",
        120,
        "Release Date: May, 1999 [EBook #1]\fno\u00a0break\x0bvertical ΟΔΟΣ",
    ),
    ("c.txt", 0, "The Project Made EBook of , by nobody"),
    ("c.txt", 50, "The Project Made EBook of Second"),
    ("blank.txt", 0, ""),
    ("blank.txt", 1, None),
]

LYRIC_LINES = [("song.txt", 0, "We're we’re WE'RE 🎵 null")] * 2 + [
    ("song.txt", 30, None),
    ("tune.txt", 0, " far "),
]

DELIVERIES = [
    make_delivery(
        9, "new.txt", "put", 1, make_book_text("apple kiwi", "Gil Gum", "May 1, 2004")
    ),
    make_delivery(2, "3.txt", "delete", 5, None, delay=3600),
    make_delivery(
        3,
        "4.txt",
        "put",
        0,
        make_book_text("loses at equal times", "Ada Ash", "May 1, 2000"),
    ),
    make_delivery(
        4, "5.txt", "put", 2, make_book_text("lime", "Ada Ash", "May 1, 2001", "French")
    ),
    make_delivery(
        5,
        "3.txt",
        "put",
        4,
        make_book_text("too old to revive", "Gil Gum", "May 2, 2004"),
        delay=3601,
    ),
    make_delivery(
        9, "new.txt", "put", 1, make_book_text("apple kiwi", "Gil Gum", "May 1, 2004")
    ),
    make_delivery(
        6,
        "5.txt",
        "put",
        2,
        make_book_text("banana mango", "Hal Holly", "May 1, 1800", "Dutch"),
    ),
    make_delivery(7, "unknown.txt", "delete", 30, None),
    make_delivery(8, "6.txt", "put", 50, None),
    make_delivery(10, None, "put", 1, make_book_text("apple")),
    make_delivery(11, "7.txt", "put", None, make_book_text("banana")),
    make_delivery(12, "7.txt", "PUT", 1, make_book_text("cherry")),
    make_delivery(13, "7.txt", None, 1, None),
    make_delivery(14, "2.txt", "delete", 1, None),
    make_delivery(
        1,
        "2.txt",
        "put",
        3,
        make_book_text("back again", "Bo Birch", "May 1, 2012"),
        delay=10**8,
    ),
    make_delivery(15, "new.txt", "delete", 170, None, delay=5400),
    make_delivery(12, "7.txt", "PUT", 1, make_book_text("cherry")),
]

TABLES = {
    "book_files": [(name, text, STORED_AT) for name, text in BOOKS.items()],
    "text_lines": TEXT_LINES,
    "lyric_lines": LYRIC_LINES,
    "folder_files": [("a/b.txt", b"caf\xe9", STORED_AT)],
    "book_arrivals": DELIVERIES,
    "stop_words": [("the",), ("a",), ("we",), ("we're",)],
    "similarity_requests": list(
        enumerate(["10.txt", "10.txt", None, "10.TXT", "empty.txt", "6.txt", "9.txt"])
    ),
    "search_phrases": list(
        enumerate(
            ["Apple, apple\tfig", None, "", "the a", "unheard", "*** END OF cherry"]
        )
    ),
}


def write(output_dir: Path) -> None:
    for table_name, rows in TABLES.items():
        write_parquet(rows, table_name, output_dir / f"{table_name}.parquet")
