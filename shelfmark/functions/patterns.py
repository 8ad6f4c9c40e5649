"""Regular expressions (Java syntax) and constants for parsing the archive's plain-text format."""

from string import ascii_letters

# Any Unicode whitespace, and any character other than a line terminator.
SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
LINE_CHAR = r"[^\r\n\x{85}\x{2028}\x{2029}]"

# Words for word counts and tokens for TF-IDF. Java matches enumerated letters five times as fast as ranges.
WORD = r"[^ \t\n\r\f]+"
NON_LETTERS = rf"[^{ascii_letters} \r\n]"
TOKEN_CHAR = r"[\p{L}\p{N}_]"
TOKEN = rf"[{ascii_letters}]+{TOKEN_CHAR}*|{TOKEN_CHAR}+"

# Markers that delimit a book's body.
BODY_START = rf"\*\*\*{SPACE}*(?iu:start of)"
BODY_END = rf"\*\*\*{SPACE}*(?iu:end of)"

# Header fields for the catalogue. Labels are not anchored, so "Subtitle:" also matches as a title.
TITLE = rf"(?i)title:\s*({LINE_CHAR}+)"
BANNER_TITLE = rf"(?i)the project [a-z]+ ee?book of ({LINE_CHAR}*?)[,\n]"
BANNER_TITLE_IN_LINE = rf"(?i)the project [a-z]+ ee?book of ({LINE_CHAR}*?)(?:,|\z)"
RELEASE_DATE = r"(?i)release date:\s*([a-z]+(?:\s+[0-9]{1,2})?,?\s+[0-9]{4})"
LANGUAGE = r"(?i)language:\s*([^\n]+)"
ENCODING = r"(?i)character set encoding:\s*([^\n]+)"

# Header fields for the author network, and the only date format it accepts: "March 1, 2011".
AUTHOR = rf"(?i)author:{SPACE}*([^,\n]+)"
DATE_LINE = rf"(?i)release date:{SPACE}*([^\n]+)"
FULL_DATE = r"^([A-Za-z]+) ([0-9]{1,2}), (?!0000)([0-9]{4})$"
MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
