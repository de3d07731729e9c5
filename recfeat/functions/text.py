"""Parsing and formatting of titles, genre lists and numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
WHITE_SPACE_CODES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))
# Titles end with the release year, as in "Name (1987)"; those without one fall back to DEFAULT_YEAR.
YEAR_SUFFIX_LENGTH = 6
DEFAULT_YEAR = 1990
GENRE_SEPARATOR = "|"
# Decimal or scientific notation. Excludes "nan" and "inf", which a cast would accept.
NUMBER = r"[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string. Unlike ``$``, this does not allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def extract_release_year(title: Column | str) -> Column:
    """Extract the four-digit year before a title's last character, falling back to ``DEFAULT_YEAR``."""
    suffix = F.right(strip(title), F.lit(YEAR_SUFFIX_LENGTH))
    digits = F.regexp_extract(suffix, anchor_pattern("(?s).([0-9]{4})."), 1)
    return F.coalesce(digits.try_cast("int"), F.lit(DEFAULT_YEAR))


def clean_title(title: Column | str) -> Column:
    """Trim a title and remove its fixed-length year suffix, whether or not that suffix contains a year."""
    stripped = strip(title)
    return strip(F.left(stripped, F.length(stripped) - YEAR_SUFFIX_LENGTH))


def split_genres(genres: Column | str) -> Column:
    """Split a genre list into verbatim tokens, keeping empty and duplicate ones."""
    return F.split(genres, "\\" + GENRE_SEPARATOR)


def extract_first_match(text: Column | str, patterns: Sequence[str]) -> Column:
    """Return group 1 of the first match of the first matching pattern, or an empty string if none matches.

    In the patterns, a dot matches any character except a line feed.
    """
    pattern, *fallbacks = patterns
    pattern = f"(?d){pattern}"
    capture = F.regexp_extract(text, pattern, 1)
    if not fallbacks:
        return capture
    return F.when(F.rlike(text, F.lit(pattern)), capture).otherwise(
        extract_first_match(text, fallbacks)
    )


def parse_number(text: Column | str) -> Column:
    """Parse a string as a double, or return null if it does not match ``NUMBER``."""
    return F.regexp_substr(text, F.lit(anchor_pattern(NUMBER))).cast("double")


def format_two_decimals(number: Column | str, grouped: bool = True) -> Column:
    """Format a number to two decimals, rounding its exact value half to even. ``grouped`` adds thousands separators."""
    return F.call_function(
        "format_number", number, F.lit("#,##0.00" if grouped else "0.00")
    )


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, such as ``7.50%``."""
    return F.concat(format_two_decimals(fraction * 100, grouped=False), F.lit("%"))
