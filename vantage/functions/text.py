"""Whitespace, line-ending and case rules for text, as Column expressions.

Everything here compiles to JVM-side expressions (``split``,
``regexp_replace``, ``lower``), so tokenizing stays inside whole-stage code
generation and no row ever visits a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's bare str.split() and str.strip() treat as
# whitespace: U+0009..U+000D, U+001C..U+001F, U+0020, U+0085, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.  Written as a Java
# regex character class.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
WHITESPACE = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# A line ending: CR LF, a lone CR or a lone LF.
LINE_ENDING = r"\r\n|\r|\n"

# Java regexes treat \w, \d, \s and \b as ASCII unless this flag is set; with
# it they follow Unicode, which is what skip patterns are written against.
UNICODE_CLASSES_FLAG = "(?U)"


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing whitespace (the 29-character set)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def lower_full(col: Column | str) -> Column:
    """Lower-case with the full Unicode mapping (final sigma, dotted I)."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def normalize_line(col: Column | str, case_sensitive: bool = False) -> Column:
    """Strip surrounding whitespace and, unless case-sensitive, lower-case."""
    stripped = strip_whitespace(col)
    return stripped if case_sensitive else lower_full(stripped)


def split_space(col: Column | str) -> Column:
    """Split at every U+0020 space with no limit, keeping empty pieces."""
    return F.split(F.col(col) if isinstance(col, str) else col, " ", -1)


def split_whitespace(col: Column | str) -> Column:
    """Split on whitespace runs and drop empty pieces."""
    parts = F.split(F.col(col) if isinstance(col, str) else col, WHITESPACE_RUN, -1)
    return F.filter(parts, lambda p: p != F.lit(""))


def split_lines(col: Column | str) -> Column:
    """Cut a text into lines; one final line ending does not start a new line."""
    c = F.col(col) if isinstance(col, str) else col
    body = F.regexp_replace(c, r"(\r\n|\r|\n)\z", "")
    return F.split(body, LINE_ENDING, -1)


def remove_patterns(col: Column | str, patterns: list[str] | tuple[str, ...]) -> Column:
    """Delete every match of each regex in turn, the output of one feeding the next.

    Patterns are applied in the given order and never merged into a single
    alternation, so a later pattern sees fragments joined by an earlier one.
    ``\\w``, ``\\d``, ``\\s`` and ``\\b`` follow Unicode classes.
    """
    c = F.col(col) if isinstance(col, str) else col
    for p in patterns:
        c = F.regexp_replace(c, F.lit(UNICODE_CLASSES_FLAG + p), F.lit(""))
    return c
