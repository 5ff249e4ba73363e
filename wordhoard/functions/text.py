"""Column expressions for cleaning and splitting text.

All of these are built-in Spark expressions, so they run inside whole-stage code
generation. Regular expressions are Java patterns; ASCII whitespace is spelled out as
``[ \\t\\n\\x0B\\f\\r]`` because that is what the cleaning rules mean by whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, newline, vertical tab, form feed, carriage return.
ASCII_SPACE = r" \t\n\x0B\f\r"
# Without the UNICODE_CHARACTER_CLASS flag, Java's \p{Alpha} is exactly [A-Za-z] and
# \s exactly the six ASCII whitespace characters. Deleting whole runs gives the same
# text as deleting one character at a time; Java matches these classes several
# times faster than the equivalent [^A-Za-z ...] ranges.
NOT_LETTER_OR_SPACE = r"[^\p{Alpha}\s]+"
NOT_LETTER_OR_BLANK = r"[^\p{Alpha} ]+"
NOT_LETTER = r"[^\p{Alpha}]+"
SPACE_RUN = rf"[{ASCII_SPACE}]+"
LINE_BREAK = r"\r\n|\r|\n"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_document(text: Column | str) -> Column:
    """Index cleaning: keep ASCII letters and whitespace, lowercase, one space per
    whitespace run, trimmed. Accented letters, digits and punctuation vanish, so
    'soccer-ball' becomes 'soccerball'. Null text cleans to the empty string."""
    kept = F.regexp_replace(col_of(text), NOT_LETTER_OR_SPACE, "")
    collapsed = F.regexp_replace(F.lower(kept), SPACE_RUN, " ")
    return F.coalesce(F.trim(collapsed), F.lit(""))


def clean_line(line: Column | str) -> Column:
    """Word-count cleaning of one line: keep A-Z, a-z and the space character only.
    Case is kept; tabs and every other character are deleted, so words around a tab
    fuse. Runs of spaces are kept as they are."""
    return F.regexp_replace(col_of(line), NOT_LETTER_OR_BLANK, "")


def line_key(line: Column | str) -> Column:
    """Squash a line into one key of its ASCII letters, spaces removed, case kept."""
    return F.regexp_replace(col_of(line), NOT_LETTER, "")


def split_words(cleaned: Column | str, separator: str = " ") -> Column:
    """Non-empty pieces of `cleaned` between matches of the `separator` pattern."""
    return F.array_remove(F.split(col_of(cleaned), separator, -1), "")


def search_terms(query: Column | str) -> Column:
    """The distinct terms of a raw query: lowercased, split on ASCII whitespace runs,
    empty pieces dropped, nothing else removed. Null for a null query."""
    return F.array_distinct(split_words(F.lower(col_of(query)), SPACE_RUN))


def base_name(path: Column | str) -> Column:
    """The text after the last '/' of a path (the whole path when there is none)."""
    return F.substring_index(col_of(path), "/", -1)


def split_lines(text: Column | str) -> Column:
    """Lines of a text as a line reader sees them: breaks at CRLF, CR or LF; a break
    at the very end starts no further line. Null or empty text gives null, so that
    an explode yields no rows."""
    t = col_of(text)
    body = F.regexp_replace(t, rf"({LINE_BREAK})\z", "")
    return F.when(t.isNull() | (t == ""), F.lit(None)).otherwise(F.split(body, LINE_BREAK, -1))
