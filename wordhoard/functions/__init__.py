"""Column expressions shared by the operators."""

from wordhoard.functions.text import (
    base_name,
    clean_document,
    clean_line,
    line_key,
    search_terms,
    split_lines,
    split_words,
)

__all__ = [
    "base_name",
    "clean_document",
    "clean_line",
    "line_key",
    "search_terms",
    "split_lines",
    "split_words",
]
