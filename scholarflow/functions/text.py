"""Column functions for text: abstract cleaning, trimming and keyword tests.

Every function here maps Columns to a Column and compiles to built-in Spark
expressions, so it runs inside whole-stage code generation with no Python in
the hot path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarflow.functions.columns import as_column

# Java regex flags for keyword tests: case-insensitive (i) with Unicode case
# folding (u), and '.' also matching line breaks (s).
KEYWORD_FLAGS = "(?isu)"

# Unicode space separators at either end of a text (tabs are not in \p{Zs}).
# \A and \z anchor to the whole text; Java's '$' would also match before a
# final line terminator.
_EDGE_SPACES = r"\A\p{Zs}+|\p{Zs}+\z"

# Unicode white space (includes tabs and line breaks) at either end.
_EDGE_WHITESPACE = r"(?U)\A\s+|\s+\z"

# A markup tag: '<', one or more characters other than '>', then '>'.
TAG_PATTERN = "<[^>]+>"


def strip_spaces(col) -> Column:
    """Remove Unicode space separators from both ends; tabs stay."""
    return F.regexp_replace(as_column(col), _EDGE_SPACES, "")


def strip_whitespace(col) -> Column:
    """Remove Unicode white space (spaces, tabs, line breaks) from both ends."""
    return F.regexp_replace(as_column(col), _EDGE_WHITESPACE, "")


def strip_tags(col) -> Column:
    """Delete every markup tag span."""
    return F.regexp_replace(as_column(col), TAG_PATTERN, "")


def clean_abstract(col) -> Column:
    """Plain text of a stored abstract, as it is embedded and shown.

    In this order: delete every case-sensitive 'Abstract' (also inside words,
    so 'Abstraction' becomes 'ion'); delete every tag; turn each line feed into
    one space; strip Unicode space separators at both ends. Entities stay and
    inner spaces are not collapsed; an abstract that cleans to '' stays ''.
    """
    text = F.regexp_replace(as_column(col), "Abstract", "")
    text = strip_tags(text)
    text = F.regexp_replace(text, "\n", " ")
    return strip_spaces(text)


def keyword_pattern(keyword: str) -> str:
    """The Java regex used to test one keyword: unanchored, ignoring case."""
    return KEYWORD_FLAGS + keyword


def matches_all(col, keywords: Iterable[str] | str | None) -> Column:
    """True when every keyword regex is found in the text.

    Keywords are passed to Spark as literal values, never pasted into query
    text, so quotes and other characters in them are ordinary. An empty list
    applies no test (always true); a null text fails any keyword test.
    """
    if keywords is None:
        keywords = []
    elif isinstance(keywords, str):
        keywords = [keywords]
    text = as_column(col)
    cond = F.lit(True)
    for kw in keywords:
        cond = cond & text.rlike(keyword_pattern(kw))
    return cond


def contains_regex(col, pattern: str) -> Column:
    """Case-sensitive, unanchored regex search (Java regex syntax)."""
    return as_column(col).rlike(pattern)
