"""String functions for HTML posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An HTML tag: '<', one or more characters other than '>', then '>'.
HTML_TAG_PATTERN = r"<[^>]+>"

# Any character above code point 127 (a supplementary character such as an
# emoji is matched once, as one code point).
NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(col: Column | str, replacement: str = "") -> Column:
    """Delete every HTML tag; entities and the text between tags stay.

    With the default empty replacement, adjacent words separated only by a
    tag fuse (``a</p><p>b`` becomes ``ab``), which is the corpus convention.
    """
    return F.regexp_replace(_col(col), HTML_TAG_PATTERN, replacement)


def compose_text(*cols: Column | str, sep: str = " ") -> Column:
    """Join the given columns with ``sep``; null inputs are skipped, never trimmed."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def text_length(col: Column | str) -> Column:
    """Length in Unicode characters (code points), not bytes or words."""
    return F.length(_col(col))


def ascii_safe(col: Column | str, replacement: str = "?") -> Column:
    """Replace each non-ASCII character by ``replacement``; length is unchanged."""
    return F.regexp_replace(_col(col), NON_ASCII_PATTERN, replacement)
