"""Text expressions: blank cells and comparison that ignores case and accents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.text_format import NULL_MARKER

# ICU collation that ignores case and accents; spaces and punctuation still count.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str, marker: bool = False) -> Column:
    """True for an empty or space-only text, and optionally for the ``NULL`` marker."""
    c = _col(c)
    test = F.trim(c) == F.lit("")
    if marker:
        test = test | (c == F.lit(NULL_MARKER))
    return test


def blank_to_null(c: Column | str, marker: bool = False) -> Column:
    """The text itself, or null when it is blank (see ``is_blank``)."""
    c = _col(c)
    return F.when(~is_blank(c, marker), c)


def folded(c: Column | str) -> Column:
    """The text under the case- and accent-insensitive collation, for filters and sorts."""
    return F.collate(_col(c), CASE_ACCENT_INSENSITIVE)


def matches_text(c: Column | str, value: str) -> Column:
    """Equality ignoring case and accents; trailing spaces and punctuation must match."""
    return folded(c) == F.lit(value)
