"""Word tokens of text lines.

A token is a maximal run of characters other than the five ASCII separators space, tab,
line feed, carriage return and form feed. Everything else, including other Unicode
white space such as U+00A0, belongs to tokens; case, punctuation and accents are kept.
This is the classic word-count tokeniser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of characters other than the separators U+0020, U+0009,
# U+000A, U+000D and U+000C.
TOKEN = r"[^ \t\n\r\f]+"


def tokens(text: Column) -> Column:
    """ARRAY<STRING> of the tokens of ``text``; empty for null or blank text.

    The tokens are extracted directly (no empty pieces to filter out afterwards).
    """
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))


def explode_tokens(text: Column, name: str = "word") -> Column:
    """One row per token (for ``select``)."""
    return F.explode(tokens(text)).alias(name)
