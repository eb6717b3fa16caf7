"""Words of a text as lower-case tokens, split without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What separates words: everything but Unicode letters and digits, or but letters.
NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]+"
NOT_LETTERS = r"[^\p{L}]+"


def spaced_words(text: Column, separator: str = NOT_ALPHANUMERIC) -> Column:
    """The words of ``text``, lower-cased and joined by single spaces; null stays null.

    Splitting comes before lower-casing, because a lower-cased letter may
    carry a combining mark, which would end a word.
    """
    return F.lower(F.trim(F.regexp_replace(text, separator, " ")))


def words(text: Column, separator: str = NOT_ALPHANUMERIC) -> Column:
    """The words of ``text`` in order as an array; empty for text without words, null for null."""
    return F.filter(F.split(spaced_words(text, separator), " "), lambda w: w != "")
