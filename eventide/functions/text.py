"""Tokenizers and case mappings as native column expressions.

A "word" is a run of ASCII letters, digits and underscore, the meaning of
``\\w`` in Java and of ``[A-Za-z0-9_]`` everywhere else; every other character
separates words, so ``Größe`` splits into ``Gr`` and ``e``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: anything but ASCII letters, digits and "_".
NON_WORD = r"[^A-Za-z0-9_]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def word_tokens(line: Column | str, lower: bool = True) -> Column:
    """Array of the line's words, lower-cased first by default (Unicode mapping)."""
    text = F.lower(_c(line)) if lower else _c(line)
    return F.array_remove(F.split(text, NON_WORD, -1), "")


def space_tokens(line: Column | str) -> Column:
    """Split at each single space, as Java's ``String.split(" ")`` does.

    Leading and inner empty tokens stay; trailing empty tokens are dropped;
    the empty line gives one empty token and an all-space line gives none.
    Tabs and other whitespace are ordinary characters.
    """
    line = _c(line)
    stripped = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def uppercase(text: Column | str) -> Column:
    """Full Unicode upper-casing: ``straße`` becomes ``STRASSE``."""
    return F.upper(_c(text))
