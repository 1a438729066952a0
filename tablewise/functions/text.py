"""Column expressions for cutting review text into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a run of Unicode letters and digits, runs joined across one inner
# straight or curly apostrophe.
WORD_PATTERN = r"[\p{L}\p{N}]+(?:['\x{2019}][\p{L}\p{N}]+)*"


def words(text: Column) -> Column:
    """Array of lower-cased words of a text column, in order; empty for null text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
    return F.transform(found, lambda w: F.lower(F.replace(w, F.lit("’"), F.lit("'"))))


def adjacent_pairs(tokens: Column) -> Column:
    """Array of (word1, word2) structs for consecutive elements of a word array."""
    n = F.size(tokens)
    pairs = F.zip_with(
        F.slice(tokens, 1, n - 1),
        F.slice(tokens, 2, n - 1),
        lambda a, b: F.struct(a.alias("word1"), b.alias("word2")),
    )
    empty = F.array().cast("array<struct<word1:string,word2:string>>")
    return F.when(n >= 2, pairs).otherwise(empty)


def clean_label(c: Column) -> Column:
    """Trim white space and lower-case a label; null stays null."""
    return F.lower(F.trim(c, F.lit(" \t\n\r\f\v")))
