"""Column expressions for tokenization, text normalization and language tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters, numbers and the underscore. Java's \w matches only ASCII.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def tokens(text: Column | str) -> Column:
    """Tokenize the text, preserving order and case. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def words(text: Column | str) -> Column:
    """Tokenize the text and lowercase each token."""
    return F.transform(tokens(text), lambda token: F.lower(token))


def is_english(tag: Column | str) -> Column:
    """Check whether a language tag has the token ``en``: "EN" and "en-gb" match, but not "eng"."""
    return F.array_contains(words(tag), "en")


def primary_language(tag: Column | str) -> Column:
    """Return the lowercase primary subtag of a language tag, or ``und`` if undetermined."""
    return F.coalesce(F.get(words(tag), 0), F.lit("und"))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def distinct_hashtags(hashtags: Column | str) -> Column:
    """Lowercase and deduplicate an array of hashtags, dropping null and empty values."""
    lowercased = F.transform(hashtags, lambda hashtag: F.lower(hashtag))
    return F.array_distinct(F.filter(lowercased, lambda hashtag: hashtag != ""))


def search_terms(raw_terms: Column | str) -> Column:
    """Parse a comma-separated list into distinct terms of lowercase, space-separated words."""
    terms = F.transform(
        F.split(raw_terms, ","), lambda term: F.array_join(words(term), " ")
    )
    return F.array_distinct(F.array_remove(terms, ""))
