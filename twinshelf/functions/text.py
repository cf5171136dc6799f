"""Column expressions for normalizing, tokenizing and comparing product text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by Unicode whitespace and the separators U+001C to U+001F.
WORD_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"
ALPHANUMERIC_PATTERN = r"[\p{L}\p{Nd}]+"
LETTERS_PATTERN = r"\p{L}{2,}"
# Tokenizes the model codes "CKS314T", "CKS-314T" and "cks 314t" the same way.
LETTERS_OR_DIGITS_PATTERN = r"\p{L}+|\p{Nd}+"


def has_text(text: Column | str) -> Column:
    """Return true for non-blank text, and false or null if it is null, empty or only spaces."""
    return F.trim(text) != ""


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return F.upper(F.trim(text))


def distinct_space_tokens(text: Column | str) -> Column:
    """Split on single spaces and return the sorted distinct tokens. Consecutive spaces produce an empty token."""
    return F.sort_array(F.array_distinct(F.split(text, " ")))


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return the distinct uppercased words in order of first occurrence, or an empty array for null text."""
    return F.array_distinct(
        F.regexp_extract_all(F.upper(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)
    )


def intersection_size(left: Column | str, right: Column | str) -> Column:
    """Count the distinct elements common to both arrays."""
    return F.size(F.array_intersect(left, right))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two deduplicated arrays, or 0 if both are empty."""
    overlap = intersection_size(left, right)
    return overlap / F.greatest(F.size(left) + F.size(right) - overlap, F.lit(1))


def edit_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Levenshtein distance in code points, treating null as an empty string."""
    return F.levenshtein(F.coalesce(left, F.lit("")), F.coalesce(right, F.lit("")))


def contains_ignore_case(text: Column | str, term: Column) -> Column:
    """Check whether `term` is a non-empty literal substring of `text`, ignoring case."""
    return (term != "") & F.lower(text).contains(F.lower(term))
