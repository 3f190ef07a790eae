"""String expressions for product descriptions. Terms are matched as literal substrings."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _build_terms_regex(terms: Sequence[str]) -> str:
    """Build a regex that matches any term, preferring the longest match at each position.

    A lookahead on the first character rules out most positions before the terms are tried.
    """
    if not terms or not all(terms):
        raise ValueError("Give at least one term, and no empty one")
    first_chars = "".join(
        re.escape(char) for char in sorted({term[0] for term in terms})
    )
    alternation = "|".join(
        re.escape(term) for term in sorted(terms, key=len, reverse=True)
    )
    return f"(?=[{first_chars}])(?:{alternation})"


def mask_terms(text: Column, terms: Sequence[str], placeholder: str) -> Column:
    """Replace every occurrence of a term with the placeholder, from left to right."""
    return F.regexp_replace(
        text, _build_terms_regex(terms), re.sub(r"[\\$]", r"\\\g<0>", placeholder)
    )


def first_term(text: Column, terms: Sequence[str]) -> Column:
    """Extract the leftmost matching term, or an empty string if there is no match."""
    return F.regexp_extract(text, _build_terms_regex(terms), 0)


def term_flags(text: Column, terms: Sequence[str], prefix: str = "is_") -> list[Column]:
    """Return one boolean column per term, true if the text contains the uppercased term."""
    return [text.contains(term.upper()).alias(prefix + term) for term in terms]


def words(text: Column) -> Column:
    """Split on single spaces. Empty tokens are kept, so joining restores the original string."""
    return F.split(text, " ")


def normalise_text(text: Column) -> Column:
    """Trim and uppercase a string so that comparisons ignore case and surrounding spaces."""
    return F.upper(F.trim(text))


def coalesce_as_string(*columns: Column) -> Column:
    """Return the first non-null value as a string, regardless of the column types."""
    return F.coalesce(*(column.cast("string") for column in columns))
