"""Text matching rules used when titles and names cross tables.

Catalogue joins are exact (case and spaces count). Review documents carry
titles upper-cased with the Unicode default mapping (``ß`` becomes ``SS``),
which is what Spark's ``upper`` does. Quality reports compare a looser
"fold": lower case with surrounding white space removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_title(text: str | Column) -> Column:
    """The form in which reviews spell a catalogue title or book name."""
    return F.upper(_col(text))


def fold(text: str | Column) -> Column:
    """Lower-case text with leading and trailing white space removed."""
    return F.lower(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))


# English words that a review's rating label must spell for rates 1 to 5.
RATE_WORDS = ["ONE", "TWO", "THREE", "FOUR", "FIVE"]


def rate_word(rate: str | Column) -> Column:
    """Upper-case English word for a rate of 1-5; NULL otherwise."""
    r = _col(rate)
    expr = None
    for value, word in enumerate(RATE_WORDS, start=1):
        expr = F.when(r == value, F.lit(word)) if expr is None else expr.when(r == value, F.lit(word))
    return expr
