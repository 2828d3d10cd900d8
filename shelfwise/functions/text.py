"""Text helpers: accent-insensitive search, length limits and quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive Unicode collation: 'Sữa' equals 'sua', decomposed
# forms equal composed ones and 'đ' equals 'd'.  Wildcards have no meaning here.
SEARCH_COLLATION = "UNICODE_CI_AI"


def contains_keyword(text: Column, keyword: str) -> Column:
    """True when ``text`` contains ``keyword``, ignoring case and accents; null text never matches."""
    return F.coalesce(F.contains(F.collate(text, SEARCH_COLLATION), F.lit(keyword)), F.lit(False))


def first_chars(text: Column, n: int) -> Column:
    """The first ``n`` Unicode code points."""
    return F.substring(text, 1, n)


def apostrophes_to_spaces(text: Column) -> Column:
    return F.translate(text, "'", " ")
