"""Turning dirty number and currency texts into non-negative 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MAX = 9223372036854775807
INT_MAX = 2147483647

# Characters deleted before reading a number: white space, the upper-case
# letters of "VND" and "US", and the currency signs dollar, euro, yen and dong.
_NOISE = r"[\s VNDUS$€¥₫]"
_FIRST_NUMBER = r"-?[0-9]+\.?[0-9]*"


def clamp_to_long(value: Column) -> Column:
    """Round a double half to even and clamp it into [0, 2^63-1] before the cast."""
    rounded = F.bround(value, 0)
    return (F.when(value.isNull() | F.isnan(value), F.lit(0))
            .when(rounded <= 0, F.lit(0))
            .when(rounded >= F.lit(float(LONG_MAX)), F.lit(LONG_MAX))
            .otherwise(rounded.cast("bigint"))).cast("bigint")


def clean_number(text: Column, grouping: str | None = None) -> Column:
    """A dirty number text as an integer in [0, 2^63-1]; anything unreadable is 0.

    By default commas become decimal points, spaces, currency letters and
    signs are dropped, and only the first number counts: ``'31.500₫'`` is
    31.5, which rounds half to even to 32, and ``'1,234,567'`` reads as
    1.234 → 1.  With ``grouping='vi'`` the Vietnamese convention applies
    instead: dots group thousands and a comma marks decimals, so ``'31.500₫'``
    is 31500 and ``'1.234,5'`` rounds to 1234.
    """
    if grouping == "vi":
        text = F.translate(F.regexp_replace(text, r"\.(?=[0-9]{3}(?![0-9]))", ""), ",", ".")
    elif grouping is not None:
        raise ValueError(f"unknown grouping {grouping!r}; use None or 'vi'")
    squeezed = F.regexp_replace(F.translate(text, ",", "."), _NOISE, "")
    first = F.regexp_extract(squeezed, _FIRST_NUMBER, 0)
    value = F.when(first == "", F.lit(None)).otherwise(first).cast("double")
    return F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(clamp_to_long(value))


def truncate_non_negative(value: Column) -> Column:
    """A JSON number truncated toward zero, negatives and nulls as 0, capped at 2^63-1."""
    v = value.cast("double")
    return (F.when(v.isNull() | F.isnan(v) | (v <= 0), F.lit(0))
            .when(v >= F.lit(float(LONG_MAX)), F.lit(LONG_MAX))
            .otherwise(v.cast("bigint"))).cast("bigint")


def decimal_text_to_double(text: Column) -> Column:
    """Text that is an optionally signed decimal number, spaces around allowed, as double."""
    return F.when(text.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"),
                  F.trim(text).cast("double"))
