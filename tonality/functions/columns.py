"""Small column helpers and the sentiment class conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment codes of the review data: 2 is a positive review, 1 a negative one.
POSITIVE_CODE = 2
NEGATIVE_CODE = 1
POSITIVE = "Positive"
NEGATIVE = "Negative"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_name(sentiment="sentiment") -> Column:
    """'Positive' for code 2, 'Negative' for code 1, null for anything else (null included)."""
    s = as_col(sentiment)
    return F.when(s == POSITIVE_CODE, F.lit(POSITIVE)).when(s == NEGATIVE_CODE, F.lit(NEGATIVE))


def binary_label(sentiment="sentiment", positive: int = POSITIVE_CODE) -> Column:
    """1.0 for the positive code and 0.0 for anything else, a null code included."""
    return F.when(as_col(sentiment) == positive, F.lit(1.0)).otherwise(F.lit(0.0))


def all_present(*cols) -> Column:
    """True when none of the columns is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & as_col(c).isNotNull()
    return cond


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_start_utc(ts) -> Column:
    """First instant of the UTC calendar month of a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(F.trunc(utc_date(ts), "month")).cast("bigint") * F.lit(86_400_000_000))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Use it when an expression needs one value several times and that value
    is costly or non-deterministic (a random draw must not be drawn twice).
    """
    return F.transform(F.array(value), body)[0]
