"""Epoch-second conversions that do not depend on the session time zone.

Raw timestamps are BIGINT epoch seconds. Some deliveries carry milliseconds or other
values far outside any calendar range; those must turn into NULL instead of failing
the job, so every conversion first checks the value against the span of years 1-9999.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC: the span a
# timestamp must fall in to be rendered as text.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_in_range(epoch: str | Column) -> Column:
    """True when ``epoch`` (seconds) lies in years 1-9999; NULL stays NULL."""
    e = _col(epoch)
    return e.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))


def epoch_to_utc_ntz(epoch: str | Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ of an epoch in seconds, NULL when out of range.

    Built as ``1970-01-01 + n seconds`` on a zone-less timestamp, so the result is the
    same whatever ``spark.sql.session.timeZone`` says.
    """
    e = _col(epoch)
    shifted = F.timestamp_add("SECOND", e, F.expr(_EPOCH_NTZ))
    return F.when(epoch_in_range(e), shifted)


def epoch_to_text(epoch: str | Column) -> Column:
    """Epoch seconds as UTC text ``yyyy-MM-dd HH:mm:ss``; NULL when null or out of range.

    A zone-less timestamp of whole seconds casts to exactly that text (zero-padded
    four-digit years), and the cast is cheaper than a pattern-driven format.
    """
    return epoch_to_utc_ntz(epoch).cast("string")


def epoch_to_utc_date(epoch: str | Column) -> Column:
    """UTC calendar date of an epoch in seconds; NULL when null or out of range."""
    return F.to_date(epoch_to_utc_ntz(epoch))


def epoch_to_timestamp(epoch: str | Column) -> Column:
    """Epoch seconds as an instant (TIMESTAMP); NULL when null or out of range."""
    e = _col(epoch)
    return F.when(epoch_in_range(e), F.timestamp_seconds(e))
