"""Rating value rules and exact rounding of means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: stars from 0.5 to 5.0; ratings on the grid are multiples of 0.5.
MIN_RATING = 0.5
MAX_RATING = 5.0

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_scale(rating: str | Column) -> Column:
    """True when the rating lies within the scale (bounds inclusive)."""
    return _col(rating).between(F.lit(MIN_RATING), F.lit(MAX_RATING))


def on_grid(rating: str | Column) -> Column:
    """True when the rating is a whole multiple of the half-star step."""
    r = _col(rating)
    return (r * 2) == F.round(r * 2)


def exact_rating(rating: str | Column) -> Column:
    """Rating as a decimal with all digits that a double between 1 and 10 can carry, so that
    sums are exact."""
    return _col(rating).cast("decimal(18,15)")


def half_up_mean(total: str | Column, n: str | Column, digits: int = 2, precision: int = 3) -> Column:
    """Mean ``total / n`` of exact ratings rounded half-up to ``digits`` places.

    A true mean of 2.175 gives 2.18, while as a double it is slightly below and would give
    2.17. Returns ``DECIMAL(precision, digits)``; NULL when ``n`` is 0.
    """
    count = F.nullif(_col(n).cast("bigint"), F.lit(0).cast("bigint"))
    return F.round(_col(total) / count, digits).cast(f"decimal({precision},{digits})")
