"""Numeric expressions: NULL-safe arithmetic, buckets, distances and exact rounding."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.common import col_of

# Earth radius in miles and the mile-to-kilometre factor used for great-circle distances.
EARTH_RADIUS_MILES = 3961
MILES_TO_KM = 1.60934


def safe_add(*columns) -> Column:
    """Sum with NULL read as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(col_of(c), F.lit(0)) for c in columns])


def safe_subtract(*columns) -> Column:
    """Left-to-right difference with NULL read as 0."""
    return reduce(lambda a, b: a - b, [F.coalesce(col_of(c), F.lit(0)) for c in columns])


def safe_divide(numerator, denominator) -> Column:
    """Quotient, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_of(numerator), col_of(denominator))


def width_bucket(expr, min_value, max_value, num_buckets) -> Column:
    """Equal-width bucket number: 0 below the range, ``num_buckets + 1`` at or above its top."""
    def arg(v):
        return F.lit(v) if isinstance(v, (int, float)) else col_of(v)
    return F.width_bucket(col_of(expr), arg(min_value), arg(max_value), arg(num_buckets))


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees, in miles or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', got {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(col_of(c)) for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))
    return miles * MILES_TO_KM if unit == "km" else miles


def _scale(places: int) -> Column:
    return F.lit(Decimal(1).scaleb(-places))


def _div(a: Column, b: Column) -> Column:
    """Spark's integral division of longs (``div``): exact, truncating toward zero."""
    return F.call_function("div", a, b)


def _half_away_from_zero(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) to an integer, halves away from zero; denominator > 0."""
    magnitude = F.abs(numerator) * 2 + denominator
    return F.signum(numerator).cast("long") * _div(magnitude, denominator * 2)


def _to_decimal(scaled: Column, places: int, precision: int) -> Column:
    return (scaled.cast(f"decimal({precision},0)") * _scale(places)).cast(f"decimal({precision},{places})")


def round_ratio_half_up(numerator, denominator, places: int, precision: int = 18) -> Column:
    """Exact ``round(numerator / denominator, places)``, halves away from zero, as a decimal.

    Both inputs are integer columns. The rounding runs in integer arithmetic,
    so neither binary floating point nor an intermediate decimal scale can move
    a value across a rounding boundary. NULL when the denominator is 0 or NULL.
    """
    n = col_of(numerator).cast("long") * F.lit(10 ** places).cast("long")
    d = col_of(denominator).cast("long")
    value = _to_decimal(_half_away_from_zero(n, d), places, precision)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(f"decimal({precision},{places})")).otherwise(value)


def round_tenths_mean(sum_tenths, count, places: int = 1, precision: int = 18) -> Column:
    """Mean of values held as integer tenths, rounded half away from zero to ``places`` (at least 1)."""
    if places < 1:
        raise ValueError("places must be at least 1")
    n = col_of(sum_tenths).cast("long") * F.lit(10 ** (places - 1)).cast("long")
    d = col_of(count).cast("long")
    value = _to_decimal(_half_away_from_zero(n, d), places, precision)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(f"decimal({precision},{places})")).otherwise(value)


def round_half_twentieths(value, precision: int = 18) -> Column:
    """Round a double that is a multiple of 0.05 (a median of one-decimal values) to 1 place, halves away from zero."""
    m20 = F.round(col_of(value) * 20).cast("long")
    return _to_decimal(_half_away_from_zero(m20, F.lit(2).cast("long")), 1, precision)
