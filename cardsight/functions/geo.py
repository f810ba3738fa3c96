"""Great-circle geometry on degree coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_radians(c: Column | str) -> Column:
    """Degrees to radians (x * pi / 180); null stays null."""
    return F.radians(c)


def haversine_angle(lat1, lon1, lat2, lon2, radian_conversions: int = 1) -> Column:
    """Central angle in radians between two points given in degrees.

    angle = 2 asin(sqrt(h)), h = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2).
    The angle carries no Earth radius, so it lies in [0, pi]. Degrees are converted
    once. h is clamped to [0, 1] with `when` rather than `least`/`greatest`, which
    would turn a null h into a bound. Null when any coordinate is null.

    `radian_conversions` selects variants kept for comparisons: 0 feeds the degree
    values to the formula unconverted, 2 converts them twice.
    """
    if radian_conversions not in (0, 1, 2):
        raise ValueError("radian_conversions must be 0, 1 or 2")

    def conv(c):
        for _ in range(radian_conversions):
            c = F.radians(c)
        return c
    p1, l1, p2, l2 = (conv(c) for c in (lat1, lon1, lat2, lon2))
    h = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2))
    h = F.when(h > 1.0, F.lit(1.0)).when(h < 0.0, F.lit(0.0)).otherwise(h)
    return 2 * F.asin(F.sqrt(h))
