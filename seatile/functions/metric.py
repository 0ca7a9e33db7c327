"""The distance used to match points to tiles.

With ``c = cos(radians(lat0))`` the squared distance is ``(c·lon - c·tile_lon)² + (lat - tile_lat)²``:
a plane in which longitudes are shrunk by the cosine of one reference latitude. Longitude does not wrap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def lon_scale(lat0: float) -> float:
    """``cos(radians(lat0))``, computed once for a whole run."""
    return math.cos(math.radians(lat0))


def squared_distance(lon: Column, lat: Column, tile_lon: Column, tile_lat: Column, c: float | Column) -> Column:
    c = F.lit(c)
    dx = c * lon - c * tile_lon
    dy = lat - tile_lat
    return dx * dx + dy * dy


def rounded(value: Column, digits: int) -> Column:
    """``round(value, digits)``, which is slow, taken only where ``value`` is close to a half of the last digit."""
    shifted = value * F.lit(10.0**digits)
    clear = F.abs(shifted - F.floor(shifted) - 0.5) > 0.001
    return F.when(clear, F.rint(shifted) / F.lit(10.0**digits)).otherwise(F.round(value, digits))
