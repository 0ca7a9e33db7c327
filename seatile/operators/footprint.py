"""Fishing pressure: how far was towed in each grid cell and month, by how many tows and vessels.

A tow is the straight line in longitude and latitude between a haul's two ends. It is cut where it crosses the
edges of the grid, and each part counts for the cell it lies in. The edges are one short list for each axis, held
as constants of the query, so tows are cut where they are read and only the parts' sums are shuffled.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatile.functions.text import calendar_day, packed_to_degrees, parse_decimal
from seatile.operators.grid import TileGrid, axis_edges
from seatile.operators.regions import KM_PER_DEGREE

# Parts up to this length touch a cell rather than cross it.
SHORTEST_PART_KM = 0.001
TOW_STATES = ("corrected", "unreal_day", "missing_end", "bad_end", "usable")


def tows(annotated: DataFrame, fixes: DataFrame) -> DataFrame:
    """Clean hauls with both ends ``lon0, lat0, lon1, lat1``, their ``day`` and whether the tow is usable.

    ``state`` is 'usable' or the first thing amiss: a corrected haul (its ends are no longer certain), a day that
    does not exist, an end without text, or one whose text does not decode.
    """
    texts = ("lon_inicio", "lat_inicio", "lon_final", "lat_final")
    fixed = fixes.select(F.col("haul_id").alias("_fixed")).distinct()
    hauls = annotated.filter("reason = 'kept'").join(fixed, F.col("idlance") == F.col("_fixed"), "left")
    # Texts are parsed in a projection of their own, once for each row.
    parsed = hauls.select(
        F.col("idlance").alias("haul_id"), "vessel_code", calendar_day(F.col("date")).alias("day"), "_fixed",
        F.greatest(*(F.col(t).isNull() for t in texts)).alias("_missing"), *(parse_decimal(F.col(t)).alias(t) for t in texts),
    )
    state = (
        F.when(F.col("_fixed").isNotNull(), "corrected")
        .when(F.col("day").isNull(), "unreal_day")
        .when(F.col("_missing"), "missing_end")
        .when(F.greatest(*(F.col(t).isNull() for t in texts)), "bad_end")
        .otherwise("usable")
    )
    ends = (
        packed_to_degrees(F.col(text), negate=text.startswith("lon")).alias(name)
        for text, name in zip(texts, ("lon0", "lat0", "lon1", "lat1"))
    )
    return parsed.select("haul_id", "vessel_code", "day", *ends, state.alias("state"))


def tow_report(hauls: DataFrame) -> DataFrame:
    """How many clean hauls have a usable tow, and how many do not for each reason, zero counts included."""
    states = hauls.sparkSession.createDataFrame([(s,) for s in TOW_STATES], "state string")
    counts = hauls.groupBy("state").agg(F.count("*").alias("n"))
    return states.join(counts, "state", "left").select("state", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


class AxisCuts:
    """The edges of one grid axis as constants: which of them a span crosses, and which cell holds a value.

    An axis has a few thousand values at most, so its edges are read once. They are listed by evenly wide bins,
    and a value is compared only with the edges of its bin. Descending axes are turned round by their sign.
    """

    def __init__(self, ax: DataFrame):
        cells = [r for r in axis_edges(ax).orderBy("idx").collect() if r.lo is not None and r.hi is not None]
        self.sign = -1.0 if cells and cells[0].lo > cells[0].hi else 1.0
        self.edges = [self.sign * r.lo for r in cells] + [self.sign * r.hi for r in cells[-1:]]
        self.indices = [r.idx for r in cells]
        if cells:
            self.width = (self.edges[-1] - self.edges[0]) / len(cells)
            bins = [self._bin(e) for e in self.edges]
            # How many edges lie before each bin; the last edge opens a bin of its own.
            self.before = [bisect_left(bins, k) for k in range(len(cells) + 2)]

    def _bin(self, value: float) -> int:
        return math.floor((value - self.edges[0]) / self.width)

    def _edges_before_bin(self, value: Column, after: int = 0) -> Column:
        n = len(self.indices)
        k = F.floor((value - F.lit(self.edges[0])) / F.lit(self.width)) + after
        return _constant(self.before, "array<int>")[F.least(F.greatest(k, F.lit(0)), F.lit(n + 1)).cast("int")]

    def crossed(self, start: Column, end: Column) -> Column:
        """Array of the edges strictly between two values."""
        if not self.indices:
            return F.array().cast("array<double>")
        low, high = F.least(self.sign * start, self.sign * end), F.greatest(self.sign * start, self.sign * end)
        first = self._edges_before_bin(low)
        near = F.slice(_constant(self.edges, "array<double>"), first + 1, self._edges_before_bin(high, 1) - first)
        return F.transform(F.filter(near, lambda e: (e > low) & (e < high)), lambda e: self.sign * e)

    def holds(self, value: Column) -> Column:
        """Whether ``value`` is on the grid."""
        return (self.sign * value).between(self.edges[0], self.edges[-1]) if self.indices else F.lit(False)

    def index_of(self, value: Column) -> Column:
        """The index of the cell that holds ``value``, on an edge the higher one; NULL off the grid."""
        if not self.indices:
            return F.lit(None).cast("int")
        v = self.sign * value
        first = self._edges_before_bin(v)
        near = F.slice(_constant(self.edges, "array<double>"), first + 1, self._edges_before_bin(v, 1) - first)
        position = first + F.size(F.filter(near, lambda e: e <= v))
        position = F.when(v == self.edges[-1], F.lit(len(self.indices))).otherwise(position)
        return F.when(self.holds(value), F.get(_constant(self.indices, "array<int>"), position - 1))


def _constant(values: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), kind)


def fishing_footprint(hauls: DataFrame, grid: TileGrid) -> DataFrame:
    """Kilometres towed, tows and vessels for each grid cell and month with fishing.

    ``hauls`` are those of ``tows``. ``tile_id`` is -1 where the cell is not sea.
    """
    lon, lat = AxisCuts(grid.lon_axis), AxisCuts(grid.lat_axis)
    # Ends in a fixed order, so that the direction of a tow makes no difference, not even by rounding.
    one, other = F.struct(F.col("lon0").alias("x"), F.col("lat0").alias("y")), F.struct(F.col("lon1").alias("x"), F.col("lat1").alias("y"))
    lines = (
        hauls.filter("state = 'usable'")
        .select("vessel_code", F.date_format("day", "yyyy-MM").alias("period"), F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
        .select("vessel_code", "period", "a.x", "a.y", (F.col("b.x") - F.col("a.x")).alias("dx"), (F.col("b.y") - F.col("a.y")).alias("dy"))
    )
    x, y, dx, dy = (F.col(c) for c in ("x", "y", "dx", "dy"))
    scale = F.cos(F.radians(y + dy / 2))
    # Where along the tow, from 0 to 1, it crosses an edge.
    cuts = F.array_sort(F.concat(
        F.array(F.lit(0.0), F.lit(1.0)),
        F.transform(lon.crossed(x, x + dx), lambda e: (e - x) / dx),
        F.transform(lat.crossed(y, y + dy), lambda e: (e - y) / dy),
    ))
    cut = lines.withColumn("km", KM_PER_DEGREE * F.sqrt((scale * dx) ** 2 + dy**2)).withColumn("cuts", cuts)
    spans = F.transform(F.slice("cuts", 2, F.size("cuts") - 1), lambda end, k: F.struct(F.get("cuts", k).alias("start"), end.alias("end")))
    parts = cut.select("*", F.inline(spans)).withColumn("km", (F.col("end") - F.col("start")) * F.col("km"))
    middle = (F.col("start") + F.col("end")) / 2
    middles = parts.filter(F.col("km") > SHORTEST_PART_KM).select(
        "period", "vessel_code", "km", (x + middle * dx).alias("lon"), (y + middle * dy).alias("lat")
    )
    placed = middles.filter(lon.holds(F.col("lon")) & lat.holds(F.col("lat"))).select(
        lat.index_of(F.col("lat")).alias("j"), lon.index_of(F.col("lon")).alias("i"), "period", "vessel_code", "km"
    )
    # A line crosses a cell once, so each part is another tow.
    sums = placed.groupBy("j", "i", "period").agg(
        F.sum("km").alias("km"), F.count("*").alias("n_tows"), F.count_distinct("vessel_code").alias("n_vessels")
    )
    return grid.with_tile_id(sums).select(
        "j", "i", "period", F.coalesce("tile_id", F.lit(-1)).cast("bigint").alias("tile_id"), "km", "n_tows", "n_vessels"
    )
