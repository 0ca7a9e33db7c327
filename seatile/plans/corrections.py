"""Hauls whose position can't be right and that nobody has corrected yet.

A haul is fine when it lies in the closed rectangle of a sea cell. A position on an edge lies in up to four
cells, so each axis gives up to two indices and every combination is looked up in the grid's sea bitmap. All
tables involved are bounded by the axes; hauls are not shuffled to find their cells.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatile.operators import nearest
from seatile.operators.grid import TileGrid, axis_edges
from seatile.plans.tile_tables import HaulWorkspace


def _with_holding(points: DataFrame, ax: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the axis indices, at most two, whose closed interval holds ``value``: ``<name>0`` and ``<name>1``."""
    bins = nearest.AxisBins(ax)
    edges = axis_edges(ax).select("idx", F.least("lo", "hi").alias("lo"), F.greatest("lo", "hi").alias("hi"))
    listed = (
        bins.table.select("bin", F.explode("cands.idx").alias("idx")).join(F.broadcast(edges), "idx")
        .groupBy("bin").agg(F.sort_array(F.collect_list(F.struct("idx", "lo", "hi"))).alias("cells"))
    )
    found = points.withColumn("bin", bins.bin_of(value)).join(F.broadcast(listed), "bin", "left").drop("bin")
    holding = F.filter("cells", lambda c: value.between(c["lo"], c["hi"]))
    return found.withColumn("cells", holding).select(
        *points.columns, *(F.try_element_at("cells", F.lit(k + 1))["idx"].alias(f"{name}{k}") for k in (0, 1))
    )


def off_sea(points: DataFrame, grid: TileGrid) -> DataFrame:
    """The points in no sea cell's rectangle, with ``kind``: 'off_grid' outside all cells, else 'not_sea'."""
    found = _with_holding(points, grid.lon_axis, F.col("lon"), "_i")
    found = _with_holding(found, grid.lat_axis, F.col("lat"), "_j").withColumn("_sea", F.lit(False))
    for j, i in product(("_j0", "_j1"), ("_i0", "_i1")):
        found = grid.with_tile_id(found, j, i).withColumn("_sea", F.col("_sea") | F.col("tile_id").isNotNull()).drop("tile_id")
    kind = F.when(F.col("_i0").isNull() | F.col("_j0").isNull(), "off_grid").otherwise("not_sea")
    return found.filter("NOT _sea").select(*points.columns, kind.alias("kind"))


def hauls_needing_correction(ws: HaulWorkspace, fixes: DataFrame) -> DataFrame:
    """Uncorrected hauls on land or off the grid, with the nearest sea tile as a hint where they may belong."""
    open_hauls = ws.points.join(fixes.select("haul_id").distinct(), "haul_id", "left_anti")
    wrong = off_sea(open_hauls.select("haul_id", "vessel_code", "lon", "lat"), ws.grid)
    return nearest.nearest_tile(wrong, ws.grid, ws.lat0).select(
        "haul_id", "vessel_code", "lon", "lat", "kind", "tile_id", F.sqrt("d2").alias("dist")
    )
