"""Audits of tile assignments: two assignments compared cell by cell, and accuracy on a sample.

Neighbours are judged on grid indices (cells differing by at most one in ``j`` and in ``i``) and the
compass direction comes from the signs of the centre differences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.operators.grid import TileGrid


def _with_cells(df: DataFrame, grid: TileGrid, tile_col: str, prefix: str) -> DataFrame:
    t = grid.tiles_b().select(
        F.col("tile_id").alias(tile_col), F.col("j").alias(f"{prefix}j"), F.col("i").alias(f"{prefix}i"),
        F.col("tile_lon").alias(f"{prefix}lon"), F.col("tile_lat").alias(f"{prefix}lat"),
    )
    return df.join(t, tile_col, "left")


def relation(a_j, a_i, b_j, b_i, same):
    """'same', 'neighbor' (cells at most one step apart on both axes) or 'non_neighbor'."""
    near = (F.abs(a_j - b_j) <= 1) & (F.abs(a_i - b_i) <= 1)
    return F.when(same, F.lit("same")).when(near, F.lit("neighbor")).otherwise(F.lit("non_neighbor"))


def direction(dlat, dlon):
    """Compass direction of a centre difference: N/S by latitude sign, E/W by longitude sign."""
    ns = F.when(dlat > 0, F.lit("N")).when(dlat < 0, F.lit("S")).otherwise(F.lit(""))
    ew = F.when(dlon > 0, F.lit("E")).when(dlon < 0, F.lit("W")).otherwise(F.lit(""))
    d = F.concat(ns, ew)
    return F.when(d != "", d)


def assignment_audit(a: DataFrame, b: DataFrame, grid: TileGrid, id_col: str = "haul_id") -> DataFrame:
    """Compare assignments ``a`` and ``b`` (``id_col, tile_id``) of the same points, both ≥ 0."""
    pairs = a.select(id_col, F.col("tile_id").alias("tile_a")).join(
        b.select(id_col, F.col("tile_id").alias("tile_b")), id_col
    ).filter((F.col("tile_a") >= 0) & (F.col("tile_b") >= 0))
    pairs = _with_cells(_with_cells(pairs, grid, "tile_a", "a_"), grid, "tile_b", "b_")
    status = relation(F.col("a_j"), F.col("a_i"), F.col("b_j"), F.col("b_i"), F.col("tile_a") == F.col("tile_b"))
    dirn = F.when(
        status == "neighbor", direction(F.col("b_lat") - F.col("a_lat"), F.col("b_lon") - F.col("a_lon"))
    )
    return pairs.select(id_col, "tile_a", "tile_b", status.alias("status"), dirn.alias("direction"))


def accuracy_summary(assigned: DataFrame, exhaustive: DataFrame, grid: TileGrid, id_col: str = "haul_id") -> DataFrame:
    """Per category that occurs: count and percent of the sample (assigned vs exhaustive tile)."""
    audit = assignment_audit(assigned, exhaustive, grid, id_col)
    total = exhaustive.count()
    return audit.groupBy(F.col("status").alias("category")).agg(
        F.count(F.lit(1)).alias("n")
    ).select("category", F.col("n").cast("bigint"), (F.lit(100.0) * F.col("n") / F.lit(max(total, 1))).alias("percent"))
