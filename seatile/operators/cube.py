"""Operators over the flattened ocean cube and surface layer.

The cube has a row per time, depth level and cell, and a column per variable. Tile frames look up its
integer cell indices ``(j, i)`` in the grid's sea bitmap (broadcast, a few megabytes even for a global
grid), so the cube is streamed once and never shuffled for the lookup. Rows loaded twice are exact
copies; they collapse in a distinct on the frame key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.functions.timeutil import utc_date
from seatile.operators.grid import TileGrid
from seatile.operators.regions import EDGES, inside, usable_boxes
from seatile.session import broadcast_if_small
from seatile.sources.daycube import in_years

CUBE_VARIABLES = ("thetao", "so")
SURFACE_VARIABLES = ("zos",)
ALL_VARIABLES = CUBE_VARIABLES + SURFACE_VARIABLES
CUBE_KEY = ("time", "depth_idx", "j", "i")


class UnknownVariableError(ValueError):
    """Raised for a variable that no layer carries."""


def _check_variables(variables, allowed) -> list[str]:
    variables = list(variables)
    bad = [v for v in variables if v not in allowed]
    if bad:
        raise UnknownVariableError(f"unknown variables: {', '.join(bad)}; known: {', '.join(allowed)}")
    return variables


def tile_frame(
    grid: TileGrid, cube: DataFrame, surface: DataFrame, var: str, bbox_id: str = "bbox_00"
) -> DataFrame:
    """One row per distinct ``(time, depth_idx, tile_id)`` of a sea tile for one variable.

    Surface variables have ``depth_idx`` -1 and a NULL depth. Missing values stay NULL.
    """
    _check_variables([var], ALL_VARIABLES)
    if var in SURFACE_VARIABLES:
        src = surface.select(
            "time", F.lit(-1).cast("bigint").alias("depth_idx"), F.lit(None).cast("double").alias("depth"),
            "j", "i", F.col(var).alias("value"),
        )
    else:
        src = cube.select("time", "depth_idx", "depth", "j", "i", F.col(var).alias("value"))
    framed = grid.on_tiles(src).select(
        "time", "depth_idx", "tile_id", "value", "depth", "tile_lon", "tile_lat",
        F.lit(bbox_id).alias("bbox_id"),
    )
    return framed.dropDuplicates(["time", "depth_idx", "tile_id"])


def tile_frame_multi(
    grid: TileGrid, cube: DataFrame, surface: DataFrame, variables=("thetao", "so"), bbox_id: str = "bbox_00"
) -> DataFrame:
    """Wide frame of several variables joined one to one on ``(time, depth_idx, tile_id)``.

    Variables of one layer come out of a single projection; mixing layers is an inner join, which has
    no rows when a surface variable meets a depth variable. Coordinates come from the first variable;
    variables not asked for are NULL.
    """
    variables = _check_variables(variables, ALL_VARIABLES)
    if not variables:
        raise ValueError("tile_frame_multi needs at least one variable")
    frames = []
    cube_vars = [v for v in variables if v in CUBE_VARIABLES]
    surf_vars = [v for v in variables if v in SURFACE_VARIABLES]
    groups = []
    for v in variables:
        group = cube_vars if v in CUBE_VARIABLES else surf_vars
        if group not in groups:
            groups.append(group)
    for group in groups:
        if group is cube_vars:
            src = cube.select("time", "depth_idx", "depth", "j", "i", *group)
        else:
            src = surface.select(
                "time", F.lit(-1).cast("bigint").alias("depth_idx"), F.lit(None).cast("double").alias("depth"),
                "j", "i", *group,
            )
        frames.append(
            grid.on_tiles(src).drop("j", "i").dropDuplicates(["time", "depth_idx", "tile_id"])
        )
    out = frames[0]
    for extra in frames[1:]:
        out = out.join(extra.drop("depth", "tile_lon", "tile_lat"), ["time", "depth_idx", "tile_id"], "inner")
    cols = []
    for v in ALL_VARIABLES:
        cols.append(F.col(v) if v in variables else F.lit(None).cast("float").alias(v))
    return out.select(
        "time", "depth_idx", "tile_id", "depth", "tile_lon", "tile_lat", F.lit(bbox_id).alias("bbox_id"), *cols
    )


def tile_time_series(grid: TileGrid, cube: DataFrame, var: str = "thetao", depth: float = 0.5) -> DataFrame:
    """``time, tile_id, value`` at one exact depth, missing values dropped."""
    _check_variables([var], CUBE_VARIABLES)
    rows = cube.filter(F.col("depth") == F.lit(float(depth))).select("time", "j", "i", F.col(var).alias("value"))
    return (
        grid.with_tile_id(rows.filter(F.col("value").isNotNull()), how="inner")
        .select("time", "tile_id", "value")
        .dropDuplicates(["time", "tile_id"])
    )


def cube_dedupe(cube: DataFrame, key=CUBE_KEY) -> DataFrame:
    """Every distinct cube row once; fails when rows share the key but differ elsewhere.

    The check is a step of its own, so it runs whatever columns are read later. It compares one hash per
    row, which keeps the aggregation small.
    """
    others = [c for c in cube.columns if c not in key]
    row = cube.select(*key, F.xxhash64(*others).alias("_row"))
    sides = row.groupBy(*key).agg(F.min("_row").alias("_lo"), F.max("_row").alias("_hi"))
    if not sides.filter("_lo <> _hi").isEmpty():
        raise ValueError("cube rows share a key but differ")
    return cube.distinct()


def cube_copies(cube: DataFrame, key=CUBE_KEY) -> DataFrame:
    """Per source file, the number of cube rows removed as copies."""
    g = cube.groupBy(*key, "source_file").agg(F.count(F.lit(1)).alias("n"))
    return g.groupBy("source_file").agg(F.sum(F.col("n") - 1).cast("bigint").alias("removed_copies"))


def cube_subset(
    cube: DataFrame,
    variables=CUBE_VARIABLES,
    box=(-12.0, 40.0, -8.0, 44.0),
    start=None,
    end=None,
    z_min: float | None = None,
    z_max: float | None = None,
) -> DataFrame:
    """Cube rows inside a closed box and optional closed time and depth ranges; copies kept.

    All conditions are plain column predicates, so they reach the Parquet scan as pushed filters.
    """
    variables = _check_variables(variables, CUBE_VARIABLES)
    min_lon, min_lat, max_lon, max_lat = box
    cond = F.col("lon").between(float(min_lon), float(max_lon)) & F.col("lat").between(float(min_lat), float(max_lat))
    if start is not None:
        cond = cond & (F.col("time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("time") <= F.lit(end).cast("timestamp"))
    if z_min is not None:
        cond = cond & (F.col("depth") >= F.lit(float(z_min)))
    if z_max is not None:
        cond = cond & (F.col("depth") <= F.lit(float(z_max)))
    var_cols = [F.col(v) if v in variables else F.lit(None).cast("float").alias(v) for v in CUBE_VARIABLES]
    return cube.filter(cond).select("time", "depth_idx", "depth", "j", "i", "lon", "lat", *var_cols)


def regional_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes usable for regional cubes: usable edges and a non-empty list of cube variables only."""
    vs = F.col("variables")
    known = F.array(*[F.lit(v) for v in CUBE_VARIABLES])
    ok_vars = vs.isNotNull() & (F.size(vs) > 0) & (F.size(F.array_except(vs, known)) == 0)
    return usable_boxes(boxes).filter(ok_vars & F.col("year").isNotNull())


def _box_buckets(boxes: DataFrame, side: float, cols) -> DataFrame:
    b = boxes.select(*cols, *EDGES)

    def bucket(c):
        return F.floor(F.col(c) / F.lit(side)).cast("long")

    return b.select(
        "*", F.explode(F.sequence(bucket("min_lon"), bucket("max_lon"))).alias("_bx")
    ).select("*", F.explode(F.sequence(bucket("min_lat"), bucket("max_lat"))).alias("_by"))


def cube_subset_many(cube: DataFrame, boxes: DataFrame, bucket_deg: float = 1.0) -> DataFrame:
    """One labelled subset per box and monthly period of the box's year; copies kept.

    A row in several boxes appears once per box. ``label`` is the trimmed lower-case box name, '_',
    and the period's first day.
    """
    rb = regional_boxes(boxes)
    buckets = broadcast_if_small(_box_buckets(rb, bucket_deg, ("box_id", "box_name", "year")))
    span = rb.agg(*(F.min(e).alias(e) for e in EDGES[:2]), *(F.max(e).alias(e) for e in EDGES[2:])).first()
    near = F.lit(False) if span["min_lon"] is None else (
        F.col("lon").between(span["min_lon"], span["max_lon"]) & F.col("lat").between(span["min_lat"], span["max_lat"])
    )
    c = in_years(cube, rb).filter(near).select(
        "*",
        F.floor(F.col("lon") / F.lit(bucket_deg)).cast("long").alias("_bx"),
        F.floor(F.col("lat") / F.lit(bucket_deg)).cast("long").alias("_by"),
        utc_date(F.col("time")).alias("_day"),
    )
    joined = c.join(buckets, ["_bx", "_by"]).filter(
        inside(F.col("lon"), F.col("lat"), F.col("min_lon"), F.col("min_lat"), F.col("max_lon"), F.col("max_lat"))
        & (F.year("_day") == F.col("year"))
    )
    label = F.concat(F.lower(F.trim(F.col("box_name"))), F.lit("_"), F.date_format(F.trunc("_day", "month"), "yyyy-MM-dd"))
    return joined.select(
        "box_id", label.alias("label"), "time", "depth_idx", "j", "i", "depth", "thetao", "so"
    )


def grid_mismatches(cube: DataFrame, cells: DataFrame) -> DataFrame:
    """Source files with a cell whose lon or lat differs from the grid at the same ``(j, i)``."""
    g = broadcast_if_small(cells.select("j", "i", F.col("lon").alias("_glon"), F.col("lat").alias("_glat")))
    return (
        cube.select("source_file", "j", "i", "lon", "lat").join(g, ["j", "i"], "left")
        .filter(~F.coalesce((F.col("lon") == F.col("_glon")) & (F.col("lat") == F.col("_glat")), F.lit(False)))
        .select("source_file")
        .distinct()
    )
