"""Ocean conditions where and when hauls took place.

* ``tile_day_conditions``: temperature and salinity down the water column for every tile-day, inside
  the tile's small extraction box and depth range.
* ``haul_conditions``: the same levels for each haul at its tile's cell and day.
* ``haul_environment``: one row per haul with the surface height and the shallowest and deepest level it reached.
* ``surface_at_tile_days``: sea surface height at each tile-day's cell.

Each is one equi-join of reduced tile-days (or points) with the cube, which is scanned once with
only the needed columns; copies loaded twice into the cube collapse in a distinct over the small
join result rather than in a shuffle of the whole cube.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.functions.timeutil import utc_date
from seatile.operators import extract
from seatile.plans.tile_tables import HaulWorkspace
from seatile.session import broadcast_if_small


def tile_day_conditions(ws: HaulWorkspace, cube: DataFrame) -> DataFrame:
    requests = ws.requests()
    rows = extract.extract_for_requests(
        requests, cube, bucket_side=ws.grid.lon_spacing(), carry=("tile_id", "day")
    )
    return rows.select("tile_id", "time", "depth", "lon", "lat", "thetao", "so").distinct()


def tile_day_levels(ws: HaulWorkspace, cube: DataFrame) -> DataFrame:
    """Per tile-day, the cube levels at the tile's cell on that UTC day within the tile's depth range."""
    td = ws.tile_days.filter(F.col("tile_id") >= 0).select(
        "tile_id", F.col("tile_j").alias("j"), F.col("tile_i").alias("i"), utc_date(F.col("time")).alias("day"),
        F.greatest(F.col("deepest_depth"), F.lit(extract.DEPTH_FLOOR)).alias("z_max"),
    )
    wanted = broadcast_if_small(td)
    return (
        extract.within_days(cube, td)
        .select(utc_date(F.col("time")).alias("day"), "j", "i", "time", "depth_idx", "depth", "thetao", "so")
        .join(wanted, ["day", "j", "i"])
        .filter(F.col("depth").between(F.lit(extract.DEPTH_FLOOR), F.col("z_max")))
        .select("tile_id", "day", "time", "depth_idx", "depth", "thetao", "so")
        .distinct()
    )


def at_hauls(ws: HaulWorkspace, levels: DataFrame) -> DataFrame:
    """The rows of ``levels`` for each clean haul of their ``tile_id`` and ``day``."""
    hauls = ws.assigned.filter((F.col("tile_id") >= 0) & F.col("day").isNotNull()).select("haul_id", "tile_id", "day")
    return hauls.join(levels, ["tile_id", "day"]).select("haul_id", *(c for c in levels.columns if c != "day"))


def haul_conditions(ws: HaulWorkspace, cube: DataFrame) -> DataFrame:
    """Per clean haul, the cube levels at its tile's cell on its UTC day within its depth range.

    Tile-day levels are extracted first (one lookup per tile-day, not per haul) and then joined back
    to the hauls of that tile-day.
    """
    return at_hauls(ws, tile_day_levels(ws, cube))


def haul_surface_conditions(ws: HaulWorkspace, cube: DataFrame, surface: DataFrame) -> DataFrame:
    """Sea surface height per clean haul next to its water-column levels.

    One row per level with the height at the same time, if any. A height without levels gives one row with
    ``depth_idx`` -1.
    """
    hauls = ws.assigned.filter((F.col("tile_id") >= 0) & F.col("day").isNotNull()).select("haul_id", "tile_id", "day")
    heights = (
        ws.grid.with_tile_id(extract.within_days(surface, hauls), how="inner")
        .select(utc_date(F.col("time")).alias("day"), "time", "tile_id", "zos")
        .join(hauls, ["tile_id", "day"])
        .select("haul_id", "tile_id", "time", "zos")
    )
    return haul_conditions(ws, cube).join(heights, ["haul_id", "tile_id", "time"], "full").select(
        "haul_id", "tile_id", "time", "zos", F.coalesce("depth_idx", F.lit(-1)).cast("bigint").alias("depth_idx"),
        "depth", "thetao", "so",
    )


def surface_at_tile_days(ws: HaulWorkspace, surface: DataFrame) -> DataFrame:
    td = ws.tile_days.filter(F.col("tile_id") >= 0).select(
        "tile_id", F.col("tile_j").alias("j"), F.col("tile_i").alias("i"), "time", utc_date(F.col("time")).alias("day")
    )
    wanted = broadcast_if_small(td)
    s = extract.within_days(surface, td).select(utc_date(F.col("time")).alias("day"), "j", "i", "zos")
    return s.join(wanted, ["day", "j", "i"]).select("tile_id", "time", "zos").distinct()


def _number(name: str):
    """A variable, NULL where it is NaN."""
    return F.nanvl(name, F.lit(None).cast("float"))


def haul_environment(ws: HaulWorkspace, cube: DataFrame, surface: DataFrame) -> DataFrame:
    """One row per clean haul: surface height, and the water near the surface and at fishing depth.

    ``status`` tells why there is no water: the haul's day doesn't exist, the cube lacks its cell on that day,
    or no level down to its depth has both temperature and salinity. Levels are listed once per tile-day, so
    a busy tile costs one list a day, however many hauls it has.
    """
    hauls = ws.assigned.select("haul_id", "vessel_code", "day", "lon", "lat", "depth", "tile_id", F.col("tile_j").alias("j"), F.col("tile_i").alias("i"))
    cells = broadcast_if_small(hauls.filter(F.col("day").isNotNull()).select("day", "j", "i").distinct())
    usable = (F.col("depth") >= extract.DEPTH_FLOOR) & F.col("thetao").isNotNull() & F.col("so").isNotNull()
    levels = (
        extract.within_days(cube, hauls)
        .select(utc_date(F.col("time")).alias("day"), "j", "i", "depth", "time", "depth_idx", _number("thetao").alias("thetao"), _number("so").alias("so"))
        .join(cells, ["day", "j", "i"])
        .groupBy("day", "j", "i")
        .agg(F.sort_array(F.collect_set(F.when(usable, F.struct("depth", "time", "depth_idx", "thetao", "so")))).alias("levels"))
    )
    heights = (
        extract.within_days(surface, hauls).select(utc_date(F.col("time")).alias("day"), "j", "i", "time", "zos")
        .join(cells, ["day", "j", "i"]).groupBy("day", "j", "i").agg(F.min_by("zos", "time").alias("zos"))
    )
    found = (
        hauls.join(broadcast_if_small(levels), ["day", "j", "i"], "left").join(broadcast_if_small(heights), ["day", "j", "i"], "left")
        .withColumn("reached", F.filter("levels", lambda level: level["depth"] <= F.col("depth")))
        .withColumn("top", F.try_element_at("reached", F.lit(1)))
        .withColumn("deepest", F.try_element_at("reached", F.lit(-1))["depth"])
        # Levels are in order of depth, time and index, so the first of the deepest ones wins.
        .withColumn("gear", F.try_element_at(F.filter("reached", lambda level: level["depth"] == F.col("deepest")), F.lit(1)))
    )
    status = (
        F.when(F.col("day").isNull(), "bad_day").when(F.col("levels").isNull(), "no_ocean_day")
        .when(F.col("top").isNull(), "no_level").otherwise("ok")
    )
    return found.select(
        "haul_id", "vessel_code", "day", "lon", "lat", "depth", "tile_id", "zos",
        *(F.col(f"{level}.{c}").alias(f"{level}_{c}") for level in ("top", "gear") for c in ("depth", "thetao", "so")),
        status.alias("status"),
    )
