"""Usual temperature and salinity per sea tile, calendar month and level, and how far values lie from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.functions.timeutil import utc_date, utc_period
from seatile.operators.cube import CUBE_VARIABLES
from seatile.operators.grid import TileGrid
from seatile.operators.regions import points_in_boxes
from seatile.session import broadcast_if_small

CLIMATE_KEY = ("tile_id", "month", "depth_idx", "depth")


def _number(name: str):
    """A variable as a double, NULL where it is NaN."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def tile_climatology(grid: TileGrid, *cubes: DataFrame) -> DataFrame:
    """Count, mean and sample standard deviation per tile, month and level over all years of ``cubes``.

    Rows loaded twice into a cube count once. Missing values are ignored, and levels without any value
    have no row. Every day counts alike, however many a year has.
    """
    rows = None
    for k, cube in enumerate(cubes):
        # Copies agree in every column, so they are found by the few that are needed.
        found = grid.with_tile_id(cube.select("time", "depth_idx", "depth", "j", "i", *CUBE_VARIABLES), how="inner").select(
            F.lit(k).alias("cube"), "tile_id", "time", "depth_idx", "depth", *CUBE_VARIABLES
        )
        rows = found if rows is None else rows.unionByName(found)
    # Most groups have few days, so rows are moved once, for the copies and the figures alike.
    days = rows.repartition("tile_id", "depth_idx").distinct().select(
        "tile_id", F.month(utc_date(F.col("time"))).alias("month"), "depth_idx", "depth", F.year(utc_date(F.col("time"))).alias("year"),
        *(_number(v).alias(v) for v in CUBE_VARIABLES),
    )
    figures = [
        figure(v).alias(f"{v}_{name}") for v in CUBE_VARIABLES
        for name, figure in (("n", F.count), ("mean", F.avg), ("std", F.stddev_samp))
    ]
    return (
        days.where(F.coalesce(*CUBE_VARIABLES).isNotNull()).groupBy(*CLIMATE_KEY)
        .agg(F.size(F.collect_set("year")).cast("bigint").alias("n_years"), *figures)
    )


def anomalies(conditions: DataFrame, climatology: DataFrame) -> DataFrame:
    """Each row of ``conditions`` with its distance from the usual value, plain and in standard deviations.

    A distance is NULL without a value or a mean, a score also where the values never vary. Other columns are kept.
    """
    usual = climatology.select(*CLIMATE_KEY, *(f"{v}_{s}" for v in CUBE_VARIABLES for s in ("mean", "std")))
    joined = conditions.withColumn("month", F.month(utc_date(F.col("time")))).join(usual, list(CLIMATE_KEY), "left")
    columns = [c for c in conditions.columns if c not in CUBE_VARIABLES]
    for v in CUBE_VARIABLES:
        diff = _number(v) - F.col(f"{v}_mean")
        spread = F.when(F.col(f"{v}_std") > 0, F.col(f"{v}_std"))
        columns += [v, f"{v}_mean", diff.alias(f"{v}_diff"), (diff / spread).alias(f"{v}_score")]
    return joined.select(*columns)


def regional_index(grid: TileGrid, cube: DataFrame, history: DataFrame, boxes: DataFrame) -> DataFrame:
    """Monthly surface temperature and salinity of each region, and their distance from the usual values.

    Values are weighted by the area of their tile. Usual is a tile's mean in that calendar month over all years
    of ``history``. Distances are averaged over tiles that have both, so a tile without data doesn't look like a
    change. Days are reduced to one row per tile and month before tiles meet their regions.
    """
    def surface(rows: DataFrame, *keep):
        found = grid.with_tile_id(rows.filter(F.col("depth_idx") == 0), how="inner")
        return found.select("time", "tile_id", *(_number(v).alias(v) for v in CUBE_VARIABLES)).distinct().select(
            "tile_id", F.month(utc_date(F.col("time"))).alias("month"), *keep, *CUBE_VARIABLES
        )

    usual = surface(history).groupBy("tile_id", "month").agg(*(F.avg(v).alias(f"{v}_usual") for v in CUBE_VARIABLES))
    months = surface(cube, utc_period(F.col("time")).alias("period")).groupBy("tile_id", "month", "period").agg(
        *(f(v).alias(f"{v}_{name}") for v in CUBE_VARIABLES for name, f in (("sum", F.sum), ("n", F.count)))
    ).join(usual, ["tile_id", "month"], "left")
    regions = points_in_boxes(grid.tiles, boxes, lon="tile_lon", lat="tile_lat").select(
        "box_id", "tile_id", F.cos(F.radians("tile_lat")).alias("area")
    )
    figures = []
    for v in CUBE_VARIABLES:
        n, total, normal = F.col(f"{v}_n"), F.col(f"{v}_sum"), F.col(f"{v}_usual")
        weight = F.sum(F.when(normal.isNotNull(), F.col("area") * n))
        figures += [
            F.try_divide(F.sum(F.col("area") * total), F.sum(F.col("area") * n)).alias(v),
            F.try_divide(F.sum(F.col("area") * (total - n * normal)), weight).alias(f"{v}_diff"),
        ]
    found = months.filter(" + ".join(f"{v}_n" for v in CUBE_VARIABLES) + " > 0")
    return found.join(broadcast_if_small(regions), "tile_id").groupBy("box_id", "period").agg(*figures)


def mixed_layer(grid: TileGrid, cube: DataFrame, reference: float = 10.0, change: float = 0.2) -> DataFrame:
    """How deep the well-mixed surface layer reaches, per sea tile and time.

    It ends at the first depth below ``reference`` metres whose temperature differs by ``change`` from the one
    there; between levels, temperature changes linearly. Without such a depth the layer reaches to the last
    level (``to_end``), and without a temperature at the reference depth nothing is known.
    """
    level, ref = F.struct("depth", "depth_idx", "thetao"), F.col("ref_thetao")
    rows = grid.with_tile_id(cube.select("time", "depth", "depth_idx", "j", "i", _number("thetao").alias("thetao")), how="inner")
    profiles = rows.filter(F.col("thetao").isNotNull()).groupBy("tile_id", "time").agg(
        F.sort_array(F.collect_set(level)).alias("levels")
    )
    # Of levels with equal depth the first counts, the one of the lowest index.
    single = F.filter("levels", lambda x, k: (k == 0) | (x["depth"] > F.get("levels", k - 1)["depth"]))
    above = F.try_element_at(F.filter("levels", lambda x: x["depth"] <= reference), F.lit(-1))
    below = F.try_element_at(F.filter("levels", lambda x: x["depth"] >= reference), F.lit(1))

    def between(depth, a, b):
        """The temperature at ``depth`` on the line from level ``a`` to ``b``."""
        share = F.coalesce(F.try_divide(depth - a["depth"], b["depth"] - a["depth"]), F.lit(0.0))
        return a["thetao"] + share * (b["thetao"] - a["thetao"])

    found = (
        profiles.withColumn("levels", single).withColumn("above", above).withColumn("below", below)
        .withColumn("ref_thetao", between(F.lit(reference), F.col("above"), F.col("below")))
        .withColumn("deeper", F.filter("levels", lambda x: x["depth"] > reference))
        .withColumn("end", F.try_element_at(F.filter("deeper", lambda x: F.abs(x["thetao"] - ref) >= change), F.lit(1)))
        .withColumn("last", F.coalesce(
            F.try_element_at(F.filter("deeper", lambda x: x["depth"] < F.col("end.depth")), F.lit(-1)),
            F.struct(F.lit(reference).alias("depth"), F.lit(None).cast("bigint").alias("depth_idx"), ref.alias("thetao")),
        ))
    )
    target = ref + F.when(F.col("end.thetao") > ref, change).otherwise(-change)
    crossing = F.col("last.depth") + (F.col("end.depth") - F.col("last.depth")) * F.try_divide(
        target - F.col("last.thetao"), F.col("end.thetao") - F.col("last.thetao")
    )
    known = ref.isNotNull()
    return found.select(
        "tile_id", "time", "ref_thetao",
        F.when(known, F.coalesce(crossing, F.element_at("levels", -1)["depth"])).alias("mixed_depth"),
        F.when(known, F.col("end").isNull()).alias("to_end"),
    )
