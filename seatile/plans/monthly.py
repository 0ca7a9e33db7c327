"""Monthly tile tables of the cube, their blocks of consecutive months, and regional monthly cubes.

The month comes from each row's UTC time, never from a file name, so two files of one month both
keep their rows. Writing is partitioned by period with dynamic overwrite, which replaces only the
periods written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seatile.functions.timeutil import utc_date, utc_period
from seatile.operators import cube as cube_ops
from seatile.operators import regions
from seatile.operators.grid import TileGrid
from seatile.session import broadcast_if_small
from seatile.sources.csvfiles import list_files
from seatile.sources.daycube import in_years

PERIOD_COLUMNS = (
    "period", "time", "depth_idx", "tile_id", "tile_lon", "tile_lat", "depth", "thetao", "so",
)


class GridMismatchError(ValueError):
    """Raised when a source file's cells do not sit on the catalog's grid."""


def check_grid(cube: DataFrame, cells: DataFrame) -> None:
    """Fail when any source file's cell has lon or lat different from the grid at the same (j, i)."""
    bad = cube_ops.grid_mismatches(cube, cells).limit(5).collect()
    if bad:
        raise GridMismatchError("grid differs in " + ", ".join(r["source_file"] for r in bad))


def period_frames(grid: TileGrid, cube: DataFrame) -> DataFrame:
    """Distinct cube rows on sea tiles as monthly tile rows (copies once), with ``period``."""
    framed = grid.on_tiles(cube.select("time", "depth_idx", "depth", "j", "i", "thetao", "so"))
    return framed.dropDuplicates(["time", "depth_idx", "tile_id"]).select(
        utc_period(F.col("time")).alias("period"),
        "time", "depth_idx", "tile_id", "tile_lon", "tile_lat", "depth", "thetao", "so",
    )


def period_export(grid: TileGrid, cube: DataFrame, cells: DataFrame, check: bool = True) -> DataFrame:
    """Monthly tile tables of temperature and salinity, after checking every file's grid.

    Fails when no cube row lies on a sea tile.
    """
    if check:
        check_grid(cube, cells)
    if grid.with_tile_id(cube.select("j", "i"), how="inner").isEmpty():
        raise ValueError("empty extract: no cube row lies on a sea tile")
    return period_frames(grid, cube)


def write_period_export(frames: DataFrame, out_dir: str, fmt: str = "parquet") -> int:
    """Write one output per month, replacing only the months written; fails on an empty extract."""
    frames = frames.cache()
    n = frames.count()
    if n == 0:
        frames.unpersist()
        raise ValueError("empty extract: no rows to export")
    # Range partitioning spreads a month over as many tasks as its size needs (a month of a large
    # cube never lands in one task) while each task writes a contiguous, sorted run of tiles.
    (
        frames.repartitionByRange("period", "tile_id", "time")
        .sortWithinPartitions("period", "tile_id", "time", "depth_idx")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("period").format(fmt).save(out_dir)
    )
    frames.unpersist()
    return n


def stored_months(spark: SparkSession, folder: str) -> dict[str, StructType]:
    """The schema of each monthly table that ``write_period_export`` stored under ``folder``, by period."""
    tables = sorted({file.rsplit("/", 1)[0] for file in list_files(spark, folder, "*.parquet")})
    with ThreadPoolExecutor(16) as pool:
        schemas = list(pool.map(lambda table: spark.read.parquet(table).schema, tables))
    return {table.rsplit("period=", 1)[1]: schema for table, schema in zip(tables, schemas)}


def concat_periods(spark: SparkSession, folder: str) -> DataFrame:
    """All stored monthly tables as one, failing unless they share the same columns in the same order.

    Schemas are compared before any row is read: columns of equal type that changed places would
    otherwise end up under each other's names in systems that go by position.
    """
    months = stored_months(spark, folder)
    if not months:
        raise ValueError(f"no monthly tables under {folder}")
    first, common = next(iter(months.items()))
    for period, schema in months.items():
        if [(f.name, f.dataType) for f in schema] != [(f.name, f.dataType) for f in common]:
            raise ValueError(f"month {period} has columns {schema.simpleString()}, but {first} has {common.simpleString()}")
    fields = [*common.fields, StructField("period", StringType())]
    return spark.read.schema(StructType(fields)).parquet(folder).select("period", *common.names)


def month_blocks(frames: DataFrame, n: int | None = None, slug: str = "thetao_so") -> DataFrame:
    """Every monthly row with ``block``: months in order, n at a time, labelled first__to__last__slug.

    Only the distinct months pass through the ordering window; rows get their block by a broadcast
    join on ``period``.
    """
    if n is not None and n <= 0:
        raise ValueError("months per block must be positive")
    months = frames.select("period").distinct()
    ranked = months.select("period", (F.row_number().over(Window.orderBy("period")) - 1).alias("_r"))
    ranked = ranked.select("period", (F.lit(0) if n is None else F.floor(F.col("_r") / F.lit(int(n)))).alias("_b"))
    ends = ranked.groupBy("_b").agg(F.min("period").alias("_first"), F.max("period").alias("_last"))
    labels = ranked.join(ends, "_b").select(
        "period", F.concat_ws("__", F.col("_first"), F.lit("to"), F.col("_last"), F.lit(slug)).alias("block")
    )
    return frames.join(F.broadcast(labels), "period").select("block", *PERIOD_COLUMNS)


def write_month_blocks(blocks: DataFrame, out_dir: str) -> None:
    """Write one output folder per block, each spread over as many tasks as its size needs."""
    (
        blocks.repartitionByRange("block", "period", "tile_id")
        .write.mode("overwrite").partitionBy("block").parquet(out_dir)
    )


def regional_monthly_cubes(grid: TileGrid, cube: DataFrame, boxes: DataFrame) -> DataFrame:
    """For each usable box and month of its year, the tile frames of its variables.

    Sea tiles are matched to boxes once (bounded by grid × boxes); the cube then joins that mapping
    on ``(j, i)`` as a broadcast, so it is streamed once.
    """
    rb = cube_ops.regional_boxes(boxes).select(
        "box_id", "year", "variables", *regions.EDGES
    )
    mapping = regions.points_in_boxes(
        grid.tiles, rb, lon="tile_lon", lat="tile_lat", box_cols=("box_id", "year", "variables")
    ).select("tile_id", "j", "i", "tile_lon", "tile_lat", "box_id", "year", "variables")
    mapping = broadcast_if_small(mapping)
    rows = in_years(cube, rb).select(
        "time", "depth_idx", "depth", "j", "i", "thetao", "so", utc_date(F.col("time")).alias("_day")
    ).join(mapping, ["j", "i"]).filter(F.year("_day") == F.col("year"))
    rows = rows.dropDuplicates(["box_id", "time", "depth_idx", "tile_id"])
    var_cols = [
        F.when(F.array_contains("variables", v), F.col(v)).alias(v) for v in cube_ops.CUBE_VARIABLES
    ]
    return rows.select(
        "box_id", F.date_format("_day", "yyyy-MM").alias("period"), "time", "depth_idx", "tile_id",
        "depth", "tile_lon", "tile_lat", *var_cols,
    )


def write_regional_monthly_cubes(frames: DataFrame, out_dir: str) -> None:
    """One folder per box and period; dynamic overwrite replaces only those written."""
    (
        frames.repartitionByRange("box_id", "period", "tile_id")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("box_id", "period").parquet(out_dir)
    )
