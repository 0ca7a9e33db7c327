"""Extraction requests owned by region boxes, what is pending against the store, and top-ups.

A request is a tile-day with a small box around the tile centre and a depth range. Its owning box
is the first usable region box (by ``box_id``) holding the tile centre. Ownership is computed once per
tile (bounded by the grid) and joined to the tile-days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatile.operators import extract, regions
from seatile.plans.product import append_run, log_run
from seatile.plans.tile_tables import HaulWorkspace
from seatile.session import broadcast_if_small, materialize, stage_tables

REQUEST_COLUMNS = (
    "tile_id", "day", "box_id", "tile_id_padded", "lon", "lat", "z_min", "z_max",
    "min_lon", "max_lon", "min_lat", "max_lat",
)


def _request_tiles(ws: HaulWorkspace) -> DataFrame:
    return ws.tile_days.filter(F.col("tile_id") >= 0).select(
        "tile_id", F.col("tile_lon_center").alias("tile_lon"), F.col("tile_lat_center").alias("tile_lat")
    ).distinct()


def tile_day_requests(ws: HaulWorkspace, boxes: DataFrame, resolution: float | None = None) -> DataFrame:
    """Requests for tile-days whose centre lies in a usable box, owned by the first such box."""
    h = (resolution if resolution is not None else ws.grid.lon_spacing()) / 8.0
    base = extract.requests_from_tile_days(ws.tile_days, h)
    owner = regions.first_containing_bbox(_request_tiles(ws), boxes)
    return base.join(owner, "tile_id").select(*REQUEST_COLUMNS)


def requests_in_no_box(ws: HaulWorkspace, boxes: DataFrame) -> DataFrame:
    """Tile-days whose centre lies in no usable box (reported, not requested)."""
    owner = regions.first_containing_bbox(_request_tiles(ws), boxes)
    days = ws.tile_days.filter(F.col("tile_id") >= 0).join(owner, "tile_id", "left_anti")
    return days.select("tile_id", "time", "tile_lon_center", "tile_lat_center", "deepest_depth")


def tile_day_extract(ws: HaulWorkspace, boxes: DataFrame, cube: DataFrame) -> DataFrame:
    """For each request, the distinct cube rows of its day inside its box and depth range."""
    reqs = tile_day_requests(ws, boxes)
    rows = extract.extract_for_requests(reqs, cube, ws.grid.lon_spacing(), carry=("tile_id", "day", "box_id"))
    return rows.select("tile_id", "day", "box_id", "time", "depth", "lon", "lat", "thetao", "so").distinct()


def pending_requests(ws: HaulWorkspace, boxes: DataFrame, log: DataFrame) -> DataFrame:
    """Requests not stored deep enough yet, with the deepest stored ``z_max`` (else NULL)."""
    reqs = tile_day_requests(ws, boxes)
    return extract.pending_requests(reqs, log).select(
        "tile_id", "day", "box_id", "z_min", "z_max", "stored_z_max"
    )


def fetch_plan(ws: HaulWorkspace, boxes: DataFrame, log: DataFrame) -> DataFrame:
    """Pending requests of one day joined into one fetch where their tiles lie side by side in a grid row.

    A run of tiles ends at the first cell without a pending request, so nothing is fetched that nobody asked
    for. No ordering spans more than one grid row of one day.
    """
    pending = extract.pending_requests(tile_day_requests(ws, boxes), log)
    cells = ws.tile_days.select("tile_id", F.col("tile_j").alias("j"), F.col("tile_i").alias("i")).distinct()
    in_row = Window.partitionBy("day", "j").orderBy("i")
    runs = pending.join(broadcast_if_small(cells), "tile_id").withColumn("run", F.col("i") - F.row_number().over(in_row))
    return runs.groupBy("day", "j", "run").agg(
        F.min("tile_id").alias("first_tile_id"), F.max("tile_id").alias("last_tile_id"), F.count("*").alias("n_requests"),
        F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"), F.min("min_lat").alias("min_lat"),
        F.max("max_lat").alias("max_lat"), F.min("z_min").alias("z_min"), F.max("z_max").alias("z_max"),
    ).drop("j", "run")


def extract_top_up(ws: HaulWorkspace, boxes: DataFrame, cube: DataFrame, log: DataFrame) -> DataFrame:
    """Cube rows below what is stored for requests stored too shallow (depth in (stored, z_max])."""
    reqs = tile_day_requests(ws, boxes)
    shallow = extract.pending_requests(reqs, log).filter(F.col("stored_z_max").isNotNull())
    rows = extract.extract_for_requests(
        shallow, cube, ws.grid.lon_spacing(), carry=("tile_id", "day"), depth_above="stored_z_max"
    )
    return rows.select("tile_id", "day", "time", "depth", "lon", "lat", "thetao", "so").distinct()


def run_top_up(ws: HaulWorkspace, boxes: DataFrame, cube: DataFrame, log: DataFrame,
               product_dir: str, log_dir: str) -> int:
    """Append top-up rows to the stored product and log the new depth reached per request.

    Nothing stored is rewritten: rows are appended as a run, and the log gains one row per topped-up
    request, with the rows it now has in all. Rows that an interrupted run stored without logging stay
    invisible to ``product.stored_product``. Returns the number of rows appended.
    """
    shallow = extract.pending_requests(tile_day_requests(ws, boxes), log).filter(F.col("stored_z_max").isNotNull())
    rows = extract_top_up(ws, boxes, cube, log)
    with stage_tables(ws.spark):
        shallow, rows = materialize(shallow), materialize(rows)
        run = append_run(rows, product_dir, ("day",))
        counts = rows.groupBy("tile_id", "day").agg(F.count("*").alias("n_added"))
        before = log.filter(F.col("status") == "ok").groupBy("tile_id", "day").agg(F.max("n_rows").alias("n_before"))
        in_all = F.coalesce("n_before", F.lit(0)) + F.coalesce("n_added", F.lit(0))
        topped_up = shallow.join(counts, ["tile_id", "day"], "left").join(before, ["tile_id", "day"], "left")
        log_run(topped_up.withColumn("n_rows", in_all), run, log_dir)
        return rows.count()


def coverage_diff(ws: HaulWorkspace, boxes: DataFrame, log: DataFrame) -> DataFrame:
    return extract.coverage_diff(tile_day_requests(ws, boxes), log)
