"""Named jobs over a tables folder: each takes ``(spark, tables_dir)`` and returns a DataFrame.

The folder holds one Parquet dataset per input table (``haul_records.parquet``, ``grid_cells.parquet``
and so on). Every job uses the library defaults for its parameters; call the operators and plans
directly for other settings or to write results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatile.operators import audit, cleaning, climatology, cube, extract, footprint, grid, nearest, products, regions, temporal
from seatile.plans import conditions, corrections, monthly, product, requests
from seatile.plans.ordering import global_rank
from seatile.plans.tile_tables import HaulWorkspace, assigned_table, build_tile_tables as _build_tile_tables, tile_days_table
from seatile.session import shared_folder, stage_tables
from seatile.sources.tables import Tables, haul_log_ingest as _ingest


def _ws(spark: SparkSession, tables_dir: str) -> HaulWorkspace:
    return HaulWorkspace(Tables(spark, tables_dir))


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _written(spark: SparkSession, out_dir: str | None, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``make`` gives; with ``out_dir``, written to that new folder and read from there."""
    if not out_dir:
        return make()
    with stage_tables(spark):
        table = make()
        table.write.parquet(out_dir)
    return spark.read.schema(table.schema).parquet(out_dir)


# --- haul log and cleaning -------------------------------------------------------------------

def haul_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(_tables(spark, tables_dir).haul_records)


def dedupe_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _tables(spark, tables_dir).haul_records.select(*cleaning.RAW_COLUMNS)
    return cleaning.dedupe_first(r).select(*cleaning.RAW_COLUMNS)


def points_with_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _tables(spark, tables_dir).haul_records
    return cleaning.points_with_position(r).select(
        "row_no", "idlance", "lon_inicio", "lat_inicio", "lon_final", "lat_final"
    )


def decode_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.decode_positions(_tables(spark, tables_dir).haul_records)


def drop_blocklisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cleaning.drop_blocklisted(t.haul_records, t.haul_fixes).select("row_no", "idlance")


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.apply_corrections(_ws(spark, tables_dir).annotated)


def normalize_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_days(_tables(spark, tables_dir).haul_records)


def clean_hauls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean points; with ``out_dir``, also written there as a Parquet table."""
    return _written(
        spark, out_dir, lambda: _ws(spark, tables_dir).points.select("haul_id", "date", "lon", "lat", "depth")
    )


def haul_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cleaning.cleaning_report(t.haul_records, t.haul_fixes)


# --- grid -----------------------------------------------------------------------------------

def mask_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.mask_surface(_tables(spark, tables_dir).grid_cells)


def sea_mask_bitwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return grid.sea_mask_bitwise(t.grid_cells, t.layer_attrs, sea_value=1)


def sea_mask_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return grid.sea_mask_categorical(t.grid_cells, t.layer_attrs)


def tile_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).grid.tiles.select("tile_id", "j", "i", "tile_lon", "tile_lat")


def cell_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.cell_bounds(_ws(spark, tables_dir).grid)


def grid_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return grid.grid_validate(t.grid_cells, t.ocean_cube, t.ocean_surface)


# --- reference latitude and nearest tile ------------------------------------------------------

def reference_latitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return nearest.reference_latitudes(ws.points, ws.grid)


def reference_latitude_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest.approx_median(_ws(spark, tables_dir).points, "lat")


def nearest_tile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    matched = nearest.nearest_tile(ws.points, ws.grid, ws.lat0)
    return matched.select("haul_id", "tile_id", F.sqrt("d2").alias("dist"))


def nearest_tile_within(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return nearest.nearest_tile(ws.points, ws.grid, ws.lat0, tolerance=0.1).select("haul_id", "tile_id")


def tile_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return nearest.nearest_tile(ws.points, ws.grid, ws.lat0, tolerance=0.1).select(
        "haul_id", "tile_id", F.col("tile_j").alias("j"), F.col("tile_i").alias("i"),
        "tile_lon_center", "tile_lat_center",
    )


def sample_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest.sample_points(_ws(spark, tables_dir).points, n=50, seed=0).select("haul_id", "lon", "lat")


def nearest_exhaustive(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    sample = nearest.sample_points(ws.points, n=50, seed=0)
    return nearest.nearest_exhaustive(sample, ws.grid, ws.lat0)


def nearest_tile_band_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest sea tile of every point in a region, measured at the mean latitude of its third of the region."""
    ws = _ws(spark, tables_dir)
    return nearest.nearest_tile_by_band(ws.points, ws.grid, ws.tables.region_boxes, n_bands=3)


def assign_hauls_to_tiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean points with their nearest tile and its centre; with ``out_dir``, also written there."""
    return _written(spark, out_dir, lambda: assigned_table(_ws(spark, tables_dir)))


def assignment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    tiles_mean = ws.grid.tiles.agg(F.avg("tile_lat")).first()[0]
    a = nearest.nearest_tile(ws.points, ws.grid, ws.lat0)
    b = nearest.nearest_tile(ws.points, ws.grid, tiles_mean)
    return audit.assignment_audit(a, b, ws.grid)


def assignment_accuracy_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    sample = nearest.sample_points(ws.points, n=50, seed=0).cache()
    fast = nearest.nearest_tile(sample, ws.grid, ws.lat0)
    exhaustive = nearest.nearest_exhaustive(sample, ws.grid, ws.lat0)
    return audit.accuracy_summary(fast, exhaustive, ws.grid)


def hauls_needing_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean hauls on land or off the grid that have no correction yet, to fill the table of corrections."""
    ws = _ws(spark, tables_dir)
    return corrections.hauls_needing_correction(ws, ws.tables.haul_fixes)


# --- tile-days --------------------------------------------------------------------------------

def tile_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).tile_days.select(
        "tile_id", "time", "tile_lon_center", "tile_lat_center", "deepest_depth"
    )


def build_tile_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tile-days of all clean hauls; with ``out_dir``, the assigned hauls and unreal days are written as well."""
    return _build_tile_tables(_ws(spark, tables_dir), out_dir)


def tile_day_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.tile_day_quality(_ws(spark, tables_dir).assigned)


def ordered_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    td = _ws(spark, tables_dir).tile_days.select("tile_id", "time", "deepest_depth")
    return global_rank(td, ["tile_id", "time"]).select("rank", "tile_id", "time", "deepest_depth")


# --- fishing pressure -------------------------------------------------------------------------

def fishing_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres towed, tows and vessels per grid cell and month."""
    ws = _ws(spark, tables_dir)
    return footprint.fishing_footprint(footprint.tows(ws.annotated, ws.tables.haul_fixes), ws.grid)


def tow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clean hauls have a usable tow, and how many do not for each reason."""
    ws = _ws(spark, tables_dir)
    return footprint.tow_report(footprint.tows(ws.annotated, ws.tables.haul_fixes))


# --- regions ---------------------------------------------------------------------------------

def bbox_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.bbox_extent(_ws(spark, tables_dir).points, pad=0.0)


def bbox_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return regions.bbox_filter(ws.points, ws.tables.region_boxes)


def bbox_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return regions.bbox_orphans(ws.points, ws.tables.region_boxes)


def band_count_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.band_count_advice(_tables(spark, tables_dir).region_boxes)


def lat_band_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return regions.lat_band_assign(ws.points, ws.tables.region_boxes, n_bands=3)


def lat_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return regions.lat_band_summary(ws.points, ws.tables.region_boxes, n_bands=3)


def first_containing_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return regions.first_containing_bbox(ws.grid.tiles, ws.tables.region_boxes)


def static_layer_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return regions.static_layer_subset(t.grid_cells, t.region_boxes)


# --- time ------------------------------------------------------------------------------------

def normalize_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.normalize_utc(_tables(spark, tables_dir).fetch_windows)


def time_blocks_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.time_blocks_by_count(_tables(spark, tables_dir).fetch_windows)


def time_blocks_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.time_blocks_by_duration(_tables(spark, tables_dir).fetch_windows)


def month_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.month_periods(_tables(spark, tables_dir).region_boxes)


# --- cube ------------------------------------------------------------------------------------

def cube_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cube.cube_dedupe(_tables(spark, tables_dir).ocean_cube)


def cube_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cube.cube_subset(_tables(spark, tables_dir).ocean_cube)


def cube_subset_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cube.cube_subset_many(t.ocean_cube, t.region_boxes)


def tile_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return cube.tile_frame(ws.grid, ws.tables.ocean_cube, ws.tables.ocean_surface, "thetao")


def tile_frame_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return cube.tile_frame_multi(ws.grid, ws.tables.ocean_cube, ws.tables.ocean_surface, ("thetao", "so"))


def tile_time_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return cube.tile_time_series(ws.grid, ws.tables.ocean_cube, "thetao", 0.5)


# --- conditions and extraction ----------------------------------------------------------------

def tile_day_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return conditions.tile_day_conditions(ws, ws.tables.ocean_cube)


def haul_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return conditions.haul_conditions(ws, ws.tables.ocean_cube)


def haul_surface_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return conditions.haul_surface_conditions(ws, ws.tables.ocean_cube, ws.tables.ocean_surface)


def haul_environment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per clean haul with the water around it, or why there is none; with ``out_dir``, also written there."""
    def make() -> DataFrame:
        ws = _ws(spark, tables_dir)
        return conditions.haul_environment(ws, ws.tables.ocean_cube, ws.tables.ocean_surface)

    return _written(spark, out_dir, make)


def surface_at_tile_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return conditions.surface_at_tile_days(ws, ws.tables.ocean_surface)


def tile_day_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return requests.tile_day_requests(ws, ws.tables.region_boxes)


def tile_day_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return requests.tile_day_extract(ws, ws.tables.region_boxes, ws.tables.ocean_cube)


def pending_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return requests.pending_requests(ws, ws.tables.region_boxes, ws.tables.extract_log)


def fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending requests of neighbouring tiles joined into one fetch each."""
    ws = _ws(spark, tables_dir)
    return requests.fetch_plan(ws, ws.tables.region_boxes, ws.tables.extract_log)


def extract_top_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return requests.extract_top_up(ws, ws.tables.region_boxes, ws.tables.ocean_cube, ws.tables.extract_log)


def coverage_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return requests.coverage_diff(ws, ws.tables.region_boxes, ws.tables.extract_log)


def extract_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return product.extract_product(ws, ws.tables.ocean_cube, ws.tables.extract_log, n_bands=1)


def tile_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product.tile_series(extract_product(spark, tables_dir))


def product_publish(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    """Publish the assigned points, tile-days and product series, zstd-compressed, under ``prefix``.

    Without ``prefix`` a new folder on the session's shared checkpoint storage is used. Returns the
    manifest of written files, read back from storage.
    """
    ws = _ws(spark, tables_dir)
    series = product.tile_series(
        product.extract_product(ws, ws.tables.ocean_cube, ws.tables.extract_log, n_bands=1)
    )
    written = product.publish(
        {"assigned": assigned_table(ws), "tile_days": tile_days_table(ws), "series": series},
        prefix or shared_folder(spark, "published"),
        slug="prod_tsal",
    )
    return product.published_manifest(spark, written)


# --- monthly exports -------------------------------------------------------------------------

def period_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return monthly.period_export(ws.grid, ws.tables.ocean_cube, ws.tables.grid_cells)


def concat_periods(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monthly tables and unite them again, failing if their columns differ.

    Without ``out_dir`` a new folder on the session's shared checkpoint storage is used.
    """
    folder = out_dir or shared_folder(spark, "monthly")
    monthly.write_period_export(period_export(spark, tables_dir), folder)
    return monthly.concat_periods(spark, folder).select(*monthly.PERIOD_COLUMNS)


def monthly_block_export(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """The stored monthly tables in blocks of ``n`` months, by default all in one."""
    return monthly.month_blocks(concat_periods(spark, tables_dir), n=n)


def regional_monthly_cubes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    monthly.check_grid(ws.tables.ocean_cube, ws.tables.grid_cells)
    return monthly.regional_monthly_cubes(ws.grid, ws.tables.ocean_cube, ws.tables.region_boxes)


# --- product files ---------------------------------------------------------------------------

def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.file_manifest(_tables(spark, tables_dir).product_files)


def period_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.period_blocks(_tables(spark, tables_dir).product_files)


# --- reports of rows that jobs leave out -------------------------------------------------------

def quarantined_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First haul lines whose position text does not decode: ``row_no, haul_id, reason``."""
    return cleaning.quarantined_positions(_ws(spark, tables_dir).annotated)


def conflicting_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Haul ids whose correction rows give two different corrected longitudes."""
    return cleaning.conflicting_corrections(_tables(spark, tables_dir).haul_fixes)


def unreal_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean points whose dd/MM/yyyy day does not exist, left out of the tile-days."""
    return _ws(spark, tables_dir).unreal_days()


def tiles_in_no_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sea tiles whose centre lies in no usable region box."""
    ws = _ws(spark, tables_dir)
    return regions.tiles_in_no_box(ws.grid.tiles, ws.tables.region_boxes)


def requests_in_no_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile-days whose tile centre lies in no usable region box, so no request is made for them."""
    ws = _ws(spark, tables_dir)
    return requests.requests_in_no_box(ws, ws.tables.region_boxes)


def rejected_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch windows that cannot be split into blocks by count, with the reason."""
    return temporal.rejected_windows(_tables(spark, tables_dir).fetch_windows, "n_chunks")


def rejected_block_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch windows that cannot be split into blocks of a fixed length, with the reason."""
    return temporal.rejected_windows(_tables(spark, tables_dir).fetch_windows, "block_seconds")


def cube_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file of the cube, how many rows were loaded twice and are removed as copies."""
    return cube.cube_copies(_tables(spark, tables_dir).ocean_cube)


def grid_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files of the cube with a cell whose position differs from the static grid."""
    t = _tables(spark, tables_dir)
    return cube.grid_mismatches(t.ocean_cube, t.grid_cells)


def tile_day_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual temperature and salinity per sea tile, calendar month and level, over the cube and its archive."""
    ws = _ws(spark, tables_dir)
    return climatology.tile_climatology(ws.grid, ws.tables.ocean_cube, ws.tables.ocean_history)


def regional_ocean_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly surface temperature and salinity of each region, and how far they lie from earlier years."""
    ws = _ws(spark, tables_dir)
    t = ws.tables
    return climatology.regional_index(ws.grid, t.ocean_cube, t.ocean_history, t.region_boxes)


def mixed_layer_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep the well-mixed surface layer reaches at every sea tile and time."""
    ws = _ws(spark, tables_dir)
    return climatology.mixed_layer(ws.grid, ws.tables.ocean_cube)


def haul_condition_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each haul's temperature and salinity lie from what is usual for its tile, month and level."""
    ws = _ws(spark, tables_dir)
    # Hauls of one tile and day share their levels, so these meet the usual values before the hauls do.
    usual = climatology.tile_climatology(ws.grid, ws.tables.ocean_cube, ws.tables.ocean_history)
    return conditions.at_hauls(ws, climatology.anomalies(conditions.tile_day_levels(ws, ws.tables.ocean_cube), usual))


def store_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile-days that are logged but lost or empty in the store, or stored but not logged."""
    t = _tables(spark, tables_dir)
    return extract.store_log_audit(t.extract_log, t.product_files)
