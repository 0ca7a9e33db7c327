"""Each job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from seatile import jobs
from seatile.operators import cleaning_sql, climatology_sql, cube_sql, footprint_sql, grid_sql, nearest_sql, products_sql, regions_sql, temporal_sql
from seatile.plans import extraction_sql, monthly_sql
from tests.compare import assert_same_rows, duckdb_rows

# job name -> (job, reference SQL)
CHECKED = {
    "haul_log_ingest": (jobs.haul_log_ingest, cleaning_sql.HAUL_LOG_INGEST),
    "dedupe_first": (jobs.dedupe_first, cleaning_sql.FIRST_LINE_PER_HAUL),
    "points_with_position": (jobs.points_with_position, cleaning_sql.LINES_WITH_POSITION),
    "decode_positions": (jobs.decode_positions, cleaning_sql.DECODED_POSITIONS),
    "drop_blocklisted": (jobs.drop_blocklisted, cleaning_sql.UNBLOCKED_LINES),
    "apply_corrections": (jobs.apply_corrections, cleaning_sql.CORRECTED_POINTS),
    "normalize_days": (jobs.normalize_days, cleaning_sql.NORMALIZED_DAYS),
    "clean_hauls": (jobs.clean_hauls, cleaning_sql.CLEAN_POINTS),
    "haul_cleaning_report": (jobs.haul_cleaning_report, cleaning_sql.CLEANING_REPORT),
    "mask_surface": (jobs.mask_surface, grid_sql.MASK_SURFACE),
    "sea_mask_bitwise": (jobs.sea_mask_bitwise, grid_sql.SEA_BY_BIT),
    "sea_mask_categorical": (jobs.sea_mask_categorical, grid_sql.SEA_BY_CLASS),
    "tile_catalog": (jobs.tile_catalog, grid_sql.SEA_TILES),
    "cell_bounds": (jobs.cell_bounds, grid_sql.TILE_RECTANGLES),
    "grid_validate": (jobs.grid_validate, grid_sql.SOURCE_GRID_CHECK),
    "reference_latitude": (jobs.reference_latitude, nearest_sql.REFERENCE_LATITUDES),
    "nearest_tile": (jobs.nearest_tile, nearest_sql.NEAREST_TILE),
    "nearest_tile_within": (jobs.nearest_tile_within, nearest_sql.NEAREST_TILE_WITHIN_TENTH),
    "tile_lookup": (jobs.tile_lookup, nearest_sql.TILE_CENTRES_WITHIN_TENTH),
    "sample_points": (jobs.sample_points, nearest_sql.SEEDED_SAMPLE),
    "nearest_exhaustive": (jobs.nearest_exhaustive, nearest_sql.SAMPLE_NEAREST_EXHAUSTIVE),
    "assign_hauls_to_tiles": (jobs.assign_hauls_to_tiles, nearest_sql.ASSIGNED_HAULS),
    "assignment_audit": (jobs.assignment_audit, nearest_sql.ASSIGNMENT_COMPARISON),
    "assignment_accuracy_audit": (jobs.assignment_accuracy_audit, nearest_sql.SAMPLE_ACCURACY),
    "tile_days": (jobs.tile_days, nearest_sql.TILE_DAYS),
    "build_tile_tables": (jobs.build_tile_tables, nearest_sql.TILE_DAYS_TABLE),
    "tile_day_quality": (jobs.tile_day_quality, nearest_sql.TILE_DAY_VIOLATIONS),
    "ordered_series": (jobs.ordered_series, nearest_sql.RANKED_TILE_DAYS),
    "bbox_extent": (jobs.bbox_extent, regions_sql.POINT_EXTENTS),
    "bbox_filter": (jobs.bbox_filter, regions_sql.POINTS_IN_BOXES),
    "bbox_orphans": (jobs.bbox_orphans, regions_sql.POINTS_OUTSIDE_FIRST_BOX),
    "band_count_advice": (jobs.band_count_advice, regions_sql.BAND_ADVICE),
    "lat_band_assign": (jobs.lat_band_assign, regions_sql.POINT_BANDS),
    "lat_band_summary": (jobs.lat_band_summary, regions_sql.BAND_SUMMARY),
    "first_containing_bbox": (jobs.first_containing_bbox, regions_sql.FIRST_BOX_PER_TILE),
    "static_layer_subset": (jobs.static_layer_subset, regions_sql.CELLS_IN_BOXES),
    "normalize_utc": (jobs.normalize_utc, temporal_sql.UTC_WINDOWS),
    "time_blocks_by_count": (jobs.time_blocks_by_count, temporal_sql.EQUAL_BLOCKS),
    "time_blocks_by_duration": (jobs.time_blocks_by_duration, temporal_sql.FIXED_LENGTH_BLOCKS),
    "month_periods": (jobs.month_periods, temporal_sql.MONTHS_OF_BOX_YEARS),
    "cube_dedupe": (jobs.cube_dedupe, cube_sql.DISTINCT_CUBE_ROWS),
    "cube_subset": (jobs.cube_subset, cube_sql.CUBE_IN_DEFAULT_BOX),
    "cube_subset_many": (jobs.cube_subset_many, cube_sql.CUBE_PER_BOX_MONTH),
    "tile_frame": (jobs.tile_frame, cube_sql.TEMPERATURE_TILE_FRAME),
    "tile_frame_multi": (jobs.tile_frame_multi, cube_sql.TEMPERATURE_SALINITY_FRAME),
    "tile_time_series": (jobs.tile_time_series, cube_sql.SURFACE_TEMPERATURE_SERIES),
    "file_manifest": (jobs.file_manifest, products_sql.PRODUCT_MANIFEST),
    "period_blocks": (jobs.period_blocks, products_sql.MONTHLY_FILE_BLOCKS),
    "tile_day_conditions": (jobs.tile_day_conditions, extraction_sql.TILE_DAY_CONDITIONS),
    "haul_conditions": (jobs.haul_conditions, extraction_sql.HAUL_LEVELS),
    "surface_at_tile_days": (jobs.surface_at_tile_days, extraction_sql.TILE_DAY_SURFACE),
    "tile_day_requests": (jobs.tile_day_requests, extraction_sql.REQUESTS_IN_BOXES),
    "tile_day_extract": (jobs.tile_day_extract, extraction_sql.REQUEST_ROWS),
    "pending_requests": (jobs.pending_requests, extraction_sql.PENDING_REQUESTS),
    "extract_top_up": (jobs.extract_top_up, extraction_sql.TOP_UP_ROWS),
    "coverage_diff": (jobs.coverage_diff, extraction_sql.COVERAGE_DIFF),
    "extract_product": (jobs.extract_product, extraction_sql.UNFINISHED_PRODUCT),
    "tile_export": (jobs.tile_export, extraction_sql.TILE_SERIES),
    "period_export": (jobs.period_export, monthly_sql.MONTHLY_TILE_ROWS),
    "concat_periods": (jobs.concat_periods, monthly_sql.MONTHLY_TILE_ROWS),
    "monthly_block_export": (jobs.monthly_block_export, monthly_sql.MONTHLY_ROWS_ONE_BLOCK),
    "regional_monthly_cubes": (jobs.regional_monthly_cubes, monthly_sql.REGIONAL_MONTHLY_ROWS),
    "quarantined_positions": (jobs.quarantined_positions, cleaning_sql.QUARANTINED_POSITIONS),
    "conflicting_corrections": (jobs.conflicting_corrections, cleaning_sql.CONFLICTING_CORRECTIONS),
    "unreal_days": (jobs.unreal_days, cleaning_sql.UNREAL_DAYS),
    "tiles_in_no_box": (jobs.tiles_in_no_box, regions_sql.TILES_IN_NO_BOX),
    "requests_in_no_box": (jobs.requests_in_no_box, extraction_sql.TILE_DAYS_IN_NO_BOX),
    "rejected_windows": (jobs.rejected_windows, temporal_sql.REJECTED_WINDOWS),
    "rejected_block_lengths": (jobs.rejected_block_lengths, temporal_sql.REJECTED_BLOCK_LENGTHS),
    "nearest_tile_band_metric": (jobs.nearest_tile_band_metric, nearest_sql.NEAREST_TILE_BY_BAND),
    "cube_copies": (jobs.cube_copies, cube_sql.COPIES_PER_FILE),
    "tile_day_climatology": (jobs.tile_day_climatology, climatology_sql.TILE_CLIMATE),
    "haul_condition_anomalies": (jobs.haul_condition_anomalies, climatology_sql.HAUL_ANOMALIES),
    "store_log_audit": (jobs.store_log_audit, extraction_sql.STORE_LOG_DIFFERENCES),
    "hauls_needing_correction": (jobs.hauls_needing_correction, nearest_sql.UNCORRECTED_HAULS_OFF_SEA),
    "haul_environment": (jobs.haul_environment, extraction_sql.HAUL_ENVIRONMENT),
    "fetch_plan": (jobs.fetch_plan, extraction_sql.JOINED_FETCHES),
    "regional_ocean_index": (jobs.regional_ocean_index, climatology_sql.REGIONAL_INDEX),
    "mixed_layer_depth": (jobs.mixed_layer_depth, climatology_sql.MIXED_LAYERS),
    "fishing_footprint": (jobs.fishing_footprint, footprint_sql.FISHING_FOOTPRINT),
    "tow_report": (jobs.tow_report, footprint_sql.TOW_STATES),
    "grid_mismatches": (jobs.grid_mismatches, cube_sql.FILES_OFF_GRID),
}


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_reference_sql(spark, medium_tables, name):
    job, sql = CHECKED[name]
    cols, rows = duckdb_rows(medium_tables, sql)
    assert_same_rows(job(spark, medium_tables), cols, rows)


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_tables, name):
    """The same on small tables with NULLs, repeated rows and repeated keys."""
    job, sql = CHECKED[name]
    cols, rows = duckdb_rows(odd_tables, sql)
    assert_same_rows(job(spark, odd_tables), cols, rows)
