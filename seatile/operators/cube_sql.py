"""Reference SQL for the cube jobs (DuckDB dialect): copies, subsets and tile frames."""

from seatile.operators.grid_sql import TILES_CTE

# Boxes usable for regional cubes: four edges, min <= max, a year, and variables only thetao and so.
REGIONAL_BOXES_CTE = """
regional AS (
    SELECT * FROM region_boxes
    WHERE min_lon IS NOT NULL AND min_lat IS NOT NULL AND max_lon IS NOT NULL AND max_lat IS NOT NULL
      AND min_lon <= max_lon AND min_lat <= max_lat AND year IS NOT NULL
      AND variables IS NOT NULL AND len(variables) > 0
      AND len(list_filter(variables, lambda v: v IS NULL OR v NOT IN ('thetao', 'so'))) = 0
)"""

DISTINCT_CUBE_ROWS = """
SELECT DISTINCT time, depth_idx, depth, j, i, lon, lat, thetao, so, source_file FROM ocean_cube
"""

CUBE_IN_DEFAULT_BOX = """
SELECT time, depth_idx, depth, j, i, lon, lat, thetao, so FROM ocean_cube
WHERE lon BETWEEN -12 AND -8 AND lat BETWEEN 40 AND 44
"""

CUBE_PER_BOX_MONTH = f"""
WITH {REGIONAL_BOXES_CTE}
SELECT b.box_id,
       lower(trim(b.box_name, ' ')) || '_' || strftime(date_trunc('month', CAST(c.time AS DATE)), '%Y-%m-%d') AS label,
       c.time, c.depth_idx, c.j, c.i, c.depth, c.thetao, c.so
FROM ocean_cube c JOIN regional b
  ON c.lon BETWEEN b.min_lon AND b.max_lon AND c.lat BETWEEN b.min_lat AND b.max_lat
 AND year(CAST(c.time AS DATE)) = b.year
"""

TEMPERATURE_TILE_FRAME = f"""
WITH {TILES_CTE}
SELECT DISTINCT c.time, c.depth_idx, t.tile_id, c.thetao AS value, c.depth, t.tile_lon, t.tile_lat,
       'bbox_00' AS bbox_id
FROM ocean_cube c JOIN tiles t USING (j, i)
"""

TEMPERATURE_SALINITY_FRAME = f"""
WITH {TILES_CTE}
SELECT DISTINCT c.time, c.depth_idx, t.tile_id, c.depth, t.tile_lon, t.tile_lat, 'bbox_00' AS bbox_id,
       c.thetao, c.so, CAST(NULL AS FLOAT) AS zos
FROM ocean_cube c JOIN tiles t USING (j, i)
"""

SURFACE_TEMPERATURE_SERIES = f"""
WITH {TILES_CTE}
SELECT DISTINCT c.time, t.tile_id, c.thetao AS value
FROM ocean_cube c JOIN tiles t USING (j, i)
WHERE c.depth = 0.5 AND c.thetao IS NOT NULL
"""

COPIES_PER_FILE = """
SELECT source_file, CAST(sum(n - 1) AS BIGINT) AS removed_copies
FROM (SELECT source_file, time, depth_idx, j, i, count(*) AS n FROM ocean_cube GROUP BY ALL)
GROUP BY source_file
"""

FILES_OFF_GRID = """
SELECT DISTINCT c.source_file
FROM (SELECT DISTINCT source_file, j, i, lon, lat FROM ocean_cube) c
LEFT JOIN grid_cells g ON g.j = c.j AND g.i = c.i
WHERE NOT coalesce(c.lon = g.lon AND c.lat = g.lat, false)
"""
