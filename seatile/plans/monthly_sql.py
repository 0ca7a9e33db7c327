"""Reference SQL for the monthly exports (DuckDB dialect)."""

from seatile.operators.cube_sql import REGIONAL_BOXES_CTE
from seatile.operators.grid_sql import TILES_CTE

MONTHLY_ROWS_CTE = f"""
{TILES_CTE},
monthly AS (
    SELECT DISTINCT strftime(c.time, '%Y-%m') AS period, c.time, c.depth_idx, t.tile_id, t.tile_lon, t.tile_lat,
           c.depth, c.thetao, c.so
    FROM ocean_cube c JOIN tiles t USING (j, i)
)"""

MONTHLY_TILE_ROWS = f"""
WITH {MONTHLY_ROWS_CTE}
SELECT * FROM monthly
"""

MONTHLY_ROWS_ONE_BLOCK = f"""
WITH {MONTHLY_ROWS_CTE}
SELECT (SELECT min(period) || '__to__' || max(period) || '__thetao_so' FROM monthly) AS block, *
FROM monthly
"""

REGIONAL_MONTHLY_ROWS = f"""
WITH {TILES_CTE}, {REGIONAL_BOXES_CTE}
SELECT DISTINCT b.box_id, strftime(c.time, '%Y-%m') AS period, c.time, c.depth_idx, t.tile_id, c.depth,
       t.tile_lon, t.tile_lat,
       CASE WHEN list_contains(b.variables, 'thetao') THEN c.thetao END AS thetao,
       CASE WHEN list_contains(b.variables, 'so') THEN c.so END AS so
FROM ocean_cube c JOIN tiles t USING (j, i)
JOIN regional b ON t.tile_lon BETWEEN b.min_lon AND b.max_lon AND t.tile_lat BETWEEN b.min_lat AND b.max_lat
 AND year(CAST(c.time AS DATE)) = b.year
"""
