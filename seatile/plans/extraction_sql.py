"""Reference SQL for the conditions and extraction jobs (DuckDB dialect).

Tile-days come from the exhaustive nearest-tile search; requests put a box of half-width
spacing / 8 around each tile centre and a depth range 0.6 .. max(deepest, 0.6) on each UTC day.
"""

from seatile.operators.nearest_sql import NEAREST_CTES
from seatile.operators.regions_sql import USABLE_BOXES_CTE

# Tile-days of sea tiles as requests without an owning box.
REQUEST_CTES = f"""
{NEAREST_CTES}, {USABLE_BOXES_CTE},
spacing AS (
    SELECT abs(max(v) FILTER (WHERE rn = 2) - max(v) FILTER (WHERE rn = 1)) / 8 AS h
    FROM (SELECT lon AS v, row_number() OVER (ORDER BY i) AS rn FROM (SELECT DISTINCT i, lon FROM grid_cells))
),
windows AS (
    SELECT td.tile_id, td.day, td.time, td.tile_lon_center AS lon, td.tile_lat_center AS lat,
           0.6 AS z_min, greatest(td.deepest_depth, 0.6) AS z_max,
           td.tile_lon_center - s.h AS min_lon, td.tile_lon_center + s.h AS max_lon,
           td.tile_lat_center - s.h AS min_lat, td.tile_lat_center + s.h AS max_lat
    FROM tile_days td CROSS JOIN spacing s WHERE td.tile_id >= 0
),
requests AS (
    SELECT w.tile_id, w.day, min(b.box_id) AS box_id, printf('%05d', w.tile_id) AS tile_id_padded,
           w.lon, w.lat, w.z_min, w.z_max, w.min_lon, w.max_lon, w.min_lat, w.max_lat
    FROM windows w JOIN usable b ON w.lon BETWEEN b.min_lon AND b.max_lon AND w.lat BETWEEN b.min_lat AND b.max_lat
    GROUP BY ALL
),
stored AS (
    SELECT tile_id, day, max(z_max) AS stored_z_max FROM extract_log
    WHERE lower(trim(status, ' ')) = 'ok' AND n_rows > 0 GROUP BY tile_id, day
),
pending AS (
    SELECT r.*, s.stored_z_max FROM requests r LEFT JOIN stored s USING (tile_id, day)
    WHERE NOT coalesce(s.stored_z_max >= r.z_max, false)
)"""

WINDOW_ROWS = """
SELECT DISTINCT w.tile_id, c.time, c.depth, c.lon, c.lat, c.thetao, c.so
FROM windows w JOIN ocean_cube c
  ON CAST(c.time AS DATE) = w.day AND c.lon BETWEEN w.min_lon AND w.max_lon
 AND c.lat BETWEEN w.min_lat AND w.max_lat AND c.depth BETWEEN w.z_min AND w.z_max
"""

TILE_DAY_CONDITIONS = f"""
WITH {REQUEST_CTES}
{WINDOW_ROWS}
"""

HAUL_LEVELS = f"""
WITH {NEAREST_CTES}
SELECT DISTINCT a.haul_id, a.tile_id, c.time, c.depth_idx, c.depth, c.thetao, c.so
FROM assigned a JOIN tile_days td ON td.tile_id = a.tile_id AND td.day = a.day
JOIN tiles t ON t.tile_id = a.tile_id
JOIN ocean_cube c ON c.j = t.j AND c.i = t.i AND CAST(c.time AS DATE) = a.day
 AND c.depth BETWEEN 0.6 AND greatest(td.deepest_depth, 0.6)
WHERE a.tile_id >= 0
"""

TILE_DAY_SURFACE = f"""
WITH {NEAREST_CTES}
SELECT DISTINCT td.tile_id, td.time, s.zos
FROM tile_days td JOIN tiles t USING (tile_id)
JOIN ocean_surface s ON s.j = t.j AND s.i = t.i AND CAST(s.time AS DATE) = td.day
WHERE td.tile_id >= 0
"""

REQUESTS_IN_BOXES = f"""
WITH {REQUEST_CTES}
SELECT tile_id, day, box_id, tile_id_padded, lon, lat, z_min, z_max, min_lon, max_lon, min_lat, max_lat
FROM requests
"""

REQUEST_ROWS = f"""
WITH {REQUEST_CTES}
SELECT DISTINCT r.tile_id, r.day, r.box_id, c.time, c.depth, c.lon, c.lat, c.thetao, c.so
FROM requests r JOIN ocean_cube c
  ON CAST(c.time AS DATE) = r.day AND c.lon BETWEEN r.min_lon AND r.max_lon
 AND c.lat BETWEEN r.min_lat AND r.max_lat AND c.depth BETWEEN r.z_min AND r.z_max
"""

PENDING_REQUESTS = f"""
WITH {REQUEST_CTES}
SELECT tile_id, day, box_id, z_min, z_max, stored_z_max FROM pending
"""

TOP_UP_ROWS = f"""
WITH {REQUEST_CTES}
SELECT DISTINCT p.tile_id, p.day, c.time, c.depth, c.lon, c.lat, c.thetao, c.so
FROM pending p JOIN ocean_cube c
  ON CAST(c.time AS DATE) = p.day AND c.lon BETWEEN p.min_lon AND p.max_lon
 AND c.lat BETWEEN p.min_lat AND p.max_lat AND c.depth > p.stored_z_max AND c.depth <= p.z_max
WHERE p.stored_z_max IS NOT NULL
"""

COVERAGE_DIFF = f"""
WITH {REQUEST_CTES},
asked AS (SELECT DISTINCT tile_id, day FROM requests),
have AS (SELECT DISTINCT tile_id, day FROM stored)
SELECT 'missing' AS side, tile_id, day FROM (SELECT * FROM asked EXCEPT SELECT * FROM have)
UNION ALL
SELECT 'extra', tile_id, day FROM (SELECT * FROM have EXCEPT SELECT * FROM asked)
"""

# With one band, the band is the extent of all tile centres and every tile-day falls in it.
UNFINISHED_PRODUCT_CTES = f"""
{REQUEST_CTES},
open_windows AS (
    SELECT w.* FROM windows w LEFT JOIN stored s USING (tile_id, day)
    WHERE NOT coalesce(s.stored_z_max >= w.z_max, false)
),
product AS (
    SELECT DISTINCT 'bbox_00' AS bbox_id, w.tile_id, c.time, c.depth, c.lon, c.lat, c.thetao, c.so
    FROM open_windows w JOIN ocean_cube c
      ON CAST(c.time AS DATE) = w.day AND c.lon BETWEEN w.min_lon AND w.max_lon
     AND c.lat BETWEEN w.min_lat AND w.max_lat AND c.depth BETWEEN w.z_min AND w.z_max
)"""

UNFINISHED_PRODUCT = f"""
WITH {UNFINISHED_PRODUCT_CTES}
SELECT * FROM product
"""

TILE_SERIES = f"""
WITH {UNFINISHED_PRODUCT_CTES}
SELECT bbox_id, tile_id,
       row_number() OVER (PARTITION BY bbox_id, tile_id ORDER BY time, depth, lon, lat) AS seq,
       time, depth, lon, lat, thetao, so
FROM product
"""

TILE_DAYS_IN_NO_BOX = f"""
WITH {REQUEST_CTES}
SELECT td.tile_id, td.time, td.tile_lon_center, td.tile_lat_center, td.deepest_depth
FROM tile_days td
WHERE td.tile_id >= 0 AND NOT EXISTS (
    SELECT 1 FROM usable b
    WHERE td.tile_lon_center BETWEEN b.min_lon AND b.max_lon AND td.tile_lat_center BETWEEN b.min_lat AND b.max_lat
)
"""

STORE_LOG_DIFFERENCES = r"""
WITH named AS (
    SELECT regexp_extract(path, '/nc/([0-9]{1,18})/([0-9]{4}-[0-9]{2}-[0-9]{2})[.]nc$', ['tile', 'day']) AS n, length
    FROM product_files
),
stored AS (
    SELECT CAST(n.tile AS BIGINT) AS tile_id, TRY_CAST(n.day AS DATE) AS day, count(*) AS n_files,
           CAST(sum(length) AS BIGINT) AS bytes
    FROM named WHERE n.tile <> '' AND TRY_CAST(n.day AS DATE) IS NOT NULL GROUP BY ALL
),
logged AS (SELECT DISTINCT tile_id, day FROM extract_log WHERE lower(trim(status)) = 'ok' AND n_rows > 0)
SELECT tile_id, day, 'lost' AS state, 0 AS n_files, 0 AS bytes FROM logged ANTI JOIN stored USING (tile_id, day)
UNION ALL
SELECT tile_id, day, 'empty', n_files, bytes FROM stored SEMI JOIN logged USING (tile_id, day) WHERE bytes = 0
UNION ALL
SELECT tile_id, day, 'unlogged', n_files, bytes FROM stored ANTI JOIN logged USING (tile_id, day) WHERE bytes > 0
"""

HAUL_ENVIRONMENT = f"""
WITH {NEAREST_CTES},
hauls AS (SELECT a.*, p.vessel_code FROM assigned a JOIN points p USING (haul_id)),
water AS (
    SELECT DISTINCT CAST(time AS DATE) AS day, j, i, time, depth AS level, depth_idx,
           CASE WHEN NOT isnan(thetao) THEN thetao END AS thetao, CASE WHEN NOT isnan(so) THEN so END AS so
    FROM ocean_cube
),
reached AS (
    SELECT h.haul_id, w.*,
        row_number() OVER (PARTITION BY h.haul_id ORDER BY level, time, depth_idx) AS from_top,
        row_number() OVER (PARTITION BY h.haul_id ORDER BY level DESC, time, depth_idx) AS from_gear
    FROM hauls h JOIN water w ON w.day = h.day AND w.j = h.j AND w.i = h.i
    WHERE w.level BETWEEN 0.6 AND h.depth AND w.thetao IS NOT NULL AND w.so IS NOT NULL
),
heights AS (
    SELECT CAST(time AS DATE) AS day, j, i, zos FROM ocean_surface
    QUALIFY row_number() OVER (PARTITION BY CAST(time AS DATE), j, i ORDER BY time) = 1
)
SELECT h.haul_id, h.vessel_code, h.day, h.lon, h.lat, h.depth, h.tile_id, s.zos,
       t.level AS top_depth, t.thetao AS top_thetao, t.so AS top_so,
       g.level AS gear_depth, g.thetao AS gear_thetao, g.so AS gear_so,
       CASE WHEN h.day IS NULL THEN 'bad_day'
            WHEN NOT EXISTS (SELECT 1 FROM water w WHERE w.day = h.day AND w.j = h.j AND w.i = h.i) THEN 'no_ocean_day'
            WHEN t.level IS NULL THEN 'no_level' ELSE 'ok' END AS status
FROM hauls h LEFT JOIN heights s ON s.day = h.day AND s.j = h.j AND s.i = h.i
LEFT JOIN reached t ON t.haul_id = h.haul_id AND t.from_top = 1
LEFT JOIN reached g ON g.haul_id = h.haul_id AND g.from_gear = 1
"""

JOINED_FETCHES = f"""
WITH {REQUEST_CTES},
placed AS (
    SELECT p.*, t.j, t.i - row_number() OVER (PARTITION BY p.day, t.j ORDER BY t.i) AS run
    FROM pending p JOIN tiles t USING (tile_id)
)
SELECT day, min(tile_id) AS first_tile_id, max(tile_id) AS last_tile_id, count(*) AS n_requests,
       min(min_lon) AS min_lon, max(max_lon) AS max_lon, min(min_lat) AS min_lat, max(max_lat) AS max_lat,
       min(z_min) AS z_min, max(z_max) AS z_max
FROM placed GROUP BY day, j, run
"""
