"""Reference SQL for the region-box and latitude-band jobs (DuckDB dialect)."""

from seatile.operators.cleaning_sql import ANNOTATED_CTES
from seatile.operators.grid_sql import TILES_CTE

# Boxes with four edges present and min <= max on both axes.
USABLE_BOXES_CTE = """
usable AS (
    SELECT * FROM region_boxes
    WHERE min_lon IS NOT NULL AND min_lat IS NOT NULL AND max_lon IS NOT NULL AND max_lat IS NOT NULL
      AND min_lon <= max_lon AND min_lat <= max_lat
)"""


def bands_cte(n: int) -> str:
    """CTE ``bands``: n equal latitude bands per usable box, the last edge exactly max_lat."""
    return f"""
bands AS (
    SELECT b.box_id, k.band, b.min_lon, b.max_lon,
        b.min_lat + k.band * ((b.max_lat - b.min_lat) / {n}) AS lo,
        CASE WHEN k.band + 1 >= {n} THEN b.max_lat
             ELSE b.min_lat + (k.band + 1) * ((b.max_lat - b.min_lat) / {n}) END AS hi
    FROM usable b CROSS JOIN (SELECT CAST(range AS INTEGER) AS band FROM range({n})) k
)"""


POINT_EXTENTS = f"""
WITH {ANNOTATED_CTES}
SELECT 'vessel' AS scope, vessel_code, min(lon) AS min_lon, min(lat) AS min_lat,
       max(lon) AS max_lon, max(lat) AS max_lat, count(*) AS n
FROM points GROUP BY vessel_code
UNION ALL
SELECT 'all', NULL, min(lon), min(lat), max(lon), max(lat), count(*) FROM points
"""

POINTS_IN_BOXES = f"""
WITH {ANNOTATED_CTES}, {USABLE_BOXES_CTE}
SELECT b.box_id, p.haul_id, p.lon, p.lat
FROM points p JOIN usable b
  ON p.lon BETWEEN b.min_lon AND b.max_lon AND p.lat BETWEEN b.min_lat AND b.max_lat
"""

POINTS_OUTSIDE_FIRST_BOX = f"""
WITH {ANNOTATED_CTES},
box AS (SELECT * FROM region_boxes ORDER BY box_id LIMIT 1)
SELECT p.haul_id, p.lon, p.lat FROM points p CROSS JOIN box b
WHERE NOT coalesce(b.min_lon <= b.max_lon AND b.min_lat <= b.max_lat
                   AND p.lon BETWEEN b.min_lon AND b.max_lon AND p.lat BETWEEN b.min_lat AND b.max_lat, false)
"""

BAND_ADVICE = """
WITH b AS (
    SELECT box_id, max_lat - min_lat AS span, sin(radians(max_lat)) AS s,
           max_err_km2 / (111.32 * 111.32 * cell_deg * cell_deg * sin(radians(max_lat))) AS h
    FROM region_boxes
    WHERE min_lat IS NOT NULL AND max_lat IS NOT NULL AND cell_deg IS NOT NULL AND max_err_km2 IS NOT NULL
)
SELECT box_id,
       CAST(CASE WHEN s <= 0 OR h <= 0 THEN 1 ELSE greatest(1, ceil(span / (2 * degrees(h)))) END AS INTEGER)
           AS n_bands
FROM b
"""

POINT_BANDS = f"""
WITH {ANNOTATED_CTES}, {USABLE_BOXES_CTE}, {bands_cte(3)}
SELECT g.box_id, p.haul_id, g.band
FROM points p JOIN bands g
  ON p.lon BETWEEN g.min_lon AND g.max_lon
 AND p.lat >= g.lo AND (p.lat < g.hi OR (g.band = 2 AND p.lat <= g.hi))
"""

BAND_SUMMARY = f"""
WITH {ANNOTATED_CTES}, {USABLE_BOXES_CTE}, {bands_cte(3)},
hits AS (
    SELECT g.box_id, g.band, p.lat
    FROM points p JOIN bands g
      ON p.lon BETWEEN g.min_lon AND g.max_lon
     AND p.lat >= g.lo AND (p.lat < g.hi OR (g.band = 2 AND p.lat <= g.hi))
),
stats AS (SELECT box_id, band, count(*) AS n, avg(lat) AS mean_lat FROM hits GROUP BY box_id, band)
SELECT g.box_id, g.band, printf('bbox_%02d', g.band) AS bbox_id, g.min_lon, g.max_lon,
       g.lo AS min_lat, g.hi AS max_lat, coalesce(s.n, 0) AS n,
       coalesce(s.mean_lat, (g.lo + g.hi) / 2) AS band_lat0, (g.lo + g.hi) / 2 AS band_mid_lat
FROM bands g LEFT JOIN stats s USING (box_id, band)
WHERE g.box_id IN (SELECT box_id FROM hits)
"""

FIRST_BOX_PER_TILE = f"""
WITH {TILES_CTE}, {USABLE_BOXES_CTE}
SELECT t.tile_id, min(b.box_id) AS box_id
FROM tiles t JOIN usable b
  ON t.tile_lon BETWEEN b.min_lon AND b.max_lon AND t.tile_lat BETWEEN b.min_lat AND b.max_lat
GROUP BY t.tile_id
"""

CELLS_IN_BOXES = f"""
WITH {USABLE_BOXES_CTE}
SELECT b.box_id, c.j, c.i, c.lon, c.lat, c.mask
FROM grid_cells c JOIN usable b
  ON c.lon BETWEEN b.min_lon AND b.max_lon AND c.lat BETWEEN b.min_lat AND b.max_lat
"""

TILES_IN_NO_BOX = f"""
WITH {TILES_CTE}, {USABLE_BOXES_CTE}
SELECT t.tile_id, t.j, t.i, t.tile_lon, t.tile_lat FROM tiles t
WHERE NOT EXISTS (
    SELECT 1 FROM usable b
    WHERE t.tile_lon BETWEEN b.min_lon AND b.max_lon AND t.tile_lat BETWEEN b.min_lat AND b.max_lat
)
"""
