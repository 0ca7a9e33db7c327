"""Reference SQL for nearest-tile assignment and tile-days (DuckDB dialect).

The nearest tile is found by exhaustive search over all sea tiles, independently of the Spark jobs'
snapping and coastal search, so the two can be compared on small tables.
"""

from seatile.operators.cleaning_sql import ANNOTATED_CTES
from seatile.operators.grid_sql import EDGE_CTES, TILES_CTE
from seatile.operators.regions_sql import USABLE_BOXES_CTE, bands_cte

# Clean points, tiles, lat0 (exact median of point latitudes), and every point's nearest tile.
NEAREST_CTES = f"""
{ANNOTATED_CTES}, {TILES_CTE},
scale AS (SELECT cos(radians(median(lat))) AS c FROM points),
nearest AS (
    SELECT p.haul_id,
        min({{'d2': (s.c * p.lon - s.c * t.tile_lon) * (s.c * p.lon - s.c * t.tile_lon)
                    + (p.lat - t.tile_lat) * (p.lat - t.tile_lat),
             'tile_id': t.tile_id}}) AS b
    FROM points p CROSS JOIN tiles t CROSS JOIN scale s
    GROUP BY p.haul_id
),
assigned AS (
    SELECT p.haul_id, p.date, p.lon, p.lat, p.depth, n.b.tile_id AS tile_id, n.b.d2 AS d2,
           t.j, t.i, t.tile_lon AS tile_lon_center, t.tile_lat AS tile_lat_center,
           CAST(try_strptime(p.date, '%d/%m/%Y') AS DATE) AS day
    FROM points p JOIN nearest n USING (haul_id) LEFT JOIN tiles t ON t.tile_id = n.b.tile_id
),
tile_days AS (
    SELECT tile_id, CAST(day AS TIMESTAMP) AS time, day,
           any_value(tile_lon_center) AS tile_lon_center, any_value(tile_lat_center) AS tile_lat_center,
           max(max(depth)) OVER (PARTITION BY tile_id) AS deepest_depth
    FROM assigned WHERE day IS NOT NULL
    GROUP BY tile_id, day
)"""

NEAREST_TILE = f"""
WITH {NEAREST_CTES}
SELECT haul_id, tile_id, sqrt(d2) AS dist FROM assigned
"""

NEAREST_TILE_WITHIN_TENTH = f"""
WITH {NEAREST_CTES}
SELECT haul_id, CASE WHEN sqrt(d2) <= 0.1 THEN tile_id ELSE -1 END AS tile_id FROM assigned
"""

TILE_CENTRES_WITHIN_TENTH = f"""
WITH {NEAREST_CTES}
SELECT haul_id,
       CASE WHEN sqrt(d2) <= 0.1 THEN tile_id ELSE -1 END AS tile_id,
       CASE WHEN sqrt(d2) <= 0.1 THEN j END AS j,
       CASE WHEN sqrt(d2) <= 0.1 THEN i END AS i,
       CASE WHEN sqrt(d2) <= 0.1 THEN tile_lon_center END AS tile_lon_center,
       CASE WHEN sqrt(d2) <= 0.1 THEN tile_lat_center END AS tile_lat_center
FROM assigned
"""

SAMPLE_CTE = """
sample AS (
    SELECT haul_id, lon, lat FROM points
    ORDER BY md5('0:' || CAST(haul_id AS VARCHAR)), haul_id LIMIT 50
)"""

SEEDED_SAMPLE = f"""
WITH {ANNOTATED_CTES}, {SAMPLE_CTE}
SELECT haul_id, lon, lat FROM sample
"""

SAMPLE_NEAREST_EXHAUSTIVE = f"""
WITH {NEAREST_CTES}, {SAMPLE_CTE}
SELECT haul_id, tile_id, d2 FROM assigned WHERE haul_id IN (SELECT haul_id FROM sample)
"""

REFERENCE_LATITUDES = f"""
WITH {ANNOTATED_CTES}, {TILES_CTE}
SELECT 'points_median' AS method, (SELECT median(lat) FROM points) AS lat0
UNION ALL SELECT 'axis_median', (SELECT median(lat) FROM (SELECT DISTINCT lat FROM grid_cells))
UNION ALL SELECT 'tiles_mean', (SELECT avg(tile_lat) FROM tiles)
"""

ASSIGNED_HAULS = f"""
WITH {NEAREST_CTES}
SELECT haul_id, date, lon, lat, depth, tile_id, tile_lon_center, tile_lat_center FROM assigned
"""

TILE_DAYS = f"""
WITH {NEAREST_CTES}
SELECT tile_id, time, tile_lon_center, tile_lat_center, deepest_depth FROM tile_days
"""

TILE_DAYS_TABLE = f"""
WITH {NEAREST_CTES}
SELECT tile_id, tile_lon_center, tile_lat_center, time, deepest_depth FROM tile_days
"""

RANKED_TILE_DAYS = f"""
WITH {NEAREST_CTES}
SELECT row_number() OVER (ORDER BY tile_id, time) AS rank, tile_id, time, deepest_depth FROM tile_days
"""

TILE_DAY_VIOLATIONS = f"""
WITH {NEAREST_CTES}
SELECT 'bad_day' AS kind, CAST(NULL AS BIGINT) AS tile_id, count(*) AS n,
       coalesce((SELECT list(date ORDER BY date) FROM (
           SELECT DISTINCT date FROM assigned WHERE day IS NULL AND date IS NOT NULL ORDER BY date LIMIT 10)),
           []) AS examples
FROM assigned WHERE day IS NULL
UNION ALL
SELECT 'no_depth', tile_id, count(*), CAST([] AS VARCHAR[]) FROM assigned
GROUP BY tile_id HAVING count(depth) = 0
"""

SAMPLE_ACCURACY = f"""
WITH {ANNOTATED_CTES}, {SAMPLE_CTE}
SELECT 'same' AS category, count(*) AS n, 100.0 AS percent FROM sample HAVING count(*) > 0
"""

ASSIGNMENT_COMPARISON = f"""
WITH {NEAREST_CTES},
scale_b AS (SELECT cos(radians(avg(tile_lat))) AS c FROM tiles),
nearest_b AS (
    SELECT p.haul_id,
        min({{'d2': (s.c * p.lon - s.c * t.tile_lon) * (s.c * p.lon - s.c * t.tile_lon)
                    + (p.lat - t.tile_lat) * (p.lat - t.tile_lat),
             'tile_id': t.tile_id}}) AS b
    FROM points p CROSS JOIN tiles t CROSS JOIN scale_b s
    GROUP BY p.haul_id
),
pairs AS (
    SELECT a.haul_id, a.tile_id AS tile_a, nb.b.tile_id AS tile_b,
           ta.j AS ja, ta.i AS ia, tb.j AS jb, tb.i AS ib,
           tb.tile_lat - ta.tile_lat AS dlat, tb.tile_lon - ta.tile_lon AS dlon
    FROM assigned a JOIN nearest_b nb USING (haul_id)
    JOIN tiles ta ON ta.tile_id = a.tile_id JOIN tiles tb ON tb.tile_id = nb.b.tile_id
)
SELECT haul_id, tile_a, tile_b,
    CASE WHEN tile_a = tile_b THEN 'same'
         WHEN abs(ja - jb) <= 1 AND abs(ia - ib) <= 1 THEN 'neighbor' ELSE 'non_neighbor' END AS status,
    CASE WHEN tile_a <> tile_b AND abs(ja - jb) <= 1 AND abs(ia - ib) <= 1 THEN
        CASE WHEN dlat > 0 THEN 'N' WHEN dlat < 0 THEN 'S' ELSE '' END ||
        CASE WHEN dlon > 0 THEN 'E' WHEN dlon < 0 THEN 'W' ELSE '' END END AS direction
FROM pairs
"""

NEAREST_TILE_BY_BAND = f"""
WITH {ANNOTATED_CTES}, {TILES_CTE}, {USABLE_BOXES_CTE}, {bands_cte(3)},
inside AS (
    SELECT g.box_id, p.haul_id, g.band, p.lon, p.lat, avg(p.lat) OVER (PARTITION BY g.box_id, g.band) AS lat0
    FROM points p JOIN bands g
      ON p.lon BETWEEN g.min_lon AND g.max_lon
     AND p.lat >= g.lo AND (p.lat < g.hi OR (g.band = 2 AND p.lat <= g.hi))
),
best AS (
    SELECT q.box_id, q.haul_id, q.band, q.lat0,
        min({{'d2': (cos(radians(q.lat0)) * (q.lon - t.tile_lon)) ** 2 + (q.lat - t.tile_lat) ** 2, 'tile_id': t.tile_id}}) AS b
    FROM inside q CROSS JOIN tiles t GROUP BY ALL
)
SELECT box_id, haul_id, band, lat0, b.tile_id AS tile_id, round(sqrt(b.d2), 9) AS dist FROM best
"""

UNCORRECTED_HAULS_OFF_SEA = f"""
WITH {NEAREST_CTES}, {EDGE_CTES},
held AS (
    SELECT a.haul_id, count(c.j) AS n_cells, count(t.tile_id) AS n_sea
    FROM assigned a
    LEFT JOIN lon_edges x ON a.lon BETWEEN least(x.lo, x.hi) AND greatest(x.lo, x.hi)
    LEFT JOIN lat_edges y ON a.lat BETWEEN least(y.lo, y.hi) AND greatest(y.lo, y.hi)
    LEFT JOIN grid_cells c ON c.j = y.idx AND c.i = x.idx
    LEFT JOIN tiles t ON t.j = c.j AND t.i = c.i
    WHERE a.haul_id NOT IN (SELECT haul_id FROM haul_fixes)
    GROUP BY a.haul_id
)
SELECT a.haul_id, p.vessel_code, a.lon, a.lat, CASE WHEN n_cells = 0 THEN 'off_grid' ELSE 'not_sea' END AS kind,
       a.tile_id, sqrt(a.d2) AS dist
FROM held h JOIN assigned a USING (haul_id) JOIN points p USING (haul_id) WHERE n_sea = 0
"""
