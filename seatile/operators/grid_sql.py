"""Reference SQL for the grid jobs (DuckDB dialect), over the input tables registered as views."""

# Sea by bit 1 of the mask's integer part as 16-bit unsigned; missing, infinite and fill are land.
SEA_CONDITION = """mask IS NOT NULL AND NOT isnan(mask) AND NOT isinf(mask)
    AND mask IS DISTINCT FROM (SELECT min(fill_value) FROM layer_attrs WHERE variable = 'mask')
    AND ((CAST(trunc(mask) AS BIGINT) % 65536 + 65536) % 65536) & 1 <> 0"""

TILES_CTE = f"""
tiles AS (
    SELECT CAST(row_number() OVER (ORDER BY j, i) - 1 AS BIGINT) AS tile_id, j, i,
           lon AS tile_lon, lat AS tile_lat
    FROM grid_cells WHERE {SEA_CONDITION}
)"""

SEA_TILES = f"""
WITH {TILES_CTE}
SELECT tile_id, j, i, tile_lon, tile_lat FROM tiles
"""

MASK_SURFACE = "SELECT j, i, lon, lat, mask FROM grid_cells"

SEA_BY_BIT = f"""
SELECT j, i, coalesce({SEA_CONDITION}, false) AS is_sea FROM grid_cells
"""

SEA_BY_CLASS = """
WITH cls AS (
    SELECT CAST(regexp_extract(long_name, '(?i)([0-9]+)\\s*=\\s*sea', 1) AS DOUBLE) AS sea_class
    FROM layer_attrs WHERE variable = 'mask' AND long_name IS NOT NULL
    ORDER BY source_file LIMIT 1
)
SELECT j, i, coalesce(mask IS NOT NULL AND NOT isnan(mask) AND mask = (SELECT sea_class FROM cls), false) AS is_sea
FROM grid_cells
"""

EDGE_CTES = """
lon_axis AS (SELECT DISTINCT i AS idx, lon AS v FROM grid_cells),
lat_axis AS (SELECT DISTINCT j AS idx, lat AS v FROM grid_cells),
lon_edges AS (
    SELECT idx,
        coalesce((lag(v) OVER w + v) / 2, v - (lead(v) OVER w - v) / 2) AS lo,
        coalesce((v + lead(v) OVER w) / 2, v + (v - lag(v) OVER w) / 2) AS hi
    FROM lon_axis WINDOW w AS (ORDER BY idx)
),
lat_edges AS (
    SELECT idx,
        coalesce((lag(v) OVER w + v) / 2, v - (lead(v) OVER w - v) / 2) AS lo,
        coalesce((v + lead(v) OVER w) / 2, v + (v - lag(v) OVER w) / 2) AS hi
    FROM lat_axis WINDOW w AS (ORDER BY idx)
)"""

TILE_RECTANGLES = f"""
WITH {TILES_CTE}, {EDGE_CTES}
SELECT t.tile_id, least(x.lo, x.hi) AS west, greatest(x.lo, x.hi) AS east,
       least(y.lo, y.hi) AS south, greatest(y.lo, y.hi) AS north
FROM tiles t JOIN lon_edges x ON x.idx = t.i JOIN lat_edges y ON y.idx = t.j
"""

SOURCE_GRID_CHECK = """
WITH exp_lon AS (SELECT DISTINCT i AS idx, lon AS v FROM grid_cells),
exp_lat AS (SELECT DISTINCT j AS idx, lat AS v FROM grid_cells),
src AS (
    SELECT source_file, i, j, lon, lat FROM ocean_cube
    UNION ALL SELECT source_file, i, j, lon, lat FROM ocean_surface
),
lon_pairs AS (SELECT DISTINCT source_file, i AS idx, lon AS v FROM src),
lat_pairs AS (SELECT DISTINCT source_file, j AS idx, lat AS v FROM src),
lon_check AS (
    SELECT p.source_file, count(DISTINCT p.idx) AS n, count(*) AS pairs,
           bool_and(coalesce(p.v = e.v, false)) AS eq
    FROM lon_pairs p LEFT JOIN exp_lon e ON e.idx = p.idx GROUP BY p.source_file
),
lat_check AS (
    SELECT p.source_file, count(DISTINCT p.idx) AS n, count(*) AS pairs,
           bool_and(coalesce(p.v = e.v, false)) AS eq
    FROM lat_pairs p LEFT JOIN exp_lat e ON e.idx = p.idx GROUP BY p.source_file
)
SELECT x.source_file, x.n AS n_lon, y.n AS n_lat,
       x.n = (SELECT count(*) FROM exp_lon) AND x.pairs = x.n AND x.eq
       AND y.n = (SELECT count(*) FROM exp_lat) AND y.pairs = y.n AND y.eq AS matches
FROM lon_check x JOIN lat_check y USING (source_file)
"""
