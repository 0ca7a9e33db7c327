"""Reference SQL for the climatology jobs (DuckDB dialect)."""

from seatile.operators.grid_sql import TILES_CTE
from seatile.operators.regions_sql import USABLE_BOXES_CTE
from seatile.plans.extraction_sql import HAUL_LEVELS

TILE_CLIMATE = f"""
WITH {TILES_CTE},
days AS (
    SELECT time, depth_idx, depth, j, i, thetao, so FROM (SELECT DISTINCT * FROM ocean_cube)
    UNION ALL
    SELECT time, depth_idx, depth, j, i, thetao, so FROM (SELECT DISTINCT * FROM ocean_history)
),
numbers AS (
    SELECT tile_id, time, depth_idx, depth,
           CASE WHEN NOT isnan(thetao) THEN CAST(thetao AS DOUBLE) END AS t,
           CASE WHEN NOT isnan(so) THEN CAST(so AS DOUBLE) END AS s
    FROM days JOIN tiles USING (j, i)
)
SELECT tile_id, CAST(month(time) AS INTEGER) AS month, depth_idx, depth, count(DISTINCT year(time)) AS n_years,
       count(t) AS thetao_n, avg(t) AS thetao_mean, stddev_samp(t) AS thetao_std,
       count(s) AS so_n, avg(s) AS so_mean, stddev_samp(s) AS so_std
FROM numbers WHERE t IS NOT NULL OR s IS NOT NULL
GROUP BY ALL
"""

HAUL_ANOMALIES = f"""
WITH usual AS ({TILE_CLIMATE}), levels AS ({HAUL_LEVELS}),
diffs AS (
    SELECT l.*, thetao_mean, thetao_std, so_mean, so_std,
           CASE WHEN NOT isnan(thetao) THEN thetao - thetao_mean END AS thetao_diff,
           CASE WHEN NOT isnan(so) THEN so - so_mean END AS so_diff
    FROM levels l LEFT JOIN usual u
      ON l.tile_id = u.tile_id AND l.depth_idx = u.depth_idx AND l.depth = u.depth AND month(l.time) = u.month
)
SELECT haul_id, tile_id, time, depth_idx, depth,
       thetao, thetao_mean, thetao_diff, thetao_diff / nullif(thetao_std, 0) AS thetao_score,
       so, so_mean, so_diff, so_diff / nullif(so_std, 0) AS so_score
FROM diffs
"""


def surface_values(table: str) -> str:
    """Distinct surface temperature and salinity of the sea tiles in ``table``, one row per variable and value."""
    return f"""
    SELECT tile_id, time, v, x FROM (
        SELECT DISTINCT tile_id, time, CAST(thetao AS DOUBLE) AS thetao, CAST(so AS DOUBLE) AS so
        FROM {table} JOIN tiles USING (j, i) WHERE depth_idx = 0
    ) UNPIVOT (x FOR v IN (thetao, so)) WHERE x IS NOT NULL AND NOT isnan(x)"""


REGIONAL_INDEX = f"""
WITH {TILES_CTE}, {USABLE_BOXES_CTE},
now AS ({surface_values("ocean_cube")}), past AS ({surface_values("ocean_history")}),
usual AS (SELECT tile_id, v, month(time) AS month, avg(x) AS normal FROM past GROUP BY ALL),
weighted AS (
    SELECT b.box_id, strftime(n.time, '%Y-%m') AS period, n.v, n.x, n.x - u.normal AS diff, cos(radians(t.tile_lat)) AS w
    FROM now n JOIN tiles t USING (tile_id)
    JOIN usable b ON t.tile_lon BETWEEN b.min_lon AND b.max_lon AND t.tile_lat BETWEEN b.min_lat AND b.max_lat
    LEFT JOIN usual u ON u.tile_id = n.tile_id AND u.v = n.v AND u.month = month(n.time)
)
SELECT box_id, period,
       sum(w * x) FILTER (v = 'thetao') / sum(w) FILTER (v = 'thetao') AS thetao,
       sum(w * diff) FILTER (v = 'thetao') / sum(w) FILTER (v = 'thetao' AND diff IS NOT NULL) AS thetao_diff,
       sum(w * x) FILTER (v = 'so') / sum(w) FILTER (v = 'so') AS so,
       sum(w * diff) FILTER (v = 'so') / sum(w) FILTER (v = 'so' AND diff IS NOT NULL) AS so_diff
FROM weighted GROUP BY box_id, period
"""

MIXED_LAYERS = f"""
WITH {TILES_CTE},
levels AS (
    SELECT tile_id, time, depth, CAST(thetao AS DOUBLE) AS t FROM ocean_cube JOIN tiles USING (j, i)
    WHERE thetao IS NOT NULL AND NOT isnan(thetao)
    QUALIFY row_number() OVER (PARTITION BY tile_id, time, depth ORDER BY depth_idx) = 1
),
ends AS (
    SELECT tile_id, time, max(depth) AS last_depth, arg_max(depth, depth) FILTER (depth <= 10) AS d0,
           arg_max(t, depth) FILTER (depth <= 10) AS t0, min(depth) FILTER (depth >= 10) AS d1, arg_min(t, depth) FILTER (depth >= 10) AS t1
    FROM levels GROUP BY ALL
),
refs AS (SELECT *, CASE WHEN d0 = d1 THEN t0 ELSE t0 + (10 - d0) / (d1 - d0) * (t1 - t0) END AS ref FROM ends),
deeper AS (
    SELECT tile_id, time, 10.0 AS depth, ref AS t, ref FROM refs WHERE ref IS NOT NULL
    UNION ALL SELECT l.tile_id, l.time, l.depth, l.t, r.ref FROM levels l JOIN refs r USING (tile_id, time) WHERE l.depth > 10 AND r.ref IS NOT NULL
),
steps AS (SELECT *, lag(depth) OVER w AS before, lag(t) OVER w AS t_before FROM deeper WINDOW w AS (PARTITION BY tile_id, time ORDER BY depth)),
crossings AS (
    SELECT tile_id, time, before + (depth - before) * (ref + 0.2 * sign(t - ref) - t_before) / (t - t_before) AS crossing
    FROM steps WHERE abs(t - ref) >= 0.2 QUALIFY row_number() OVER (PARTITION BY tile_id, time ORDER BY depth) = 1
)
SELECT tile_id, time, ref AS ref_thetao, CASE WHEN ref IS NOT NULL THEN coalesce(crossing, last_depth) END AS mixed_depth,
       CASE WHEN ref IS NOT NULL THEN crossing IS NULL END AS to_end
FROM refs LEFT JOIN crossings USING (tile_id, time)
"""
