"""Reference SQL for fishing pressure (DuckDB dialect): every tow is clipped to every cell near it."""

from seatile.operators.cleaning_sql import ANNOTATED_CTES, DECIMAL_RE
from seatile.operators.grid_sql import EDGE_CTES, TILES_CTE


def _degrees(column: str) -> str:
    text = f"trim(replace(replace({column}, ',', '.'), chr(160), ''), ' ')"
    value = f"CASE WHEN regexp_full_match({text}, {DECIMAL_RE}) THEN CAST({text} AS DOUBLE) END"
    return f"(trunc(({value}) / 100000) + (({value}) - 100000 * trunc(({value}) / 100000)) / 1000 / 60)"


TOW_CTES = f"""
{ANNOTATED_CTES}, tows AS (
    SELECT a.idlance AS haul_id, a.vessel_code, try_strptime(a.date, '%d/%m/%Y') AS day,
        -{_degrees("r.lon_inicio")} AS x0, {_degrees("r.lat_inicio")} AS y0,
        -{_degrees("r.lon_final")} AS x1, {_degrees("r.lat_final")} AS y1,
        CASE WHEN a.idlance IN (SELECT haul_id FROM haul_fixes) THEN 'corrected'
             WHEN day IS NULL THEN 'unreal_day'
             WHEN r.lon_inicio IS NULL OR r.lat_inicio IS NULL OR r.lon_final IS NULL OR r.lat_final IS NULL THEN 'missing_end'
             WHEN x0 IS NULL OR y0 IS NULL OR x1 IS NULL OR y1 IS NULL THEN 'bad_end' ELSE 'usable' END AS state
    FROM annotated a JOIN first_lines r USING (row_no) WHERE a.reason = 'kept'
)"""

TOW_STATES = f"""
WITH {TOW_CTES}
SELECT s.state, count(t.haul_id) AS n
FROM (VALUES ('corrected'), ('unreal_day'), ('missing_end'), ('bad_end'), ('usable')) s(state) LEFT JOIN tows t USING (state)
GROUP BY s.state
"""

# A tow lies between two edges from ``near`` to ``far``, as shares of its length; along an edge it belongs to the later cell.
FISHING_FOOTPRINT = f"""
WITH {TOW_CTES}, {TILES_CTE}, {EDGE_CTES}, lines AS (
    SELECT *, x1 - x0 AS dx, y1 - y0 AS dy,
        111.32 * sqrt(pow(cos(radians((y0 + y1) / 2)) * (x1 - x0), 2) + pow(y1 - y0, 2)) AS length
    FROM tows WHERE state = 'usable'
), clipped AS (
    SELECT t.*, a.idx AS i, o.idx AS j,
        greatest(0, CASE WHEN dx <> 0 THEN least((a.lo - x0) / dx, (a.hi - x0) / dx) ELSE 0 END,
                 CASE WHEN dy <> 0 THEN least((o.lo - y0) / dy, (o.hi - y0) / dy) ELSE 0 END) AS near,
        least(1, CASE WHEN dx <> 0 THEN greatest((a.lo - x0) / dx, (a.hi - x0) / dx) ELSE 1 END,
              CASE WHEN dy <> 0 THEN greatest((o.lo - y0) / dy, (o.hi - y0) / dy) ELSE 1 END) AS far
    FROM lines t
    JOIN lon_edges a ON greatest(x0, x1) >= a.lo AND least(x0, x1) <= a.hi
        AND (dx <> 0 OR x0 < a.hi OR a.idx = (SELECT max(idx) FROM lon_edges))
    JOIN lat_edges o ON greatest(y0, y1) >= o.lo AND least(y0, y1) <= o.hi
        AND (dy <> 0 OR y0 < o.hi OR o.idx = (SELECT max(idx) FROM lat_edges))
)
SELECT c.j, c.i, strftime(c.day, '%Y-%m') AS period, coalesce(any_value(s.tile_id), -1) AS tile_id,
    sum((far - near) * length) AS km, count(*) AS n_tows, count(DISTINCT c.vessel_code) AS n_vessels
FROM clipped c LEFT JOIN tiles s ON s.j = c.j AND s.i = c.i
WHERE (far - near) * length > 0.001
GROUP BY c.j, c.i, period
"""
