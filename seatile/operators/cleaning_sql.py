"""Reference SQL for the haul-cleaning jobs, over the input tables registered as views.

The shared steps are common table expressions; each job's text ends in its own ``SELECT``. The
dialect is DuckDB's. These texts state what each job returns; tests run them and compare.
"""

# Optionally signed decimal number: digits with at most one '.'.
DECIMAL_RE = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"
# Day text that begins d/m/yyyy.
DAY_RE = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})'"


def decode_ctes(source: str) -> str:
    """CTEs ``pos_text``, ``pos_num`` and ``decoded`` over the haul lines in ``source``."""
    return f"""
pos_text AS (
    SELECT *,
        trim(replace(replace(coalesce(lon_inicio, lon_final), ',', '.'), chr(160), ''), ' ') AS lon_t,
        trim(replace(replace(coalesce(lat_inicio, lat_final), ',', '.'), chr(160), ''), ' ') AS lat_t
    FROM {source}
), pos_num AS (
    SELECT *,
        CASE WHEN regexp_full_match(lon_t, {DECIMAL_RE}) THEN CAST(lon_t AS DOUBLE) END AS lon_v,
        CASE WHEN regexp_full_match(lat_t, {DECIMAL_RE}) THEN CAST(lat_t AS DOUBLE) END AS lat_v
    FROM pos_text
), decoded AS (
    SELECT *,
        CASE WHEN lon_t IS NULL OR lat_t IS NULL THEN 'missing'
             WHEN lon_v IS NULL OR lat_v IS NULL THEN 'bad_text' ELSE 'ok' END AS status,
        -(trunc(lon_v / 100000) + (lon_v - 100000 * trunc(lon_v / 100000)) / 1000 / 60) AS lon_dec,
        trunc(lat_v / 100000) + (lat_v - 100000 * trunc(lat_v / 100000)) / 1000 / 60 AS lat_dec
    FROM pos_num
)"""


DAY_TEXT = f"""CASE WHEN regexp_matches(trim(dia, ' '), {DAY_RE}) THEN
    lpad(regexp_extract(trim(dia, ' '), {DAY_RE}, 1), 2, '0') || '/' ||
    lpad(regexp_extract(trim(dia, ' '), {DAY_RE}, 2), 2, '0') || '/' ||
    regexp_extract(trim(dia, ' '), {DAY_RE}, 3) END"""

DEPTH = """greatest(CASE WHEN isnan(profmax) THEN NULL ELSE profmax END,
                     CASE WHEN isnan(profmin) THEN NULL ELSE profmin END)"""

# First lines annotated with the step at which each leaves the cleaning (``reason``).
ANNOTATED_CTES = f"""
first_lines AS (
    SELECT * FROM haul_records QUALIFY row_number() OVER (PARTITION BY idlance ORDER BY row_no) = 1
), {decode_ctes("first_lines")}, fix_summary AS (
    SELECT haul_id, bool_or(lon_corrected IS NULL) AS blocked,
           min(lon_corrected) AS lo, max(lon_corrected) AS hi
    FROM haul_fixes GROUP BY haul_id
), annotated AS (
    SELECT d.row_no, d.idlance, d.vessel_code, d.status, d.lat_dec AS lat,
        CASE WHEN f.lo = f.hi THEN f.lo ELSE d.lon_dec END AS lon,
        d.lon_dec, f.lo = f.hi AS corrected,
        {DEPTH} AS depth,
        {DAY_TEXT} AS date,
        CASE WHEN d.status = 'missing' THEN 'no_position'
             WHEN d.status <> 'ok' THEN 'bad_position'
             WHEN coalesce(f.blocked, false) THEN 'blocked'
             WHEN coalesce(f.lo <> f.hi, false) THEN 'conflicting_fix'
             WHEN {DEPTH} IS NULL THEN 'no_depth'
             WHEN NOT regexp_matches(coalesce(trim(dia, ' '), ''), {DAY_RE}) THEN 'bad_day'
             ELSE 'kept' END AS reason
    FROM decoded d LEFT JOIN fix_summary f ON f.haul_id = d.idlance
), points AS (
    SELECT idlance AS haul_id, date, lon, lat, depth, vessel_code FROM annotated WHERE reason = 'kept'
)"""

HAUL_LOG_INGEST = """
SELECT row_no, idlance, vessel_code, dia, lon_inicio, lat_inicio, lon_final, lat_final,
       CASE WHEN isnan(profmax) THEN NULL ELSE profmax END AS profmax,
       CASE WHEN isnan(profmin) THEN NULL ELSE profmin END AS profmin,
       loaded_at
FROM haul_records
"""

FIRST_LINE_PER_HAUL = """
SELECT row_no, idlance, dia, lon_inicio, lat_inicio, lon_final, lat_final, profmax, profmin
FROM haul_records QUALIFY row_number() OVER (PARTITION BY idlance ORDER BY row_no) = 1
"""

LINES_WITH_POSITION = """
SELECT row_no, idlance, lon_inicio, lat_inicio, lon_final, lat_final
FROM haul_records
WHERE coalesce(lon_inicio, lon_final) IS NOT NULL AND coalesce(lat_inicio, lat_final) IS NOT NULL
"""

DECODED_POSITIONS = f"""
WITH {decode_ctes("haul_records")}
SELECT row_no,
       CASE WHEN status = 'ok' THEN lon_dec END AS lon,
       CASE WHEN status = 'ok' THEN lat_dec END AS lat,
       status
FROM decoded
"""

UNBLOCKED_LINES = """
SELECT row_no, idlance FROM haul_records
WHERE idlance NOT IN (SELECT haul_id FROM haul_fixes WHERE lon_corrected IS NULL)
"""

CORRECTED_POINTS = f"""
WITH {ANNOTATED_CTES}
SELECT idlance AS haul_id, lon, lat, coalesce(corrected, false) AS corrected
FROM annotated
WHERE reason NOT IN ('no_position', 'bad_position', 'blocked', 'conflicting_fix')
"""

NORMALIZED_DAYS = f"""
SELECT row_no, {DAY_TEXT} AS date FROM haul_records
WHERE regexp_matches(trim(dia, ' '), {DAY_RE})
"""

CLEAN_POINTS = f"""
WITH {ANNOTATED_CTES}
SELECT haul_id, date, lon, lat, depth FROM points
"""

CLEANING_REPORT = f"""
WITH {ANNOTATED_CTES}, reasons(reason, step) AS (
    VALUES ('repeated_id', 0), ('no_position', 1), ('bad_position', 2), ('blocked', 3),
           ('conflicting_fix', 4), ('no_depth', 5), ('bad_day', 6), ('kept', 7)
), counts AS (
    SELECT reason, count(*) AS n FROM annotated GROUP BY reason
    UNION ALL
    SELECT 'repeated_id', (SELECT count(*) FROM haul_records) - (SELECT count(*) FROM annotated)
)
SELECT r.reason, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n
FROM reasons r LEFT JOIN counts c USING (reason)
GROUP BY r.reason, r.step
"""

QUARANTINED_POSITIONS = f"""
WITH {ANNOTATED_CTES}
SELECT row_no, idlance AS haul_id, status AS reason FROM annotated WHERE reason = 'bad_position'
"""

CONFLICTING_CORRECTIONS = """
SELECT haul_id FROM haul_fixes GROUP BY haul_id
HAVING min(lon_corrected) <> max(lon_corrected) AND NOT bool_or(lon_corrected IS NULL)
"""

UNREAL_DAYS = f"""
WITH {ANNOTATED_CTES}
SELECT haul_id, date FROM points WHERE try_strptime(date, '%d/%m/%Y') IS NULL
"""
