"""Reference SQL for the time jobs (DuckDB dialect): UTC parsing, time blocks and monthly periods."""

# A trimmed time text read as UTC, or NULL: a date alone is midnight; a date-time with 'T' or a
# space, optional seconds and fraction, naive or with a zero offset.
_DATE_TIME_RE = (
    "'^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})([.]([0-9]+))?)?"
    "(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$'"
)


def utc_of(text: str) -> str:
    t = f"trim({text}, ' ')"
    return f"""CASE
    WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS TIMESTAMP)
    WHEN regexp_matches({t}, {_DATE_TIME_RE})
         AND regexp_extract({t}, {_DATE_TIME_RE}, 8) IN ('', 'Z', 'z', '+00:00', '-00:00', '+0000', '-0000', '+00', '-00')
         AND CAST(regexp_extract({t}, {_DATE_TIME_RE}, 2) AS INTEGER) <= 23
         AND CAST(regexp_extract({t}, {_DATE_TIME_RE}, 3) AS INTEGER) <= 59
         AND coalesce(CAST(nullif(regexp_extract({t}, {_DATE_TIME_RE}, 5), '') AS INTEGER), 0) <= 59
    THEN try_strptime(regexp_extract({t}, {_DATE_TIME_RE}, 1), '%Y-%m-%d')
         + to_microseconds(
             CAST(regexp_extract({t}, {_DATE_TIME_RE}, 2) AS BIGINT) * 3600000000
             + CAST(regexp_extract({t}, {_DATE_TIME_RE}, 3) AS BIGINT) * 60000000
             + coalesce(CAST(nullif(regexp_extract({t}, {_DATE_TIME_RE}, 5), '') AS BIGINT), 0) * 1000000
             + coalesce(CAST(nullif(rpad(left(regexp_extract({t}, {_DATE_TIME_RE}, 7), 6), 6, '0'), '000000') AS BIGINT), 0))
    END"""


PARSED_WINDOWS_CTE = f"""
parsed AS (
    SELECT window_id, {utc_of("start_text")} AS start_utc, {utc_of("end_text")} AS end_utc,
           n_chunks, block_seconds
    FROM fetch_windows
)"""

UTC_WINDOWS = f"""
WITH {PARSED_WINDOWS_CTE}
SELECT window_id,
       CASE WHEN start_utc IS NOT NULL AND end_utc IS NOT NULL THEN start_utc END AS start_utc,
       CASE WHEN start_utc IS NOT NULL AND end_utc IS NOT NULL THEN end_utc END AS end_utc,
       CASE WHEN start_utc IS NULL THEN 'bad_start' WHEN end_utc IS NULL THEN 'bad_end' END AS reason
FROM parsed
"""

EQUAL_BLOCKS = f"""
WITH {PARSED_WINDOWS_CTE},
ok AS (
    SELECT window_id, epoch_us(start_utc) AS s, epoch_us(end_utc) AS e, n_chunks AS n
    FROM parsed WHERE start_utc IS NOT NULL AND end_utc IS NOT NULL AND end_utc > start_utc AND n_chunks >= 1
),
stepped AS (SELECT *, CAST(round_even((e - s) / n, 0) AS BIGINT) AS step FROM ok)
SELECT window_id, CAST(k AS INTEGER) AS idx,
       make_timestamp(s + k * step) AS block_start,
       make_timestamp(CASE WHEN k = n - 1 THEN e ELSE s + (k + 1) * step END) AS block_end
FROM stepped CROSS JOIN LATERAL range(n) r(k)
"""

FIXED_LENGTH_BLOCKS = f"""
WITH {PARSED_WINDOWS_CTE},
ok AS (
    SELECT window_id, epoch_us(start_utc) AS s, epoch_us(end_utc) AS e, block_seconds * 1000000 AS len
    FROM parsed WHERE start_utc IS NOT NULL AND end_utc IS NOT NULL AND end_utc > start_utc AND block_seconds > 0
)
SELECT window_id, CAST(k AS INTEGER) AS idx,
       make_timestamp(s + k * len) AS block_start,
       make_timestamp(least(s + (k + 1) * len, e)) AS block_end
FROM ok CROSS JOIN LATERAL range(CAST(ceil((e - s) / len) AS BIGINT)) r(k)
"""

MONTHS_OF_BOX_YEARS = """
SELECT y.year, CAST(m.month AS INTEGER) AS month, make_date(y.year, m.month, 1) AS start,
       last_day(make_date(y.year, m.month, 1)) AS "end"
FROM (SELECT DISTINCT year FROM region_boxes WHERE year IS NOT NULL) y
CROSS JOIN (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
"""



def rejected_sql(size: str) -> str:
    """Windows that can't be split because of their times or the value of column ``size``."""
    return f"""
WITH {PARSED_WINDOWS_CTE}
SELECT window_id,
       CASE WHEN start_utc IS NULL THEN 'bad_start' WHEN end_utc IS NULL THEN 'bad_end'
            WHEN end_utc <= start_utc THEN 'end_not_after_start'
            WHEN {size} IS NULL OR {size} <= 0 THEN 'bad_{size}' END AS reason
FROM parsed
WHERE start_utc IS NULL OR end_utc IS NULL OR end_utc <= start_utc OR {size} IS NULL OR {size} <= 0
"""


REJECTED_WINDOWS = rejected_sql("n_chunks")
REJECTED_BLOCK_LENGTHS = rejected_sql("block_seconds")
