"""Reference SQL for the product-file jobs (DuckDB dialect): the manifest and monthly blocks."""

PRODUCT_MANIFEST = """
WITH named AS (
    SELECT path, length, regexp_extract(path, '[^/]*$') AS name FROM product_files
), parts AS (
    SELECT *,
        regexp_replace(name, '[.][^.]*$', '') AS base,
        CASE WHEN regexp_matches(name, '[0-9]{4}[-_][0-9]{2}')
             THEN regexp_extract(name, '([0-9]{4})[-_]([0-9]{2})', 1) || '-' || regexp_extract(name, '([0-9]{4})[-_]([0-9]{2})', 2)
             WHEN regexp_matches(name, '[0-9]{6}')
             THEN regexp_extract(name, '([0-9]{4})([0-9]{2})', 1) || '-' || regexp_extract(name, '([0-9]{4})([0-9]{2})', 2)
        END AS raw_period
    FROM named
)
SELECT path, length,
    CASE WHEN right(raw_period, 2) BETWEEN '01' AND '12' THEN raw_period END AS period,
    CASE WHEN contains(name, '__') THEN substr(base, strpos(base, '__') + 2) ELSE 'merged' END AS slug,
    CASE WHEN contains(path, '/csv/all/') THEN CAST(nullif(regexp_extract(base, '[0-9]+'), '') AS BIGINT) END AS tile_id,
    length = 0 AS empty
FROM parts
"""

MONTHLY_FILE_BLOCKS = """
WITH files AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS name FROM product_files
    WHERE starts_with(path, 'monthly/') AND lower(path) LIKE '%.csv'
), keyed AS (
    SELECT *, regexp_replace(name, '[.][^.]*$', '') AS base FROM files
), split AS (
    SELECT *,
        CASE WHEN contains(base, '__') THEN substr(base, 1, strpos(base, '__') - 1) ELSE base END AS key,
        CASE WHEN contains(base, '__') THEN substr(base, strpos(base, '__') + 2) ELSE 'merged' END AS slug
    FROM keyed
), ends AS (
    SELECT arg_min(key, name) AS first_key, arg_max(key, name) AS last_key,
           arg_min(slug, name) AS first_slug, arg_max(slug, name) AS last_slug
    FROM split
)
SELECT s.path, 0 AS block,
       e.first_key || '__to__' || e.last_key || '__' ||
       CASE WHEN e.first_slug = '' THEN e.last_slug ELSE e.first_slug END AS label
FROM split s CROSS JOIN ends e
"""
