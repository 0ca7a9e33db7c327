"""Column expressions for the dirty text of the haul log: numbers, packed positions and day text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\u00a0"

# An optionally signed decimal number: digits with at most one '.'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# A day that begins d/m/yyyy: one or two digits, '/', one or two digits, '/', four digits.
DAY_PREFIX_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def clean_number_text(text: Column) -> Column:
    """Decimal comma to point, no-break spaces removed, surrounding blanks trimmed."""
    return F.trim(F.translate(text, "," + NO_BREAK_SPACE, "."))


def parse_decimal(text: Column) -> Column:
    """The cleaned text as a double when it is a plain decimal number, else NULL.

    The shape is checked by pattern first, because Spark's casts also accept forms such as '1d',
    'nan' or 'inf'.
    """
    cleaned = clean_number_text(text)
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.cast("double"))


def truncate(x: Column) -> Column:
    """Round towards zero, in double arithmetic so that no value can overflow a long."""
    return x - (x % F.lit(1.0))


def packed_to_degrees(value: Column, negate: bool = False) -> Column:
    """Packed degrees and minutes (degrees·100000 + minutes·1000) to decimal degrees.

    ``deg = trunc(v / 100000)``, ``minutes = (v - 100000·deg) / 1000``, result ``deg + minutes / 60``.
    Minutes above 60 are not rejected. Longitudes west are stored unsigned, hence ``negate``.
    """
    deg = truncate(value / F.lit(100000.0))
    minutes = (value - F.lit(100000.0) * deg) / F.lit(1000.0)
    degrees = deg + minutes / F.lit(60.0)
    return -degrees if negate else degrees


def normalized_day(dia: Column) -> Column:
    """Day text that begins d/m/yyyy rewritten as dd/MM/yyyy; NULL for any other text.

    Anything after the year is ignored and the calendar is not checked.
    """
    trimmed = F.trim(dia)
    ok = trimmed.rlike(DAY_PREFIX_PATTERN)
    day = F.lpad(F.regexp_extract(trimmed, DAY_PREFIX_PATTERN, 1), 2, "0")
    month = F.lpad(F.regexp_extract(trimmed, DAY_PREFIX_PATTERN, 2), 2, "0")
    year = F.regexp_extract(trimmed, DAY_PREFIX_PATTERN, 3)
    return F.when(ok, F.concat_ws("/", day, month, year))


def calendar_day(ddmmyyyy: Column) -> Column:
    """A dd/MM/yyyy text as a DATE, or NULL when that day does not exist (e.g. 30/02/2022)."""
    return F.try_to_date(ddmmyyyy, "dd/MM/yyyy")
