"""Column expressions that read product file names: month, variable slug and tile id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASHED_MONTH = r"([0-9]{4})[-_]([0-9]{2})"
PACKED_MONTH = r"([0-9]{4})([0-9]{2})([0-9]{2})?"


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def base_name(name: Column) -> Column:
    """A file name without its extension (the text from the last '.')."""
    return F.regexp_replace(name, r"[.][^.]*$", "")


def name_period(name: Column) -> Column:
    """First yyyy-MM or yyyy_MM in the name, else first yyyyMM[dd], as 'yyyy-MM'.

    NULL when neither is present or the month is not 01..12.
    """
    has_dashed = name.rlike(DASHED_MONTH)
    has_packed = name.rlike(PACKED_MONTH)
    year = F.when(has_dashed, F.regexp_extract(name, DASHED_MONTH, 1)).when(
        has_packed, F.regexp_extract(name, PACKED_MONTH, 1)
    )
    month = F.when(has_dashed, F.regexp_extract(name, DASHED_MONTH, 2)).when(
        has_packed, F.regexp_extract(name, PACKED_MONTH, 2)
    )
    valid = month.isNotNull() & (month.cast("int") >= 1) & (month.cast("int") <= 12)
    return F.when(valid, F.concat(year, F.lit("-"), month))


def name_key(name: Column) -> Column:
    """The base name before the first '__' (all of it when there is none)."""
    return F.split(base_name(name), "__", 2).getItem(0)


def name_slug(name: Column, default: str = "merged") -> Column:
    """The base name after the first '__', or ``default`` when the name has no '__'."""
    base = base_name(name)
    return F.when(base.contains("__"), F.split(base, "__", 2).getItem(1)).otherwise(F.lit(default))


def first_digits(text: Column) -> Column:
    """The first run of digits in the text as a number, NULL when there is none."""
    digits = F.regexp_extract(text, r"([0-9]+)", 1)
    return F.when(digits != "", digits.cast("decimal(38,0)").cast("bigint"))


def variables_slug(variables: Column) -> Column:
    """Variable names joined by '_' in their order, keeping letters, digits and '_' only."""
    return F.array_join(F.transform(variables, lambda v: F.regexp_replace(v, r"[^A-Za-z0-9_]", "")), "_")
