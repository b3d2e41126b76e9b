"""Column expressions that turn landed text into typed, cleaned values.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.common import col_of

# Timestamp layouts found in the extract.
ISO_TIMESTAMP = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
DAY_MONTH_NAME_TIMESTAMP = r"^(\d{2})-([A-Za-z]{3})-(\d{4}) (\d{2}):(\d{2})$"

# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def _field(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).try_cast("int")


def parse_iso_timestamp(column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a zone-less timestamp; anything else is NULL.

    One anchored pattern check, then fixed-position fields. The value is
    assembled from its fields, so it does not depend on the session time zone
    (a zoned parse would move times inside a DST gap); impossible dates give NULL.
    """
    c = col_of(column)
    built = F.try_make_timestamp_ntz(_field(c, 1, 4), _field(c, 6, 2), _field(c, 9, 2),
                                     _field(c, 12, 2), _field(c, 15, 2), _field(c, 18, 2))
    return F.when(c.rlike(ISO_TIMESTAMP), built)


def parse_day_month_name_timestamp(column) -> Column:
    """``dd-MMM-yyyy HH:mm`` text (English month abbreviation, any case) to a zone-less timestamp."""
    c = col_of(column)
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS)
                            for x in (F.lit(m), F.lit(i + 1))])
    month = F.try_element_at(months, F.upper(F.substring(c, 4, 3)))
    built = F.try_make_timestamp_ntz(_field(c, 8, 4), month, _field(c, 1, 2),
                                     _field(c, 13, 2), _field(c, 16, 2), F.lit(0))
    return F.when(c.rlike(DAY_MONTH_NAME_TIMESTAMP), built)


def parse_mixed_timestamp(column) -> Column:
    """ISO text, else day-month-name text, else NULL."""
    return F.coalesce(parse_iso_timestamp(column), parse_day_month_name_timestamp(column))


def clean_priority(column) -> Column:
    """Warehouse rule: trim spaces; ``'2'`` (a mis-keyed code) is Medium; else first letter upper, rest lower."""
    t = F.trim(col_of(column))
    cased = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 20)))
    return F.when(t == "2", F.lit("Medium")).otherwise(cased)


def strip_whitespace(column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(column), r"^\s+|\s+$", "")


def clean_priority_notebook(column) -> Column:
    """Notebook rule: strip white space, title-case each word, then ``'2'`` becomes Medium."""
    titled = F.initcap(F.lower(strip_whitespace(column)))
    return F.when(titled == "2", F.lit("Medium")).otherwise(titled)


def empty_to_null(column) -> Column:
    """Empty text becomes NULL; everything else is kept as is."""
    return F.nullif(col_of(column), F.lit(""))


def fold_missing(column, tokens=("", "Unknown"), fill: str | None = None, trim: bool = True) -> Column:
    """Missing-value tokens (after optional trimming) become NULL, or one explicit label."""
    c = col_of(column)
    t = F.trim(c) if trim else c
    missing = t.isin(list(tokens))
    if fill is None:
        return F.when(missing, F.lit(None).cast("string")).otherwise(t)
    return F.when(c.isNull() | missing, F.lit(fill)).otherwise(c)


def null_out_of_range(column, lo, hi, keep_lo: bool = False) -> Column:
    """NULL for values outside ``(lo, hi]`` (or ``[lo, hi]`` with ``keep_lo``); the row is kept."""
    c = col_of(column)
    low_ok = (c >= lo) if keep_lo else (c > lo)
    return F.when(low_ok & (c <= hi), c)


def out_of_range_flag(column, lo, hi, keep_lo: bool = False) -> Column:
    """True when a present value lies outside the range; NULL values are not flagged."""
    c = col_of(column)
    low_bad = (c < lo) if keep_lo else (c <= lo)
    return F.coalesce(low_bad | (c > hi), F.lit(False))


def parse_currency(column, prefix: str = "SAR") -> Column:
    """Budget text such as ``SAR 1,234,000`` to a double; bad text (``TBC``) gives NULL."""
    c = col_of(column)
    cleaned = F.trim(F.regexp_replace(F.regexp_replace(c, prefix, ""), ",", ""))
    return cleaned.try_cast("double")


def nullcheck_table(df):
    """Every string column with empty text turned into NULL; other columns untouched."""
    from pyspark.sql import types as T
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])
