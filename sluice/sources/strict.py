"""Loads that refuse bad text: every value must fit its column's type, or nothing is loaded.

All columns are checked in one pass, which also finds an example of what is wrong. The typed table is written in a
second pass, and only if the first one found nothing, so a refused load leaves the earlier table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import parse_day_month_name_timestamp, parse_iso_timestamp


@dataclass
class StrictColumn:
    """How a text column becomes typed: its values where ``checked`` holds must not become NULL."""
    name: str
    typed: Column
    checked: Column


def whole_number(name: str) -> StrictColumn:
    """Decimal digits with an optional sign, spaces around them allowed, within 64 bits."""
    fits = F.col(name).rlike(r"^ *[+-]?[0-9]+ *\z")
    return StrictColumn(name, F.when(fits, F.trim(name).try_cast("bigint")), F.col(name).isNotNull())


def decimal_number(name: str, empty_is_null: bool = False) -> StrictColumn:
    """Digits with an optional sign and an optional fraction, spaces around them allowed."""
    fits = F.col(name).rlike(r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z")
    checked = F.col(name).isNotNull()
    return StrictColumn(name, F.when(fits, F.trim(name).try_cast("double")),
                        checked & (F.col(name) != "") if empty_is_null else checked)


def _existing(parsed: Column, column: Column, length: int) -> Column:
    # A 60th second would be read as the start of the next minute, and a line break at the end would be passed over.
    return F.when((F.length(column) == length) & (F.substring(column, 18, 2) != "60"), parsed)


def iso_time(name: str) -> StrictColumn:
    """An existing time written ``yyyy-MM-dd HH:mm:ss``; empty text means no time."""
    c = F.col(name)
    return StrictColumn(name, _existing(parse_iso_timestamp(name), c, 19), c.isNotNull() & (c != ""))


def mixed_time(name: str) -> StrictColumn:
    """An existing time in either layout of the extract. Text that starts like neither is free text and becomes NULL."""
    c = F.col(name)
    iso, named = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), c.rlike(r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}")
    typed = F.when(iso, _existing(parse_iso_timestamp(name), c, 19)).when(
        named, _existing(parse_day_month_name_timestamp(name), c, 17))
    return StrictColumn(name, typed, F.coalesce(iso | named, F.lit(False)))


def rejected_values(df: DataFrame, columns: Sequence[StrictColumn]) -> DataFrame:
    """Per column: values checked, values that don't fit, the smallest of these, and whether the load is refused."""
    counts = []
    for i, column in enumerate(columns):
        bad = column.checked & column.typed.isNull()
        counts += [F.count_if(column.checked).alias(f"checked_{i}"), F.count_if(bad).alias(f"rejected_{i}"),
                   F.min(F.when(bad, F.col(column.name))).alias(f"first_{i}")]
    rows = [F.struct(F.lit(column.name).alias("column_name"), F.col(f"checked_{i}").alias("checked"),
                     F.col(f"rejected_{i}").alias("rejected"), F.col(f"first_{i}").alias("first_rejected"))
            for i, column in enumerate(columns)]
    refused = F.greatest(*[F.col(f"rejected_{i}") for i in range(len(columns))]) > 0
    return df.agg(*counts).select(F.inline(F.array(*rows)), F.when(refused, "refused").otherwise("loaded").alias("load_status"))


def load_strictly(df: DataFrame, columns: Sequence[StrictColumn], path: str) -> DataFrame:
    """Replace the typed table at ``path`` if every value fits, and return the report of `rejected_values`."""
    checked = rejected_values(df, columns)
    report = df.sparkSession.createDataFrame(checked.collect(), checked.schema)
    if report.filter("load_status = 'refused'").isEmpty():
        typed = {column.name: column.typed for column in columns}
        df.select(*[typed.get(c, F.col(c)).alias(c) for c in df.columns]).write.mode("overwrite").parquet(path)
    return report
