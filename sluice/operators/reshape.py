"""Reshaping: pivot with zero-filled cells, unpivot that keeps NULLs, and unions of differently shaped tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import slugify_text


def pivot(df: DataFrame, keys: Sequence[str], column: str, values: Sequence, agg: str = "count",
          then_value: Column | None = None, else_value: Column | None = None,
          alias: Callable[[object], str] = lambda v: slugify_text(str(v)),
          prefix: str = "", suffix: str = "") -> DataFrame:
    """One aggregate per listed value in a single pass: ``agg(case when column = value then then else else)``.

    With the default count-style aggregate an absent cell is 0, never NULL
    (unlike Spark's native pivot). Output columns are named by ``alias(value)``.
    """
    then_value = F.lit(1) if then_value is None else then_value
    else_value = F.lit(0) if else_value is None else else_value
    fn = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg}[agg]
    aggs = [fn(F.when(F.col(column) == F.lit(v), then_value).otherwise(else_value))
            .alias(f"{prefix}{alias(v)}{suffix}") for v in values]
    out = df.groupBy(*keys).agg(*aggs)
    if agg == "count":
        out = out.select(*keys, *[F.coalesce(F.col(f"{prefix}{alias(v)}{suffix}"), F.lit(0)).cast("long")
                                  .alias(f"{prefix}{alias(v)}{suffix}") for v in values])
    return out


def unpivot(df: DataFrame, exclude: Sequence[str], remove: Sequence[str] = (), field_name: str = "field_name",
            value_name: str = "value", cast_to: str = "string") -> DataFrame:
    """Wide to long: ``exclude`` columns stay as identifiers, ``remove`` are dropped, the rest become rows.

    Every value is cast to ``cast_to`` (booleans become text) and NULLs are kept.
    """
    cols = [c for c in df.columns if c not in set(exclude) and c not in set(remove)]
    src = df.select(*exclude, *[F.col(c).cast(cast_to).alias(c) for c in cols])
    return src.unpivot(list(exclude), cols, field_name, value_name)


def union_relations(relations: Sequence[tuple[str, DataFrame]], column_override: dict[str, str] | None = None,
                    include: Sequence[str] | None = None, exclude: Sequence[str] | None = None,
                    source_column_name: str | None = "_source_relation",
                    where: Column | None = None) -> DataFrame:
    """UNION ALL of named relations over the superset of their columns.

    Columns keep the first relation's order, with columns first met later
    appended; a relation lacking a column gives NULL there. A column takes the
    type it had where first seen unless ``column_override`` names another.
    ``include`` and ``exclude`` cannot be combined. Each row is tagged with its
    relation's name.
    """
    if include and exclude:
        raise ValueError("include and exclude cannot both be given")
    if not relations:
        raise ValueError("no relations to union")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for _, df in relations:
        for f in df.schema.fields:
            key = f.name.lower()
            if key not in types:
                order.append(f.name)
                types[key] = f.dataType
    if include:
        wanted = {c.lower() for c in include}
        order = [c for c in order if c.lower() in wanted]
    if exclude:
        dropped = {c.lower() for c in exclude}
        order = [c for c in order if c.lower() not in dropped]
    out = None
    for name, df in relations:
        present = {c.lower(): c for c in df.columns}
        cols = []
        for c in order:
            target = override.get(c.lower()) or types[c.lower()]
            src = F.col(present[c.lower()]) if c.lower() in present else F.lit(None)
            cols.append(src.cast(target).alias(c))
        if source_column_name:
            cols.append(F.lit(name).alias(source_column_name))
        part = df.select(*cols)
        if where is not None:
            part = part.filter(where)
        out = part if out is None else out.unionByName(part)
    return out
