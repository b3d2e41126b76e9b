"""Find catalogued relations by name pattern and union them into one table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.reshape import union_relations


def _like_to_regex(pattern: str) -> re.Pattern:
    """SQL LIKE (``%`` any run, ``_`` any one character), compared case-insensitively."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.compile("^" + "".join(out) + "$", re.IGNORECASE)


def get_relations_by_pattern(spark: SparkSession, table_pattern: str, schema_pattern: str | None = None,
                             exclude: str | None = None) -> list[str]:
    """Names of catalogued tables and views matching a LIKE pattern (case-insensitive), in name order."""
    match = _like_to_regex(table_pattern)
    skip = _like_to_regex(exclude) if exclude else None
    names = []
    dbs = [None]
    if schema_pattern:
        schema_re = _like_to_regex(schema_pattern)
        dbs = [d.name for d in spark.catalog.listDatabases() if schema_re.match(d.name)]
    for db in dbs:
        for t in spark.catalog.listTables(db) if db else spark.catalog.listTables():
            if match.match(t.name) and not (skip and skip.match(t.name)):
                qualified = f"{db}.{t.name}" if db and not t.isTemporary else t.name
                names.append(qualified)
    return sorted(set(names), key=str.lower)


def get_relations_by_prefix(spark: SparkSession, prefix: str, exclude: str | None = None) -> list[str]:
    return get_relations_by_pattern(spark, prefix + "%", exclude=exclude)


def union_relations_by_pattern(spark: SparkSession, table_pattern: str, exclude: str | None = None,
                               source_column_name: str = "_source_relation") -> DataFrame:
    """One scan of every matching relation, unioned over the superset of their columns with a source tag."""
    names = get_relations_by_pattern(spark, table_pattern, exclude=exclude)
    if not names:
        raise ValueError(f"no relation matches {table_pattern!r}")
    return union_relations([(n, spark.table(n)) for n in names], source_column_name=source_column_name)

