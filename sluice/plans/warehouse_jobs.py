"""Warehouse jobs over a folder of landed tables: each takes ``(spark, source_dir)``.

Jobs that publish a table write it to the shared output folder (replacing
the previous version) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import warehouse as wh
from sluice.plans.context import RequestWarehouse


def build_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned requests, one row per request_id; written as the staging table."""
    w = RequestWarehouse(spark, source_dir)
    return w.publish(w.staged, "staging", "stg_service_requests")


def build_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged requests with their dimensions and derived calendar and SLA columns."""
    return RequestWarehouse(spark, source_dir).enriched


def publish_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The request fact, written partitioned by submission month so month filters prune files."""
    w = RequestWarehouse(spark, source_dir)
    return w.publish(w.fact, "marts", "fct_service_requests", partition_by=["submitted_month_start"])


def build_dim_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """The service dimension from the current catalogue."""
    return wh.dim_service(RequestWarehouse(spark, source_dir).services)


def build_sla_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """SLA performance per service and month; written as a mart table."""
    w = RequestWarehouse(spark, source_dir)
    return w.publish(w.sla_mart, "marts", "mart_sla_performance")


def build_backlog_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department backlog per month on a dense month grid; written as a mart table."""
    w = RequestWarehouse(spark, source_dir)
    return w.publish(w.backlog_mart, "marts", "mart_department_backlog")


def build_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model-ready features, one row per request; written as the feature table."""
    return RequestWarehouse(spark, source_dir).published_features
