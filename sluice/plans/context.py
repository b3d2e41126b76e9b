"""One warehouse over one folder of landed tables.

``RequestWarehouse`` reads each landed table with its declared schema and
builds the warehouse layers lazily. ``publish`` writes a layer as Parquet to
the shared output folder and returns a DataFrame that reads it back, which
both materializes the table for its consumers and cuts the lineage, so a lost
executor never forces a recompute from the raw extract.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import warehouse as wh
from sluice.session import table_path
from sluice.sources.tables import read_table


class RequestWarehouse:
    def __init__(self, spark: SparkSession, source_dir: str, area: str = ""):
        """``area`` keeps the tables of a separate build apart from those of other jobs over the same source."""
        self.spark = spark
        self.source_dir = source_dir
        self.area = area

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def path(self, layer: str, name: str) -> str:
        return table_path(self.spark, self.source_dir, f"{self.area}/{layer}".lstrip("/"), name)

    def publish(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table ``layer/name`` with ``df`` and return a reader of the written table."""
        path = self.path(layer, name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        if partition_by:
            # Partition columns come back last; restore the model's column order.
            out = out.select(*df.columns)
        return out

    @cached_property
    def raw_requests(self) -> DataFrame:
        return self.table("service_requests")

    @cached_property
    def services(self) -> DataFrame:
        return self.table("services")

    @cached_property
    def channels(self) -> DataFrame:
        return self.table("channels")

    @cached_property
    def districts(self) -> DataFrame:
        return self.table("districts")

    @cached_property
    def departments(self) -> DataFrame:
        return self.table("departments")

    @cached_property
    def staged(self) -> DataFrame:
        return wh.stage_requests(self.raw_requests)

    @cached_property
    def enriched(self) -> DataFrame:
        return wh.enrich_requests(self.staged, self.services, self.channels, self.districts,
                                  self.departments)

    @cached_property
    def fact(self) -> DataFrame:
        return wh.fact_service_requests(self.enriched)

    @cached_property
    def features(self) -> DataFrame:
        return wh.ml_request_features(self.enriched)

    @cached_property
    def sla_mart(self) -> DataFrame:
        return wh.sla_performance_mart(self.enriched)

    @cached_property
    def backlog_mart(self) -> DataFrame:
        return wh.department_backlog_mart(self.enriched, self.departments)

    @cached_property
    def published_features(self) -> DataFrame:
        """The feature table written once and read back; model fits reuse it without recomputing staging.

        Every run has its own folder, so jobs side by side never replace each other's input.
        """
        return self.publish(self.features, f"runs/{uuid.uuid4().hex}", "ml_request_features")

    @cached_property
    def published_enriched(self) -> DataFrame:
        """The enriched requests written once and read back, for jobs that scan them many times."""
        return self.publish(self.enriched, "intermediate", "int_requests_enriched")
