"""Declared schemas of the landed tables and a reader that never infers types.

The request extract lands exactly as the intake systems wrote it: twelve text
columns plus the load time. Reference data lands typed. Reading with these
schemas keeps a changed upstream file from silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve source columns of the request extract, in landing order.
RAW_REQUEST_COLUMNS = [
    "request_id", "submitted_at", "service_id", "channel_id", "district_id",
    "department_id", "priority", "status", "resolved_at", "resolution_hours",
    "satisfaction_score", "citizen_age_band",
]

SCHEMAS: dict[str, T.StructType] = {
    "service_requests": T.StructType(
        [T.StructField(c, T.StringType()) for c in RAW_REQUEST_COLUMNS]
        + [T.StructField("extracted_at", T.TimestampNTZType())]
    ),
    "services": T.StructType([
        T.StructField("service_id", T.LongType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("target_resolution_hours", T.IntegerType()),
    ]),
    "service_catalog_extracts": T.StructType([
        T.StructField("extract_date", T.DateType()),
        T.StructField("service_id", T.LongType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("target_resolution_hours", T.IntegerType()),
    ]),
    "channels": T.StructType([
        T.StructField("channel_id", T.LongType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("is_digital", T.BooleanType()),
    ]),
    "districts": T.StructType([
        T.StructField("district_id", T.LongType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("population", T.LongType()),
    ]),
    "departments": T.StructType([
        T.StructField("department_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
    ]),
    "budget_sheet_rows": T.StructType([
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]),
    "holiday_payloads": T.StructType([
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("origin", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "retail_transactions": T.StructType([
        T.StructField("basket_id", T.LongType()),
        T.StructField("item", T.StringType()),
    ]),
    "pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]),
}


def table_location(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema.

    A missing table is an error (Spark raises on a path that does not exist),
    never an empty result.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_location(source_dir, name))
