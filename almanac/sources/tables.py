"""Named input tables and their schemas.

A tables folder holds one Parquet dataset per table, ``{folder}/{name}.parquet``.
Reading with the declared schema skips schema inference and pins the types
every operator assumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_VALUE = T.DecimalType(15, 4)

SERIES_CATALOG = T.StructType(
    [
        T.StructField("catalog_pos", T.LongType()),
        T.StructField("indicator_symbol", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("indicator_source", T.StringType()),
        T.StructField("indicator_unit", T.StringType()),
        T.StructField("sub_symbol", T.StringType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("landing_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

INDICATORS = T.StructType(
    [
        T.StructField("indicator_id", T.LongType()),
        T.StructField("indicator_symbol", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("indicator_source", T.StringType()),
        T.StructField("indicator_unit", T.StringType()),
    ]
)

OBSERVATIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("indicator_id", T.LongType()),
        T.StructField("value", STORE_VALUE),
    ]
)

STAGED_OBSERVATIONS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]
)

SAVED_CHARTS = T.StructType(
    [
        T.StructField("chart_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("transformation", T.StringType()),
        T.StructField("resample_interval", T.StringType()),
    ]
)

SAVED_CHART_SERIES = T.StructType(
    [
        T.StructField("chart_id", T.LongType()),
        T.StructField("indicator_id", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "series_catalog": SERIES_CATALOG,
    "payloads": PAYLOADS,
    "indicators": INDICATORS,
    "observations": OBSERVATIONS,
    "staged_observations": STAGED_OBSERVATIONS,
    "saved_charts": SAVED_CHARTS,
    "saved_chart_series": SAVED_CHART_SERIES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the schema of table ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])
