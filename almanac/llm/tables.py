"""Reading input tables and keeping intermediate ones where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from almanac.session import new_work_folder, remove_work_table
from almanac.sources.tables import table_path

_temporary: list[str] = []


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a tables folder, with the columns it has."""
    return spark.read.parquet(table_path(tables_dir, name))


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` as a Parquet table in a new folder under the shared checkpoint
    folder. It is computed once, survives lost executors, and its size is known
    when later joins are planned."""
    spark = frame.sparkSession
    path = f"{new_work_folder(spark, purpose)}/table"
    _temporary.append(path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`written` makes within, once what they are for is written."""
    before = len(_temporary)
    yield
    while len(_temporary) > before:
        remove_work_table(spark, _temporary.pop())
