"""Jobs over staged load batches and the series dimension. Each takes
``(spark, tables_dir)``; jobs that write work on a fresh copy of the store in
the session's checkpoint folder and return the table as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import dimension, staging
from almanac.session import new_work_folder
from almanac.sources.store import SeriesStore
from almanac.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def apply_staged(store: SeriesStore, staged: DataFrame) -> None:
    """Merge staged batches into the store, all or nothing per (batch, name):
    batches apply in order of (loaded_at, batch_id), so per (id, date) the
    latest accepted batch wins; rejected groups change nothing."""
    rows = staging.accepted_rows(staged, store.indicators())
    store.merge_observations(staging.latest_per_key(rows))


def dedupe_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staged row per batch, series and date: the last one written."""
    return staging.dedupe_last_wins(read_table(spark, tables_dir, "staged_observations"))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rules checked per staged batch and series."""
    return staging.constraint_report(read_table(spark, tables_dir, "staged_observations"))


def quantize_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged values as the store keeps them, with overflow flags."""
    return staging.quantized(read_table(spark, tables_dir, "staged_observations"))


def resolve_indicator_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored series ids for staged series names, flagging unknown and ambiguous names."""
    return staging.resolve_names(
        read_table(spark, tables_dir, "staged_observations"), read_table(spark, tables_dir, "indicators")
    )


def assign_indicator_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ids for catalog series not stored yet, in catalog order."""
    return dimension.new_series_ids(*_tables(spark, tables_dir, "series_catalog", "indicators", "observations"))


def staged_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged batch and series: applied or rejected, why, and dates written."""
    return staging.load_report(
        read_table(spark, tables_dir, "staged_observations"), read_table(spark, tables_dir, "indicators")
    )


def catalog_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series names that would be ambiguous after merging the catalog."""
    return dimension.name_conflicts(*_tables(spark, tables_dir, "series_catalog", "indicators", "observations"))


def upsert_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after merging the catalog, written to a store copy."""
    store = SeriesStore(spark, new_work_folder(spark, "store")).create()
    catalog, indicators, observations = _tables(spark, tables_dir, "series_catalog", "indicators", "observations")
    store.replace_indicators(indicators)
    store.replace_indicators(dimension.upsert_indicators(catalog, store.indicators(), observations))
    return store.indicators()


def upsert_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations after merging every staged batch, written to a store copy."""
    store = SeriesStore(spark, new_work_folder(spark, "store")).create()
    store.replace_indicators(read_table(spark, tables_dir, "indicators"))
    store.load_observations(read_table(spark, tables_dir, "observations"))
    apply_staged(store, read_table(spark, tables_dir, "staged_observations"))
    return store.observations()
