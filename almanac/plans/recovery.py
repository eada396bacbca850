"""Putting stored observations right: a selective backfill of one date range, and a complete
recovery from landed documents and staged batches together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import dimension, staging
from almanac.operators.documents import DOCUMENT_KEY, clean_records, document_verdicts
from almanac.plans.ingest import load_targets, replay_landing
from almanac.session import new_work_folder
from almanac.sources.store import SeriesStore
from almanac.sources.tables import read_table

BACKFILL_START = dt.date(2020, 1, 1)
BACKFILL_END = dt.date(2025, 12, 31)


def newest_accepted(payloads: DataFrame, targets: DataFrame) -> DataFrame:
    """Per series the newest accepted document that feeds it, of any age:
    ``indicator_id, landing_key, fetched_at``. A later catalog row breaks ties."""
    docs = payloads.join(targets.select("landing_key").distinct(), "landing_key", "left_semi")
    accepted = document_verdicts(docs).where("reason is null").select(*DOCUMENT_KEY)
    last = F.max(F.struct("fetched_at", "catalog_pos", "landing_key")).alias("last")
    return accepted.join(targets, "landing_key").groupBy("indicator_id").agg(last).select(
        "indicator_id", "last.landing_key", "last.fetched_at"
    )


def backfill(store: SeriesStore, catalog: DataFrame, payloads: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Bring stored values from ``start`` to ``end``, both included, in line with each series'
    newest accepted document, and return every difference found: ``indicator_name, date,
    action, old_value, new_value``.

    ``insert`` and ``update`` are written. ``only_stored`` dates, which the document lacks,
    stay. Series without an accepted document and dates outside the range are not touched."""
    spark = store.spark
    work = new_work_folder(spark, "backfill")
    store.replace_indicators(dimension.upsert_indicators(catalog, store.indicators(), store.observations()))
    newest_accepted(payloads, load_targets(catalog, store.indicators())).write.parquet(f"{work}/chosen")
    chosen = spark.read.parquet(f"{work}/chosen")

    docs = payloads.join(chosen.select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY, "left_semi")
    in_range = F.col("date").between(F.lit(start), F.lit(end))
    new = clean_records(docs).where(in_range).join(chosen, DOCUMENT_KEY).select(
        "indicator_id", "date", F.col("value").alias("new_value"), F.col("fetched_at").alias("source_fetched_at")
    )
    old = (
        store.stored_observations()
        .where(in_range)
        .join(chosen, "indicator_id", "left_semi")
        .select("indicator_id", "date", F.col("value").alias("old_value"))
    )
    action = F.when(F.col("old_value").isNull(), "insert").when(F.col("new_value").isNull(), "only_stored").otherwise("update")
    differing = new.join(old, ["indicator_id", "date"], "full").where("not (old_value <=> new_value)")
    differing.withColumn("action", action).write.parquet(f"{work}/differences")
    differences = spark.read.parquet(f"{work}/differences")
    updates = differences.where("action != 'only_stored'").withColumnRenamed("new_value", "value")
    store.merge_observations(updates.select("date", "indicator_id", "value", "source_fetched_at"))
    names = store.indicators().select("indicator_id", "indicator_name")
    return differences.join(names, "indicator_id").select("indicator_name", "date", "action", "old_value", "new_value")


def replay_all_loads(catalog: DataFrame, payloads: DataFrame, staged: DataFrame, indicators_after: DataFrame) -> DataFrame:
    """Observations as landed documents and staged batches leave them when applied in order of
    time: ``date, indicator_id, value, origin, loaded_at``, with the load that wrote each value.
    At equal times batches come after documents."""
    landed = replay_landing(catalog, payloads, indicators_after).select(
        "indicator_id", "date", F.col("value").alias("_landed"), F.col("source_fetched_at").alias("_fetched_at")
    )
    batches = staging.latest_per_key(staging.accepted_rows(staged, indicators_after))
    both = batches.join(landed, ["indicator_id", "date"], "full")
    from_batch = F.col("_fetched_at").isNull() | F.coalesce(F.col("loaded_at") >= F.col("_fetched_at"), F.lit(False))
    return both.select(
        "date",
        "indicator_id",
        F.when(from_batch, F.col("value")).otherwise(F.col("_landed")).alias("value"),
        F.when(from_batch, "batch").otherwise("payload").alias("origin"),
        F.when(from_batch, F.col("loaded_at")).otherwise(F.col("_fetched_at")).alias("loaded_at"),
    )


def recover_store(store: SeriesStore, catalog: DataFrame, payloads: DataFrame, staged: DataFrame) -> DataFrame:
    """Replace the store's observations by a replay of all loads, and return them by series
    name with the load behind each value. Every value keeps its load's time, so a later
    refresh with an older document does not replace it."""
    store.replace_indicators(dimension.upsert_indicators(catalog, store.indicators(), store.observations()))
    path = f"{new_work_folder(store.spark, 'recovery')}/replayed"
    replay_all_loads(catalog, payloads, staged, store.indicators()).write.parquet(path)
    replayed = store.spark.read.parquet(path)
    store.load_observations(replayed.withColumnRenamed("loaded_at", "source_fetched_at"))
    names = store.indicators().select("indicator_id", "indicator_name")
    return replayed.join(names, "indicator_id").select("date", "indicator_name", "value", "origin", "loaded_at")


def backfill_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill 2020 to 2025 in a copy of the stored tables; returns every difference found."""
    store = SeriesStore(spark, new_work_folder(spark, "store")).create()
    store.replace_indicators(read_table(spark, tables_dir, "indicators"))
    store.load_observations(read_table(spark, tables_dir, "observations"))
    catalog, payloads = (read_table(spark, tables_dir, name) for name in ("series_catalog", "payloads"))
    return backfill(store, catalog, payloads, BACKFILL_START, BACKFILL_END)


def recover_store_from_all_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations recovered from landed documents and staged batches, with the load behind each value."""
    store = SeriesStore(spark, new_work_folder(spark, "store")).create()
    store.replace_indicators(read_table(spark, tables_dir, "indicators"))
    return recover_store(store, *(read_table(spark, tables_dir, name) for name in ("series_catalog", "payloads", "staged_observations")))
