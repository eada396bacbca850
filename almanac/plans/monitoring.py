"""Watching the nightly loads: what provider documents look like, which series have been failing,
and which documents to fetch next."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators import dimension, staging
from almanac.operators.documents import ALPHA_VANTAGE_PREFIX, DOCUMENT_KEY, document_verdicts, parse_documents
from almanac.operators.ordering import with_global_position
from almanac.plans.ingest import AS_OF, reject_reason
from almanac.session import new_work_folder
from almanac.sources.catalog import routed_catalog
from almanac.sources.landing import DEFAULT_TTL_SECONDS, chosen_rows, distinct_documents, freshness
from almanac.sources.tables import empty_table, read_table

# Calls a day that the commodity provider allows.
DAILY_CALLS = 25
FIRST_NIGHT = dt.datetime(2026, 10, 2, tzinfo=dt.timezone.utc)


_JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", float: "number"}


def _no_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _count_values(body: str | None) -> list[tuple[str, str, int]]:
    """(path, JSON type, number) of the values in a document; none if it is not valid JSON."""
    try:
        level = {"$": [json.loads(body or "", parse_int=float, parse_constant=_no_json)]}
    except (ValueError, RecursionError):
        return []
    found: Counter = Counter()
    while level:
        below = defaultdict(list)
        for path, values in level.items():
            for kind, number in Counter(map(type, values)).items():
                found[path, _JSON_TYPES[kind]] += number
            for value in values:
                if type(value) is dict:
                    for name, inner in value.items():
                        below[f"{path}.{name}"].append(inner)
                elif type(value) is list and value:
                    below[f"{path}[]"] += value
        level = below
    # A name may hold half of a surrogate pair, which has no UTF-8.
    return [(path.encode("utf-8", "replace").decode(), kind, number) for (path, kind), number in found.items()]


def fields_of_documents(payloads: DataFrame) -> DataFrame:
    """Per provider, path and JSON type: in how many documents such values occur, how often, and when the
    first and the last of these documents were fetched.

    ``$`` is the whole document, ``.name`` a field and ``[]`` any element of an array. Each document is opened
    where it is read and gives one row per path and type, so its values are neither shuffled nor written.
    Bodies that are not JSON are left out. Of a name repeated in one object the last value counts."""
    count = F.udf(_count_values, "array<struct<path: string, json_type: string, occurrences: long>>", useArrow=False)
    counted = distinct_documents(payloads).select("landing_key", "fetched_at", count("body").alias("_values"))
    return counted.select("landing_key", "fetched_at", F.inline("_values")).groupBy(
        F.substring_index("landing_key", "/", 1).alias("provider"), "path", "json_type"
    ).agg(
        F.count("*").alias("documents"),
        F.sum("occurrences").alias("occurrences"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def nightly_outcomes(
    catalog: DataFrame, payloads: DataFrame, indicators: DataFrame, first: dt.datetime, last: dt.datetime, ttl_seconds: float = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """What an ingest every 24 hours from ``first`` to ``last`` would say of every catalog row:
    ``catalog_pos, indicator_name, run, loaded, reason``.

    All runs use the catalog and the dimension as they are now. A document counts for the runs within its
    time to live, so only documents that some run would choose are parsed, each once."""
    runs = F.sequence(F.lit(first), F.lit(last), F.expr("interval 24 hours"))
    ends = F.col("fetched_at") + F.make_dt_interval(secs=F.lit(float(ttl_seconds)))
    alive = F.filter(runs, lambda run: (run >= F.col("fetched_at")) & (run < ends))
    routed = routed_catalog(catalog).select("catalog_pos", "indicator_name", "route", "landing_key")
    wanted = payloads.join(routed.select("landing_key").distinct(), "landing_key", "left_semi")
    chosen = wanted.select(*DOCUMENT_KEY, F.explode(alive).alias("run")).groupBy("landing_key", "run").agg(F.max("fetched_at").alias("fetched_at"))
    documents = chosen_rows(payloads, chosen.select(*DOCUMENT_KEY))
    verdicts = parse_documents(documents).select(
        *DOCUMENT_KEY, F.col("reason").alias("doc_reason"), F.exists("numbers", lambda x: x.isNotNull()).alias("_has_values")
    )
    names = staging.name_matches(dimension.upsert_indicators(catalog, indicators, empty_table(catalog.sparkSession, "observations")))
    joined = (
        routed.withColumn("run", F.explode(runs))
        .join(chosen.join(verdicts, DOCUMENT_KEY, "left"), ["landing_key", "run"], "left")
        .join(names, "indicator_name", "left")
    )
    reason = reject_reason()
    return joined.select("catalog_pos", "indicator_name", "run", (reason.isNull() & F.col("_has_values")).alias("loaded"), reason.alias("reason"))


def outages(nights: DataFrame) -> DataFrame:
    """Stretches of consecutive runs that reject one catalog row for the same reason, from :func:`nightly_outcomes`."""
    rows = Window.partitionBy("catalog_pos").orderBy("run")
    starts = F.when(F.col("reason").eqNullSafe(F.lag("reason").over(rows)), 0).otherwise(1)
    marked = nights.select(
        "*", starts.alias("_starts"), F.max(F.when(F.col("loaded"), F.col("run"))).over(rows).alias("_loaded")
    ).withColumn("_stretch", F.sum("_starts").over(rows))
    return (
        marked.where("reason is not null")
        .groupBy("catalog_pos", "indicator_name", "reason", "_stretch")
        .agg(
            F.min("run").cast("date").alias("first_run"),
            F.max("run").cast("date").alias("last_run"),
            F.count("*").alias("runs"),
            F.max("_loaded").cast("date").alias("last_loaded"),
        )
        .drop("_stretch")
    )


def provider_calls(
    catalog: DataFrame, payloads: DataFrame, as_of: dt.datetime, ttl_seconds: float = DEFAULT_TTL_SECONDS, daily_calls: int = DAILY_CALLS
) -> DataFrame:
    """Documents to fetch: ``landing_key, reason, last_accepted, call_date``.

    A key is called when its document is ``missing``, ``rejected`` or ``stale``. Commodity documents are called
    ``daily_calls`` a day, those without an accepted document first and then the oldest; all others at once.
    The newest document of each key is parsed. Older ones are parsed only where the newest is rejected."""
    spark = payloads.sparkSession
    keys = freshness(catalog, payloads, as_of, ttl_seconds).groupBy("landing_key", "freshness").agg(F.min("catalog_pos").alias("catalog_pos"))
    past = chosen_rows(payloads.where(F.col("fetched_at") <= F.lit(as_of)), keys.select("landing_key"))
    last = past.groupBy("landing_key").agg(F.max("fetched_at").alias("fetched_at"))
    path = f"{new_work_folder(spark, 'calls')}/newest"
    document_verdicts(chosen_rows(past, last)).select(*DOCUMENT_KEY, F.col("reason").alias("_rejected")).write.parquet(path)
    newest = spark.read.parquet(path)
    older = document_verdicts(chosen_rows(past, newest.where("_rejected is not null").select("landing_key")))
    accepted = newest.where("_rejected is null").select(*DOCUMENT_KEY).unionByName(older.where("reason is null").select(*DOCUMENT_KEY))
    last_accepted = accepted.groupBy("landing_key").agg(F.max("fetched_at").alias("last_accepted"))
    reason = (
        F.when(F.col("freshness") == "missing", F.lit("missing"))
        .when(F.col("_rejected").isNotNull(), F.lit("rejected"))
        .when(F.col("freshness") == "stale", F.lit("stale"))
    )
    calls = keys.join(newest.drop("fetched_at"), "landing_key", "left").join(last_accepted, "landing_key", "left").withColumn("reason", reason)
    metered = F.col("landing_key").startswith(ALPHA_VANTAGE_PREFIX)
    order = [metered.desc(), F.col("last_accepted").asc_nulls_first(), F.col("catalog_pos")]
    placed = with_global_position(calls.where("reason is not null"), order, "_place")
    day = F.when(metered, F.floor((F.col("_place") - 1) / daily_calls)).otherwise(0).cast("int")
    return placed.select("landing_key", "reason", "last_accepted", F.date_add(F.lit(as_of).cast("date"), day).alias("call_date"))


def document_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types that the landed documents carry, to notice a changed format."""
    return fields_of_documents(read_table(spark, tables_dir, "payloads"))


def ingest_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of nights that rejected a series, with the reason and the last night that loaded it."""
    tables = (read_table(spark, tables_dir, name) for name in ("series_catalog", "payloads", "indicators"))
    return outages(nightly_outcomes(*tables, FIRST_NIGHT, AS_OF))


def plan_provider_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to fetch next, and on which day the provider's quota allows it."""
    return provider_calls(read_table(spark, tables_dir, "series_catalog"), read_table(spark, tables_dir, "payloads"), AS_OF)
