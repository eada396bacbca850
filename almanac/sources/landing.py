"""The landing log: every downloaded provider document, append-only.

Rows are ``(landing_key, body, fetched_at)``. A document is identified by its
key and fetch time; landing the same document twice adds nothing, and logged
rows are never rewritten. Readers take the newest document per key.

The log lies in one folder per UTC day of fetching, so landing, nightly loads and
late documents read the days that concern them. Beside the days, ``_newest`` keeps
the newest fetch time of each key, from which freshness is told without the log.

Bodies are large and keys small. The newest document of a key and copies of a
document are therefore found by key, and bodies stay where they are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.session import new_work_folder
from almanac.sources.catalog import routed_catalog
from almanac.sources.tables import PAYLOADS
from almanac.sources.versions import VersionedTable

DOCUMENT_KEY = ["landing_key", "fetched_at"]
# Documents younger than this are reused instead of fetched again.
DEFAULT_TTL_SECONDS = 86_400
# Spark's own size of a part of a file that one task reads.
SPLIT_BYTES = 128 * 2**20

LOGGED = T.StructType([*PAYLOADS.fields, T.StructField("fetch_date", T.DateType())])
NEWEST = T.StructType([f for f in PAYLOADS.fields if f.name in DOCUMENT_KEY])


def without_copies(payloads: DataFrame) -> DataFrame:
    """``payloads`` with each document once.

    Of rows read from files, only keys and row addresses are shuffled, to find the documents that have
    copies. Those few are written down first, so that Spark knows their size and can broadcast them.
    Rows that do not come straight from files have no address and are shuffled whole."""
    if "_metadata#" not in payloads._jdf.queryExecution().analyzed().metadataOutput().toString():
        return payloads.dropDuplicates(DOCUMENT_KEY)
    placed = payloads.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    copied = placed.groupBy(*DOCUMENT_KEY).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows")).where("_rows > 1")
    path = f"{new_work_folder(payloads.sparkSession, 'copies')}/first"
    copied.select(F.col("landing_key").alias("_key"), F.col("fetched_at").alias("_at"), "_first").write.parquet(path)
    first = payloads.sparkSession.read.parquet(path)
    same = F.col("landing_key").eqNullSafe(F.col("_key")) & F.col("fetched_at").eqNullSafe(F.col("_at"))
    return placed.join(first, same, "left").where("_first is null or _first = _place").select(payloads.columns)


def chosen_rows(payloads: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``payloads`` whose values in the columns of ``keys`` are among ``keys``.

    The keys are written down first: Spark then knows their size and can broadcast them, and bodies stay
    where they are read. Rows keep their addresses, by which :func:`without_copies` finds copies."""
    path = f"{new_work_folder(payloads.sparkSession, 'chosen')}/keys"
    keys.distinct().write.parquet(path)
    known = payloads.sparkSession.read.parquet(path)
    known = known.select(*(F.col(c).alias(f"_chosen_{c}") for c in known.columns))
    same = [F.col(c) == F.col(f"_chosen_{c}") for c in keys.columns]
    return payloads.join(known, same, "left_semi")


def distinct_documents(payloads: DataFrame) -> DataFrame:
    """One row per document, in enough parts for every core.

    Documents are few and large, one series' history each. A log of less than one file split per core
    is dealt over the session's shuffle partitions; a larger one is parsed where it is read. A stream is
    returned as it is: landing has already dropped copies."""
    if payloads.isStreaming:
        return payloads
    spark = payloads.sparkSession
    size = int(payloads._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    documents = without_copies(payloads)
    if size >= SPLIT_BYTES * spark.sparkContext.defaultParallelism:
        return documents
    return documents.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *DOCUMENT_KEY)


def latest_documents(payloads: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The newest document per landing key (fetched no later than ``as_of``
    when given): ``landing_key, fetched_at, body``."""
    docs = payloads
    if as_of is not None:
        docs = docs.where(F.col("fetched_at") <= F.lit(as_of))
    newest = docs.groupBy("landing_key").agg(F.max("fetched_at").alias("fetched_at"))
    return without_copies(chosen_rows(docs, newest)).select("landing_key", "fetched_at", "body")


def scan_routed(catalog: DataFrame, payloads: DataFrame, routes: tuple[str, ...]) -> DataFrame:
    """Newest document for every catalog row on one of ``routes`` whose key has
    a document: ``catalog_pos, landing_key, fetched_at, body``."""
    wanted = routed_catalog(catalog).where(F.col("route").isin(list(routes)) & F.col("landing_key").isNotNull())
    keys = wanted.select("landing_key").distinct()
    newest = latest_documents(chosen_rows(payloads, keys))
    return wanted.select("catalog_pos", "landing_key").join(newest, "landing_key", "inner").select(
        "catalog_pos", "landing_key", "fetched_at", "body"
    )


def freshness(
    catalog: DataFrame,
    payloads: DataFrame,
    as_of: dt.datetime,
    ttl_seconds: float = DEFAULT_TTL_SECONDS,
) -> DataFrame:
    """Per catalog row with a landing key: the newest fetch no later than
    ``as_of``, its age in seconds and ``fresh`` (age strictly below the TTL),
    ``stale`` or ``missing``. Of ``payloads`` only key and fetch time are used, so
    :func:`newest_fetches` of a log will do."""
    wanted = routed_catalog(catalog).where(F.col("landing_key").isNotNull())
    newest = (
        payloads.where(F.col("fetched_at") <= F.lit(as_of))
        .join(wanted.select("landing_key").distinct(), "landing_key", "left_semi")
        .groupBy("landing_key")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("fetched_at")) / F.lit(1e6)
    return (
        wanted.select("catalog_pos", "landing_key")
        .join(newest, "landing_key", "left")
        .select(
            "catalog_pos",
            "landing_key",
            "fetched_at",
            age.alias("age_seconds"),
            F.when(F.col("fetched_at").isNull(), F.lit("missing"))
            .when(age < F.lit(float(ttl_seconds)), F.lit("fresh"))
            .otherwise(F.lit("stale"))
            .alias("freshness"),
        )
    )


def fetch_day(time: Column) -> Column:
    """The UTC day of ``time``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def _newest_table(spark: SparkSession, log_path: str) -> VersionedTable:
    return VersionedTable(spark, f"{log_path}/_newest", NEWEST, ["landing_key"])


def land(spark: SparkSession, fetched: DataFrame, log_path: str) -> None:
    """Append fetched documents whose (key, fetch time) the log at ``log_path`` has not seen; the log is
    created when absent. Only the days being landed are read.

    ``_newest`` follows once the documents are logged. It looks at all of ``fetched``, so landing
    the same files again after a crash in between puts it right."""
    fetched = fetched.select(PAYLOADS.names).withColumn("fetch_date", fetch_day(F.col("fetched_at")))
    new = without_copies(fetched)
    try:
        log = spark.read.schema(LOGGED).parquet(log_path)
    except AnalysisException as exc:  # the log does not exist yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    else:
        days = [row.fetch_date for row in fetched.select("fetch_date").distinct().collect()]
        seen = log.where(F.col("fetch_date").isin(days)).select(*DOCUMENT_KEY)
        new = new.join(seen, DOCUMENT_KEY, "left_anti").select(LOGGED.names)
    # Days of any size: Spark joins small parts of a day into one file and splits large ones.
    new.hint("rebalance", F.col("fetch_date")).write.partitionBy("fetch_date").mode("append").parquet(log_path)

    table = _newest_table(spark, log_path)
    if table.needs_compaction():
        table.replace(table.read())
    known = table.read().select("landing_key", F.col("fetched_at").alias("_known"))
    latest = fetched.groupBy("landing_key").agg(F.max("fetched_at").alias("fetched_at")).join(known, "landing_key", "left")
    table.change(latest.where("_known is null or fetched_at > _known"))


def read_log(spark: SparkSession, log_path: str, since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Logged documents, of those fetched from ``since`` to ``until`` when given. Other days are not read."""
    log = spark.read.schema(LOGGED).parquet(log_path)
    if since is not None:
        log = log.where((F.col("fetch_date") >= fetch_day(F.lit(since))) & (F.col("fetched_at") >= F.lit(since)))
    if until is not None:
        log = log.where((F.col("fetch_date") <= fetch_day(F.lit(until))) & (F.col("fetched_at") <= F.lit(until)))
    return log.select(PAYLOADS.names)


def newest_fetches(spark: SparkSession, log_path: str, as_of: dt.datetime) -> DataFrame:
    """Per key the newest fetch time no later than ``as_of``: ``landing_key, fetched_at``.

    Taken from ``_newest``. The log is only read, up to ``as_of``, for keys fetched again since."""
    newest = _newest_table(spark, log_path).read()
    since = newest.where(F.col("fetched_at") > F.lit(as_of)).select("landing_key")
    known = newest.where(F.col("fetched_at") <= F.lit(as_of))
    if since.isEmpty():
        return known
    earlier = read_log(spark, log_path, until=as_of).join(since, "landing_key", "left_semi")
    return known.unionByName(earlier.groupBy("landing_key").agg(F.max("fetched_at").alias("fetched_at")))
