"""Session settings the jobs rely on, and the folder where jobs write.

Every job is a lazy DataFrame plan, but a few settings change results:
timestamps are interpreted in UTC, and ANSI mode makes bad casts fail loudly,
which is why parsing goes through ``try_cast``/``try_to_date`` explicitly.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings applied to every session built here.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rewriting only the store buckets a load touched.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A map built from pairs that repeat a key keeps the last one.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # So does a parsed JSON object.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_CONF` to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "almanac",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage and is required. In
    local mode, when it is unset, a fresh folder under the system temporary
    directory is created and registered, which is what tests rely on.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so jobs "
            "can write intermediate tables that survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="almanac-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def remove_work_table(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that this run wrote in its own work folder."""
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    table.getFileSystem(spark._jsc.hadoopConfiguration()).delete(table, True)


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a new, unique folder under the checkpoint root for one job run.
    The first write to it makes the folder, on whatever file system it is."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
