"""Shards of bounded size by extendible hashing.

Rows are placed by a 64-bit hash of their id. All start in one bucket; a bucket over the byte
limit splits on the next bit of the hash, and only that one, until every bucket fits. A shard
is thus a hash prefix: its first bits and their number. Adding rows later splits single
shards and leaves all others as they are.

Buckets are sized from sums by prefix, several bits ahead at a time, so the ids are read once
per eight bits and no row moves until the directory is complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.tables import read, written

SHARD_BYTES = 8 << 20
STEP_BITS = 8
HASH_BITS = 64


def _prefix(hashed: Column, bits: int | Column) -> Column:
    """First ``bits`` (1 to 63) bits of a hash, as a whole number."""
    shift = F.lit(HASH_BITS) - bits
    return F.call_function("shiftrightunsigned", hashed, shift.cast("int"))


def shard_directory(sizes: DataFrame, limit: int) -> list[DataFrame]:
    """The directory for rows of (hash, n_bytes), as one table per eight bits of depth:
    (cell, depth) with ``cell`` the first 8, 16, ... bits of a hash and ``depth`` the bits that
    its shard uses. Cells of buckets that still split are in the next table."""
    levels, open_rows = [], sizes
    for bits in range(STEP_BITS, HASH_BITS, STEP_BITS):
        cells = open_rows.groupBy(_prefix(F.col("hash"), bits).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
        cells = written(cells, "cells")
        # Each cell counts towards the bucket it lies in at every depth of this step.
        depth = F.explode(F.sequence(F.lit(bits - STEP_BITS), F.lit(bits))).alias("depth")
        spread = cells.select("cell", "n_bytes", depth)
        bucket = F.call_function("shiftright", F.col("cell"), (F.lit(bits) - F.col("depth")).cast("int"))
        spread = spread.withColumn("bucket", bucket)
        fits = spread.groupBy("depth", "bucket").agg(F.sum("n_bytes").alias("total")).where(F.col("total") <= limit)
        closed = spread.join(fits, ["depth", "bucket"]).groupBy("cell").agg(F.min("depth").alias("depth"))
        levels.append(written(closed, "directory"))
        over = cells.join(levels[-1], "cell", "left_anti").select("cell")
        if over.isEmpty():
            break
        open_rows = open_rows.withColumn("cell", _prefix(F.col("hash"), bits)).join(over, "cell", "left_semi").drop("cell")
    return levels


def assign_shards(rows: DataFrame, key: Column, n_bytes: Column, limit: int) -> DataFrame:
    """``rows`` with the columns shard_bits (the hash prefix, as text of 0 and 1) and shard_depth.

    Rows whose hash is the same stay together; if they alone exceed ``limit``, their shard does,
    too, at the full depth of 56 bits. A null size counts as 0, and rows with a null key share a hash. One
    shard with an empty prefix holds everything that fits.
    """
    sized = rows.withColumn("_hash", F.xxhash64(key)).withColumn("_size", F.coalesce(n_bytes.cast("long"), F.lit(0)))
    levels = shard_directory(written(sized.select(F.col("_hash").alias("hash"), F.col("_size").alias("n_bytes")), "sizes"), limit)
    depths = []
    for k, level in enumerate(levels):
        name, bits = f"_depth{k}", (k + 1) * STEP_BITS
        sized = sized.withColumn("_cell", _prefix(F.col("_hash"), bits))
        sized = sized.join(level.select(F.col("cell").alias("_cell"), F.col("depth").alias(name)), "_cell", "left").drop("_cell")
        depths.append(F.col(name))
    deepest = len(levels) * STEP_BITS
    depth = reduce(lambda a, b: F.coalesce(a, b), depths, F.lit(None)) if depths else F.lit(0)
    depth = F.coalesce(depth, F.lit(deepest)).cast("int")
    bits = F.substring(F.lpad(F.bin("_hash"), HASH_BITS, "0"), F.lit(1), F.col("shard_depth"))
    return sized.withColumn("shard_depth", depth).withColumn("shard_bits", bits).select(*rows.columns, "shard_bits", "shard_depth")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, such that no shard holds more than 8 MB of text."""
    docs = read(spark, tables_dir, "documents").select("doc_id", F.octet_length("text").alias("n_bytes"))
    return assign_shards(docs, F.col("doc_id"), F.col("n_bytes"), SHARD_BYTES)
