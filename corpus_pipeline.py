"""A filtering pipeline over the documents table, ending in token ids.

Each stage reads what the one before kept, written as Parquet in between. All but the last
return the columns of documents. They decide by row: rows without a doc_id are held to the same
rules, and of rows that repeat a doc_id and its text, one stays. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.bpe import encode_documents, word_tokenizer
from almanac.llm.decontamination import benchmark_matches
from almanac.llm.line_dedup import repeated_lines, without_lines
from almanac.llm.shingle_join import similar_document_groups
from almanac.llm.tables import read, temporary_tables, written
from almanac.session import new_work_folder
from almanac.llm.toxicity import TOXIC_FROM, score_documents, train

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
GIVEN = "_given_doc_id"


def by_row(docs: DataFrame, *, in_order: bool = False) -> DataFrame:
    """``docs`` with a doc_id for each row, and the one it had in another column. Where each row has
    one of its own, it is kept. Otherwise rows are numbered; with ``in_order`` the numbers rise with
    doc_id, and rows without one come last."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(GIVEN, F.col("doc_id"))
    if in_order:
        order = [F.asc_nulls_last("doc_id"), F.xxhash64("text").asc()]
        docs = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = docs.withColumnRenamed("doc_id", GIVEN).withColumn("doc_id", F.monotonically_increasing_id())
    return written(numbered, "rows")  # a task that runs again must not number its rows anew


def as_given(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows from ``by_row`` with the doc_id they had."""
    return rows.drop("doc_id").withColumnRenamed(GIVEN, "doc_id").select(columns)


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` but for those with a doc_id in ``ids``. These are written first, so that Spark knows
    their size: if they are few, the texts need no shuffle."""
    return rows.join(written(ids.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity classifier does not reject."""
    model = train(docs, read(spark, sf_dir, "labels"))
    rows = by_row(docs)
    toxic = score_documents(rows, model).where(F.col("score") >= TOXIC_FROM)
    return as_given(without(rows, toxic), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of repeated lines; documents left without text go."""
    rows = by_row(docs, in_order=True)
    return as_given(without_lines(rows, repeated_lines(rows)), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, with the smallest doc_id there is."""
    rows = by_row(docs, in_order=True)
    copies = similar_document_groups(rows).where("component_id < doc_id")
    return as_given(without(rows, copies), docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    rows = by_row(docs)
    found = benchmark_matches(rows, read(spark, sf_dir, "benchmark"))
    return as_given(without(rows, found), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, 32-bit little-endian, with their number."""
    encoded = encode_documents(docs, word_tokenizer())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{new_work_folder(spark, name.lower().replace(' ', '-'))}/documents"
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
