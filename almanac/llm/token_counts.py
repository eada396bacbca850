"""Exact token totals for every context limit, from one histogram of document lengths.

Documents are encoded once and counted by length. Sums over the histogram from its end answer
what a context limit of any length keeps and cuts, and sums from its start give quantiles.
The sums go over blocks of lengths first, so that no task orders the whole histogram.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.tables import read, written

BLOCK = 4096
#: How the byte-level vocabulary splits text before merging bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens), one row for each row of ``docs``; null and empty texts have 0 tokens.
    ``vocabulary`` is a file of byte-pair ranks that every executor can read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary)
        for batch in batches:
            sizes = [len(encoding.encode_ordinary(text.as_py() or "")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def length_report(lengths: DataFrame) -> DataFrame:
    """One row per distinct length in ``lengths`` (n_tokens), taken as a context limit:

    n_docs of that length, docs_within it and docs_over it, quantile (the share of documents
    within it), tokens_within (if longer documents are dropped), tokens_truncated (if they are cut to it),
    and tokens_cut (what cutting loses). Limits between two lengths follow from the row below:
    tokens_truncated grows by docs_over for each further token. Null lengths are left out.
    """
    counts = lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    counts = written(counts.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "lengths")
    tokens = F.col("n_tokens") * F.col("n_docs")
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "dt"),
        *(F.sum(c).over(every).alias(f"{c}_all") for c in "dt"),
    )
    up_to = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    sums = counts.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        (F.col("d_before") + F.sum("n_docs").over(up_to)).alias("docs_within"),
        (F.col("t_before") + F.sum(tokens).over(up_to)).alias("tokens_within"),
        "d_all",
        "t_all",
    )
    over = F.col("d_all") - F.col("docs_within")
    truncated = F.col("tokens_within") + F.col("n_tokens") * over
    return sums.select(
        "n_tokens",
        "n_docs",
        "docs_within",
        over.alias("docs_over"),
        (F.col("docs_within") / F.col("d_all")).alias("quantile"),
        "tokens_within",
        truncated.alias("tokens_truncated"),
        (F.col("t_all") - truncated).alias("tokens_cut"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return length_report(token_lengths(read(spark, tables_dir, "documents"), vocabulary))
