from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from almanac.llm.toxicity import features, fit, score, score_documents, toxicity_scores, train


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null")
    english = spark.read.parquet(f"{tables}/documents.parquet").where("lang = 'en'").select("doc_id")
    scores = toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").join(english, "doc_id")
    rows = scores.select("predicted", "toxic").collect()
    caught = sum(r.predicted for r in rows if r.toxic)
    assert caught >= 0.85 * sum(r.toxic for r in rows)
    assert caught >= 0.95 * sum(r.predicted for r in rows)


def test_held_out_recall_of_other_languages(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null")
    others = spark.read.parquet(f"{tables}/documents.parquet").where("lang in ('de', 'es', 'fr')").select("doc_id")
    rows = toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").join(others, "doc_id").collect()
    caught = sum(r.predicted for r in rows if r.toxic)
    assert caught >= 0.75 * sum(r.toxic for r in rows)
    assert caught >= 0.95 * sum(r.predicted for r in rows)


def test_repetition_is_a_feature():
    # Made-up texts: all have the same words, toxic ones repeat one of them.
    texts = [" ".join(["zorgle"] * (6 if i % 3 == 0 else 2) + ["walk"] * (2 if i % 3 == 0 else 6) + [str(i)]) for i in range(90)]
    model = fit(pa.array(texts), np.array([int(i % 3 == 0) for i in range(90)]))
    twice, often = score(model, pa.array(["zorgle zorgle walk walk", "zorgle zorgle zorgle zorgle zorgle zorgle walk walk"]))
    assert twice < 0.5 < often


def test_training_holds_two_bytes_for_each_feature_of_a_text():
    rng = np.random.default_rng(0)
    texts = [rng.integers(97, 123, 10_000, dtype=np.uint8).tobytes().decode() for _ in range(600)]
    found = sum(len(features(np.frombuffer(t.encode(), np.uint8))) for t in texts[40:])

    def peak(some):
        tracemalloc.start()
        fit(pa.array(some), np.arange(len(some)) % 2, rounds=1, batch=8)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(texts) - peak(texts[:40]) < 3 * found


def test_odd_rows_and_missing_labels(spark):
    # Made-up texts and insults.
    rows = [(i, f"you are a rotten zorgle number {i}" if i % 3 == 0 else f"a pleasant walk number {i}") for i in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(50)] + [(50, None), (51, 7), (999, 1)], "doc_id long, toxic int")
    model = train(docs, labels)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "what a zorgle"), (None, "a walk"), (3, "what a zorgle")], "doc_id long, text string")
    scores = score_documents(odd, model).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    by_id = {r.doc_id: r.score for r in scores}
    assert by_id[3] > 0.5 > by_id[None] and by_id[1] == by_id[2]
    for few in (labels.limit(0), labels.where("toxic = 0")):
        assert score_documents(docs, train(docs, few)).where(F.col("score") < 0.5).count() in (0, 60)
    assert score_documents(docs.limit(0), model).count() == 0
