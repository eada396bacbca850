from __future__ import annotations

from corpus_pipeline import drop_benchmark_passages, drop_near_duplicates, drop_repeated_lines, drop_toxic, run

DOCUMENTS = "doc_id long, text string, n_chars long"


def ids(found):
    return sorted((r.doc_id for r in found.collect()), key=str)


def test_one_of_repeated_rows_stays(spark):
    text = "one two three four five six seven eight"
    rows = [(7, text), (7, text), (3, text), (3, text), (None, text), (None, text), (9, "quite another text with words of its own")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], DOCUMENTS)
    for stage in (drop_repeated_lines, drop_near_duplicates):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and ids(found) == [3, 9]


def test_rows_without_an_id_are_judged_too(spark, scratch_dir):
    # Made-up texts, insults and benchmark item.
    item = "which river runs through the old town of zorgle"
    rows = [(i, f"you are a rotten zorgle number {i}" if i % 3 == 0 else f"a pleasant walk number {i}") for i in range(60)]
    rows += [(None, "you are a rotten zorgle"), (None, "a pleasant walk"), (100, f"a pleasant walk {item}"), (None, item)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    mild = {r.text for r in drop_toxic(spark, docs, scratch_dir).collect()}
    assert "a pleasant walk" in mild and "you are a rotten zorgle" not in mild
    clean = drop_benchmark_passages(spark, docs, scratch_dir)
    assert clean.count() == 62 and clean.where(f"text like '%{item}%'").count() == 0


def test_whole_pipeline_and_empty_table(spark, scratch_dir):
    # Made-up texts, insults and benchmark item.
    item = "which river runs through the old town of zorgle"
    rows = [(i, f"you are a rotten zorgle number {i}" if i % 3 == 0 else f"a pleasant walk to place number {i} with {i * 7} trees") for i in range(60)]
    rows += [(100, f"a quiet day\n{item}"), (101, "a pleasant walk " * 20_000 + "home")]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    for name, texts in (("some", rows), ("none", [])):
        folder = f"{scratch_dir}/{name}"
        labels.write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        spark.createDataFrame([(i, t, len(t)) for i, t in texts], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    found = run(spark, f"{scratch_dir}/some").collect()
    assert {r.doc_id for r in found} == {i for i in range(60) if i % 3} | {101}
    assert all(len(r.ids) == 4 * r.n_tokens > 0 for r in found)
    assert run(spark, f"{scratch_dir}/none").count() == 0
