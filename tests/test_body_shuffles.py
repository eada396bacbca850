"""Bodies and histories stay where they are read: what is sorted or shuffled is small."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from almanac.operators import documents
from almanac.plans import monitoring
from almanac.sources.landing import latest_documents
from almanac.sources.tables import PAYLOADS


def at(day):
    return dt.datetime(2026, 5, day, tzinfo=dt.timezone.utc)


def body(*records):
    return json.dumps({"observations": [{"date": f"2026-01-{d:02}", "value": v} for d, v in records]})


@pytest.fixture()
def landed(spark, scratch_dir):
    """Made-up documents of one key, one of them twice."""
    first, second = body((1, "1"), (2, "2"), (3, ".")), body((3, "5"), (2, "."), (1, "1"))
    rows = [("fred/A.json", first, at(1)), ("fred/A.json", second, at(2)), ("fred/A.json", second, at(2)), ("fred/B.json", "x", at(2))]
    spark.createDataFrame(rows, PAYLOADS).write.parquet(f"{scratch_dir}/payloads")
    return spark.read.schema(PAYLOADS).parquet(f"{scratch_dir}/payloads")


def shuffles(frame):
    return [line for line in frame._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_newest_documents_are_taken_where_they_are_read(landed):
    newest = latest_documents(landed)
    assert not shuffles(newest)
    assert sorted((r.landing_key, r.fetched_at.day) for r in newest.collect()) == [("fred/A.json", 2), ("fred/B.json", 2)]


def test_parts_to_sort_follow_the_number_of_rows(landed, monkeypatch):
    monkeypatch.setattr(documents, "PART_ROWS", 1)
    monkeypatch.setattr(type(landed.sparkSession.sparkContext), "defaultParallelism", 1)
    history = documents.accepted_history(landed)
    assert history.rdd.getNumPartitions() == 7
    assert history.where("_n = 2 and _next is null").count() == 3
    changed = documents.revisions(landed).collect()
    assert sorted((r.date.day, str(r.old_value), str(r.new_value)) for r in changed) == [(2, "2.0000", "5.0000"), (3, "2.0000", "5.0000")]


def test_fields_are_counted_in_each_document(spark, landed):
    odd = ['{"a": [1, 2.5, {"b": null}], "c": true}', "[NaN]", "{} 1", "", None, '{"\\ud800": "x"}']  # made up
    rows = landed.sparkSession.createDataFrame([("p/x", text, at(n + 1)) for n, text in enumerate(odd)], PAYLOADS)
    counted = monitoring.fields_of_documents(rows)
    assert "Scan ExistingRDD" in counted._jdf.queryExecution().executedPlan().toString()  # nothing is written between levels
    found = {(r.path, r.json_type): (r.documents, r.occurrences) for r in counted.collect()}
    assert found == {
        ("$", "object"): (2, 2),
        ("$.a", "array"): (1, 1),
        ("$.a[]", "number"): (1, 2),
        ("$.a[]", "object"): (1, 1),
        ("$.a[].b", "null"): (1, 1),
        ("$.c", "boolean"): (1, 1),
        ("$.?", "string"): (1, 1),
    }
