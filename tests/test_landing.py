"""The landing log: which days and columns it reads, and what it keeps of the newest documents."""

from __future__ import annotations

import datetime as dt
import re

from almanac.operators.documents import document_verdicts
from almanac.session import new_work_folder
from almanac.sources import landing
from almanac.sources.tables import PAYLOADS, SERIES_CATALOG
from tests.test_plans import plan_text


def at(day, hour=0):
    return dt.datetime(2026, 12, day, hour, tzinfo=dt.timezone.utc)


def payloads(spark, *rows):
    return spark.createDataFrame([(f"fred/{key}.json", f'{{"from": "{time}"}}', time) for key, time in rows], PAYLOADS)


def newest(spark, log, as_of):
    return {(r.landing_key[5], r.fetched_at.day, r.fetched_at.hour) for r in landing.newest_fetches(spark, log, as_of).collect()}


def test_bodies_stay_where_they_are(spark, monkeypatch):
    folder = f"{new_work_folder(spark, 'copies-test')}/payloads"
    rows = payloads(spark, *[(key, at(day)) for key in "AB" for day in range(1, 9)])
    rows.unionByName(rows.where("day(fetched_at) < 4")).repartition(5).write.parquet(folder)
    stored = spark.read.schema(PAYLOADS).parquet(folder)
    monkeypatch.setattr(landing, "SPLIT_BYTES", 0)  # as if the log were large
    verdicts = document_verdicts(stored)
    exchanges = re.findall(r"\(\d+\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", plan_text(verdicts))
    assert exchanges and not any("body" in columns for columns in exchanges)
    assert verdicts.count() == 16
    documents = landing.without_copies(stored)
    assert documents.columns == stored.columns
    assert sorted(documents.collect()) == sorted(rows.collect())


def test_only_the_days_concerned_are_read(spark):
    log = f"{new_work_folder(spark, 'days-test')}/log"
    landing.land(spark, payloads(spark, ("A", at(1)), ("A", at(2, 23)), ("B", at(3))), log)
    span = landing.read_log(spark, log, since=at(2, 1), until=at(3))
    assert {r.fetched_at.day for r in span.collect()} == {2, 3}
    assert re.search(r"PartitionFilters: \[.*fetch_date.*>=.*fetch_date.*<=", plan_text(span))
    files = {re.search(r"fetch_date=([0-9-]+)", f)[1] for f in spark.read.schema(landing.LOGGED).parquet(log).inputFiles()}
    assert files == {"2026-12-01", "2026-12-02", "2026-12-03"}


def test_newest_fetches_follow_the_log(spark):
    log = f"{new_work_folder(spark, 'newest-test')}/log"
    landing.land(spark, payloads(spark, ("A", at(1)), ("A", at(2)), ("B", at(3))), log)
    landing.land(spark, payloads(spark, ("A", at(1, 5)), ("B", at(5)), ("C", at(4))), log)
    assert newest(spark, log, at(9)) == {("A", 2, 0), ("B", 5, 0), ("C", 4, 0)}
    assert newest(spark, log, at(1, 9)) == {("A", 1, 5)}
    assert newest(spark, log, at(4)) == {("A", 2, 0), ("B", 3, 0), ("C", 4, 0)}
    catalog = spark.createDataFrame([(i, s, s, "FRED", "u", None) for i, s in enumerate("ABCD")], SERIES_CATALOG)
    known = landing.newest_fetches(spark, log, at(5))
    assert "fetch_date" not in plan_text(known)  # nothing of the log itself
    found = {r.catalog_pos: r.freshness for r in landing.freshness(catalog, known, at(5)).collect()}
    assert found == {0: "stale", 1: "fresh", 2: "stale", 3: "missing"}


def test_landing_again_after_a_crash_repairs_the_newest(spark):
    log = f"{new_work_folder(spark, 'crash-test')}/log"
    rows = payloads(spark, ("A", at(1)), ("B", at(2)))
    # The log was written, and the job ended before the newest fetches followed.
    rows.withColumn("fetch_date", landing.fetch_day(rows.fetched_at)).write.partitionBy("fetch_date").parquet(log)
    landing.land(spark, rows, log)
    assert newest(spark, log, at(9)) == {("A", 1, 0), ("B", 2, 0)}
    assert landing.read_log(spark, log).count() == 2
