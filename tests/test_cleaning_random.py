"""Randomized documents (made up for the test, seeded) cleaned by Spark and by
the plain-Python statement of the rules. One DataFrame holds all documents, so
a single Spark job checks hundreds of odd cases."""

from __future__ import annotations

import datetime as dt
import json
import random

import pandas as pd

from almanac.operators.documents import document_verdicts, normalize_payloads
from almanac.sources.tables import PAYLOADS
from tests import brute_cleaning as B
from tests.helpers import assert_same_rows, spark_rows

VALUES = [
    "1", "-2.5", "3.14159", "0.00005", "-0.00005", "1.00005", "12345678.12345", "1e3", "2E-2", "+7", ".5", "5.",
    ".", "", "NaN", "nan", "inf", "-Infinity", "abc", " 5", "5 ", "99999999999.9999", "99999999999.99995", "-1e11",
    None,
]
DATES = ["2024-01-01", "2024-01-02", "2024-02-29", "2023-02-29", "2024-13-01", "2024/01/03", " 2024-01-04", "20240105", None]


def record(rng, field):
    r = {}
    if rng.random() < 0.97:
        r["date"] = rng.choice(DATES[:3]) if rng.random() < 0.9 else rng.choice(DATES)
        if r["date"] is not None:
            r["date"] = r["date"][:8] + f"{rng.randint(1, 28):02d}" if r["date"] == "2024-01-01" else r["date"]
    if rng.random() < 0.9:
        v = rng.choice(VALUES) if rng.random() < 0.4 else f"{rng.uniform(-1000, 1000):.{rng.randint(0, 6)}f}"
        r[field] = v
    if rng.random() < 0.05:
        r["value" if field == "price" else "price"] = "9"
    if rng.random() < 0.1:
        r["realtime_start"] = "2026-12-31"
    return r


def document(rng, i):
    kind = rng.choice(["fred", "commodity", "metal", "other", "broken"])
    if kind == "broken":
        return f"fred/B{i}.json", rng.choice(["{oops", "", '{"observations": [', "[]", '{"Note": "slow down"}'])
    field = "price" if kind == "metal" else "value"
    recs = [record(rng, field) for _ in range(rng.randint(0, 12))]
    if kind == "fred":
        return f"fred/F{i}.json", json.dumps({"count": len(recs), "observations": recs})
    if kind == "other":
        return f"other/O{i}.json", json.dumps({"data": recs})
    return f"alpha_vantage/A{i}.json", json.dumps({"interval": "daily", "data": recs})


def test_random_documents_clean_like_the_rules(spark):
    rng = random.Random(20240101)
    fetched = dt.datetime(2026, 12, 31, 1, 0, 0)
    docs = [document(rng, i) for i in range(400)]
    rows = [(k, b, fetched) for k, b in docs] + [(k, b, fetched) for k, b in docs[:40]]  # copies
    payloads = spark.createDataFrame(rows, PAYLOADS)
    parsed = {k: B.parse(k, b) for k, b in docs}

    expected_verdicts = [
        (k, fetched, d["reason"], None if d["records"] is None else len(d["records"])) for k, d in parsed.items()
    ]
    cols = ["landing_key", "fetched_at", "reason", "records"]
    assert_same_rows(spark_rows(document_verdicts(payloads)), pd.DataFrame(expected_verdicts, columns=cols))

    for order in ("payload", "date"):
        expected = [
            (k, fetched, day, v) for k, d in parsed.items() if d["reason"] is None for day, v in B.clean(d, order).items()
        ]
        cols = ["landing_key", "fetched_at", "date", "value"]
        got = spark_rows(normalize_payloads(payloads, order))
        assert_same_rows(got, pd.DataFrame(expected, columns=cols))
    reasons = {d["reason"] for d in parsed.values()}
    assert {None, "unknown_source", "malformed_json", "missing_root", "missing_field", "bad_date", "overflow"} <= reasons
