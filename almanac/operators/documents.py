"""Provider documents: parse, validate, unnest, fill and clean.

A document is one row ``(landing_key, body, fetched_at)`` whose body holds one
series' whole history as JSON. FRED documents (keys ``fred/...``) keep records
under ``observations`` with the value in ``value``; Alpha Vantage documents
(keys ``alpha_vantage/...``) keep them under ``data`` with the value in
``value``, or in ``price`` when no record has ``value``. The choice of field is
made per document, never per record.

All per-document work (validation, forward fill in array order, dropping
leading missing values, keeping the last record of a repeated date) is done
with array expressions on the document's own row, so cleaning needs no shuffle
and a large series is never spread over a window. Copies of a document (rows
equal in key and fetch time) are dropped before parsing, so records need no shuffle.

Rejection reasons, in the order they are checked (the first failing wins):

- ``unknown_source``: the key starts with neither provider prefix;
- ``malformed_json``: the body is not valid JSON;
- ``missing_root``: the record array is absent;
- ``missing_field``: the array is empty, or no record has the value field;
- ``bad_date``: some record date is null, absent or not a real ``YYYY-MM-DD``;
- ``overflow``: some value is infinite or rounds to 1e11 or more in magnitude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.dates import iso_date, is_iso_date
from almanac.functions.numbers import STORE_DECIMAL, is_infinite, is_overflow, parse_number
from almanac.operators.evaluation import evaluate_once
from almanac.session import new_work_folder
from almanac.sources.landing import distinct_documents

FRED_PREFIX = "fred/"
ALPHA_VANTAGE_PREFIX = "alpha_vantage/"
REASONS = ("unknown_source", "malformed_json", "missing_root", "missing_field", "bad_date", "overflow")
DOCUMENT_KEY = ["landing_key", "fetched_at"]
# Rows that one task sorts at once.
PART_ROWS = 1_000_000

_RECORDS = "array<map<string,string>>"
_STRING_OR_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9][0-9.eE+-]*+)'
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def provider(landing_key: Column) -> Column:
    """``fred``, ``alpha_vantage`` or null, from the landing key prefix."""
    return F.when(landing_key.startswith(FRED_PREFIX), F.lit("fred")).when(
        landing_key.startswith(ALPHA_VANTAGE_PREFIX), F.lit("alpha_vantage")
    )


def _numbers_as_text(body: str) -> Column:
    """JSON with every number quoted, so that it keeps its own text. Strings are matched
    whole and left alone; control characters, which JSON does not allow, mark the places."""
    marked = F.regexp_replace(body, _STRING_OR_NUMBER, "$1\u0001$2\u0001")
    return F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))


def parse_documents(payloads: DataFrame, literal_numbers: bool = False, copies: bool = True) -> DataFrame:
    """Parse each document and add its per-document verdict columns.

    Output columns: ``landing_key``, ``fetched_at``, ``provider``,
    ``has_array`` (the record array is present), ``value_field`` (field holding
    values, null when none), ``read_field`` (field read for values: ``value``,
    or ``price`` for commodity documents without ``value``), ``record_count``,
    ``raw_dates``, ``raw_values``, ``numbers`` (parsed doubles) and ``reason``
    (null when the document is accepted). Copies of a document count once. With
    ``literal_numbers``, JSON numbers keep their own text in ``raw_values``. Without ``copies``, the caller
    knows that there are none, or that they do no harm, and bodies are not searched for them."""
    # The body is read as the only element of a list that something follows. If the body goes on after
    # its end, or ends the list itself, then there is another element or key, or no JSON at all.
    body = F.concat(F.lit('{"body":['), _numbers_as_text("body") if literal_numbers else F.col("body"), F.lit('],"end":""}'))
    docs = payloads.select(*DOCUMENT_KEY, "body")
    docs = distinct_documents(docs) if copies else docs
    parsed = docs.select(*DOCUMENT_KEY, body.alias("_whole"), provider(F.col("landing_key")).alias("provider"))
    alone = F.coalesce(F.json_object_keys("_whole") == F.array(F.lit("body"), F.lit("end")), F.lit(False))
    parsed = evaluate_once(parsed.withColumn("_whole", F.when(alone, F.col("_whole"))))

    def read(kind: str) -> tuple[Column, Column]:
        """Whether the body is one JSON value, and that value."""
        found = F.from_json("_whole", f"struct<body: array<{kind}>, end: string>", _JSON_OPTIONS)
        return (F.size(found["body"]) == 1) & (found["end"] == ""), F.get(found["body"], F.lit(0))

    def field_of(field: str, kind: str) -> Column:
        single, value = read(f"struct<{field}: {kind}>")
        return F.when(single, value[field])

    def array_of(source: str, field: str) -> Column:
        # What is no object among the records has neither a date nor a value.
        no_fields = F.create_map().cast("map<string,string>")
        mixed = F.transform(
            field_of(field, "array<string>"), lambda r: F.coalesce(F.from_json(r, "map<string,string>", _JSON_OPTIONS), no_fields)
        )
        return F.when(F.col("provider") == source, F.coalesce(field_of(field, _RECORDS), mixed))

    parsed = evaluate_once(
        parsed.withColumn("_records", F.coalesce(array_of("fred", "observations"), array_of("alpha_vantage", "data")))
    )
    records = F.col("_records")
    # Only a body without its records is parsed again, to tell what is wrong with it.
    is_json = records.isNotNull() | F.coalesce(read("string")[0], F.lit(False))
    has_value = F.exists(records, lambda r: F.map_contains_key(r, "value"))
    has_price = F.exists(records, lambda r: F.map_contains_key(r, "price"))
    commodity = F.col("provider") == "alpha_vantage"
    value_field = F.when(has_value, F.lit("value")).when(commodity & has_price, F.lit("price"))
    read_field = F.when(F.col("provider") == "fred", F.lit("value")).when(
        commodity, F.when(has_value, F.lit("value")).otherwise(F.lit("price"))
    )
    # The field names are computed once per document here, so the lambdas
    # below read them instead of scanning the records again per record.
    parsed = evaluate_once(
        parsed.select(
            *DOCUMENT_KEY,
            "provider",
            records.alias("records"),
            is_json.alias("_is_json"),
            value_field.alias("value_field"),
            read_field.alias("read_field"),
        )
    )
    recs = F.col("records")
    parsed = evaluate_once(
        parsed.select(
            *DOCUMENT_KEY,
            "provider",
            "_is_json",
            recs.isNotNull().alias("has_array"),
            "value_field",
            "read_field",
            F.size(recs).cast("long").alias("record_count"),
            F.transform(recs, lambda r: r["date"]).alias("raw_dates"),
            F.transform(recs, lambda r: r[F.col("read_field")]).alias("raw_values"),
            F.transform(F.transform(recs, lambda r: r[F.col("read_field")]), parse_number).alias("numbers"),
        )
    )
    bad_date = F.exists("raw_dates", lambda d: ~is_iso_date(d))
    overflow = F.exists("numbers", is_overflow)
    reason = (
        F.when(F.col("provider").isNull(), F.lit("unknown_source"))
        .when(~F.col("_is_json"), F.lit("malformed_json"))
        .when(~F.col("has_array"), F.lit("missing_root"))
        .when((F.col("record_count") == 0) | F.col("value_field").isNull(), F.lit("missing_field"))
        .when(bad_date, F.lit("bad_date"))
        .when(overflow, F.lit("overflow"))
    )
    return parsed.withColumn("reason", reason).drop("_is_json")


def _non_null_positions(values: Column) -> Column:
    """0-based positions of the non-null elements, ascending."""
    return F.filter(F.transform(values, lambda x, i: F.when(x.isNotNull(), i)), lambda i: i.isNotNull())


def _carry(values: Column, positions: Column, length: Column) -> Column:
    """Values from the first non-null element on, each null replaced by the
    nearest earlier non-null: every non-null value is repeated until the next
    one. Linear in the array length when ``values`` and ``positions`` are
    computed columns (see :func:`evaluate_once`)."""
    return F.flatten(
        F.transform(
            positions,
            lambda p, k: F.array_repeat(
                F.element_at(values, p + 1),
                (F.coalesce(F.try_element_at(positions, k + 2), length) - p).cast("int"),
            ),
        )
    )


def _last_per_date(df: DataFrame, sorted_col: str, out: str) -> DataFrame:
    """From the records in ``sorted_col`` (sorted by date, then pos), keep the
    last of each date in ``out``."""
    df = evaluate_once(df)
    arr = F.col(sorted_col)
    kept = F.filter(
        arr,
        lambda r, i: (i + 1 == F.size(arr))
        | (F.try_element_at(arr, i + 2).getField("date") != r.getField("date")),
    )
    return evaluate_once(df.withColumn(out, kept))


def with_fill(parsed: DataFrame) -> DataFrame:
    """Add array-order fill columns to parsed documents.

    ``dropped``: leading records with nothing to carry forward (the whole
    array when no value parses); ``filled``: one double per record, the
    record's number or the nearest earlier one, null while nothing precedes;
    ``kept``: structs (date, pos, value) of the records after the leading
    nulls, in array order, with filled values."""
    n = F.col("record_count")
    df = evaluate_once(parsed.drop("raw_values").withColumn("_nz", _non_null_positions(F.col("numbers"))))
    df = df.withColumn("dropped", F.coalesce(F.try_element_at("_nz", F.lit(1)), n).cast("long"))
    leading = F.array_repeat(F.lit(None).cast("double"), F.col("dropped").cast("int"))
    df = evaluate_once(df.withColumn("filled", F.concat(leading, _carry(F.col("numbers"), F.col("_nz"), n))))
    start = F.col("dropped").cast("int")
    kept = F.zip_with(
        F.slice(F.col("raw_dates"), start + 1, (n - start).cast("int")),
        F.slice(F.col("filled"), start + 1, (n - start).cast("int")),
        lambda d, v: F.struct(iso_date(d).alias("date"), v.alias("value")),
    )
    kept = F.transform(
        kept,
        lambda r, j: F.struct(r.getField("date").alias("date"), (start + j).alias("pos"), r.getField("value").alias("value")),
    )
    return df.withColumn("kept", kept).drop("_nz")


def _date_ordered_records(parsed: DataFrame) -> DataFrame:
    """Add ``records_by_date``: records sorted by (date, pos), filled in that
    order, leading nulls dropped and one record kept per date (the later in
    array order)."""
    ordered = F.array_sort(
        F.zip_with(
            F.col("raw_dates"),
            F.transform(F.col("numbers"), lambda x, i: F.struct(i.alias("pos"), x.alias("value"))),
            lambda d, r: F.struct(iso_date(d).alias("date"), r.getField("pos").alias("pos"), r.getField("value").alias("value")),
        )
    )
    df = evaluate_once(parsed.drop("raw_values").withColumn("_ordered", ordered).drop("numbers", "raw_dates"))
    df = evaluate_once(df.withColumn("_values", F.transform("_ordered", lambda r: r.getField("value"))))
    df = evaluate_once(df.withColumn("_nz", _non_null_positions(F.col("_values"))))
    n = F.size("_ordered")
    first = F.try_element_at("_nz", F.lit(1))
    carried = _carry(F.col("_values"), F.col("_nz"), n)
    rest = F.slice(F.col("_ordered"), (first + 1).cast("int"), (n - first).cast("int"))
    refilled = F.zip_with(
        rest,
        carried,
        lambda r, v: F.struct(r.getField("date").alias("date"), r.getField("pos").alias("pos"), v.alias("value")),
    )
    df = df.withColumn("_refilled", F.when(first.isNotNull(), refilled).otherwise(F.slice("_ordered", 1, 0)))
    return _last_per_date(df, "_refilled", "records_by_date").drop("_ordered", "_values", "_nz", "_refilled")


def _payload_ordered_records(parsed: DataFrame) -> DataFrame:
    """Add ``records_by_payload``: kept records (array-order fill), one per
    date, the later in array order."""
    filled = with_fill(parsed).drop("filled", "numbers", "raw_dates").withColumn("_sorted", F.array_sort("kept"))
    return _last_per_date(filled, "_sorted", "records_by_payload").drop("_sorted")


def _cleaned_rows(docs: DataFrame, records: str) -> DataFrame:
    return docs.select(*DOCUMENT_KEY, F.inline(records)).select(
        *DOCUMENT_KEY, "date", F.col("value").cast(STORE_DECIMAL).alias("value")
    )


def clean_records(payloads: DataFrame, order: str = "payload", copies: bool = True) -> DataFrame:
    """Clean dated values of every accepted document, one row per document and
    date: ``landing_key, fetched_at, date, value`` (DECIMAL(15,4)).

    ``order='payload'`` fills gaps in array order, as providers list records
    (commodity documents list newest first, so a gap takes the later day's
    value). ``order='date'`` sorts by date first, so no value comes from a
    later day. Copies of a document count once; ``copies`` is as in :func:`parse_documents`."""
    return clean_parsed(parse_documents(payloads, copies=copies), order)


def clean_parsed(parsed: DataFrame, order: str = "payload") -> DataFrame:
    """:func:`clean_records` of documents that :func:`parse_documents` has parsed."""
    if order not in ("payload", "date"):
        raise ValueError("order must be 'payload' or 'date'")
    accepted = parsed.where(F.col("reason").isNull())
    if order == "payload":
        return _cleaned_rows(_payload_ordered_records(accepted), "records_by_payload")
    return _cleaned_rows(_date_ordered_records(accepted), "records_by_date")


def normalize_payloads(payloads: DataFrame, order: str = "payload") -> DataFrame:
    """:func:`clean_records` with copies of a document counted once."""
    return clean_records(payloads, order)


def document_verdicts(payloads: DataFrame) -> DataFrame:
    """One row per distinct document: key, fetch time, reason (null when
    accepted) and the record array length (null without an array)."""
    parsed = parse_documents(payloads)
    return parsed.select(*DOCUMENT_KEY, "reason", F.col("record_count").alias("records"))


def reason_counts(payloads: DataFrame) -> DataFrame:
    """Documents per cleaning outcome (``accepted`` or the reason)."""
    verdicts = document_verdicts(payloads)
    return verdicts.groupBy(F.coalesce("reason", F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("payloads")
    )


def _with_array(payloads: DataFrame, literal_numbers: bool = False) -> DataFrame:
    return parse_documents(payloads, literal_numbers).where(F.col("has_array"))


def unnest(payloads: DataFrame) -> DataFrame:
    """One row per record of every document holding its array: position,
    date text and value text, kept exactly."""
    docs = _with_array(payloads, literal_numbers=True)
    pairs = F.arrays_zip(F.col("raw_dates").alias("raw_date"), F.col("raw_values").alias("raw_value"))
    return (
        docs.select(*DOCUMENT_KEY, F.posexplode(pairs).alias("pos", "_r"))
        .select(*DOCUMENT_KEY, F.col("pos").cast("int"), F.col("_r.raw_date").alias("raw_date"), F.col("_r.raw_value").alias("raw_value"))
    )


def value_fields(payloads: DataFrame) -> DataFrame:
    """The value field chosen per document holding its array."""
    return _with_array(payloads).select(*DOCUMENT_KEY, "value_field")


def bad_dates(payloads: DataFrame) -> DataFrame:
    """Records whose date is null, absent or not a strict ISO calendar date."""
    docs = _with_array(payloads)
    flagged = F.filter(
        F.transform(F.col("raw_dates"), lambda d, i: F.struct(i.alias("pos"), d.alias("raw_date"))),
        lambda r: ~is_iso_date(r.getField("raw_date")),
    )
    return (
        docs.select(*DOCUMENT_KEY, F.inline(flagged))
        .select(*DOCUMENT_KEY, F.col("pos").cast("int"), "raw_date")
    )


def number_counts(payloads: DataFrame) -> DataFrame:
    """Per document holding its array: records, values that are not numbers,
    and values that read as infinity."""
    docs = _with_array(payloads)
    return docs.select(
        *DOCUMENT_KEY,
        F.col("record_count").alias("records"),
        F.size(F.filter("numbers", lambda x: x.isNull())).cast("long").alias("null_values"),
        F.size(F.filter("numbers", is_infinite)).cast("long").alias("infinite_values"),
    )


def filled_values(payloads: DataFrame) -> DataFrame:
    """Per record of every document holding its array: the number, or the
    nearest earlier one in array order (null while nothing precedes)."""
    docs = with_fill(_with_array(payloads))
    return (
        docs.select(*DOCUMENT_KEY, F.posexplode("filled").alias("pos", "filled_value"))
        .select(*DOCUMENT_KEY, F.col("pos").cast("int"), "filled_value")
    )


def leading_drops(payloads: DataFrame) -> DataFrame:
    """Per accepted document: records dropped for lack of an earlier value, and kept."""
    docs = parse_documents(payloads).where(F.col("reason").isNull())
    docs = with_fill(docs)
    return docs.select(
        *DOCUMENT_KEY,
        F.col("dropped").alias("dropped"),
        (F.col("record_count") - F.col("dropped")).alias("kept"),
    )


def previews(payloads: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` kept records of each accepted document, in array order."""
    docs = with_fill(parse_documents(payloads).where(F.col("reason").isNull()))
    head = F.slice(F.col("kept"), 1, rows)
    return (
        docs.select(*DOCUMENT_KEY, F.posexplode(head).alias("_i", "_r"))
        .select(
            *DOCUMENT_KEY,
            (F.col("_i") + 1).cast("int").alias("rank"),
            F.col("_r.date").alias("date"),
            F.col("_r.value").cast(STORE_DECIMAL).alias("value"),
        )
    )


def accepted_history(payloads: DataFrame) -> DataFrame:
    """Clean values of the accepted documents, with each document's number ``_n`` among those of its key by
    fetch time and the fetch time ``_next`` of the one after it. Copies of a document count once.

    Values are written once. Documents are numbered on their keys alone, so no body or history is sorted. Rows are
    then dealt by key and date, to parts of a bounded number of rows: dates and prices compress so well that
    parts of equal bytes would hold more rows than a task has memory to sort."""
    spark = payloads.sparkSession
    work = new_work_folder(spark, "cleaned")
    clean_with_verdicts(payloads).where("reason is null").drop("reason").write.parquet(f"{work}/rows")
    cleaned = spark.read.parquet(f"{work}/rows")
    by_fetch = Window.partitionBy("landing_key").orderBy("fetched_at")
    numbered = cleaned.select(*DOCUMENT_KEY).distinct()
    numbered = numbered.select(*DOCUMENT_KEY, F.row_number().over(by_fetch).alias("_n"), F.lead("fetched_at").over(by_fetch).alias("_next"))
    numbered.write.parquet(f"{work}/documents")
    parts = max(cleaned.count() // PART_ROWS + 1, spark.sparkContext.defaultParallelism)
    rows = cleaned.where("date is not null").join(spark.read.parquet(f"{work}/documents"), DOCUMENT_KEY)
    return rows.repartition(parts, "landing_key", "date")


def revisions(payloads: DataFrame) -> DataFrame:
    """Values each accepted document changed relative to the previous accepted
    document of the same key: ``landing_key, fetched_at, date, old_value,
    new_value`` for dates present in both with different cleaned values.

    Accepted documents of a key are numbered by fetch time. A value counts as a revision when
    the document that last held its date is the one directly before."""
    rows = accepted_history(payloads).select(*DOCUMENT_KEY, "_n", "date", F.col("value").alias("new_value"))
    earlier = Window.partitionBy("landing_key", "date").orderBy("_n")
    return (
        rows.withColumn("old_value", F.lag("new_value").over(earlier))
        .withColumn("_before", F.lag("_n").over(earlier))
        .where((F.col("_before") == F.col("_n") - 1) & (F.col("old_value") != F.col("new_value")))
        .select(*DOCUMENT_KEY, "date", "old_value", "new_value")
    )


def revision_summary(payloads: DataFrame) -> DataFrame:
    """Per accepted document that revised its predecessor: how many values it
    changed, the largest absolute change and the earliest revised date."""
    changes = revisions(payloads)
    return changes.groupBy(*DOCUMENT_KEY).agg(
        F.count(F.lit(1)).alias("revised"),
        F.max(F.abs(F.col("new_value") - F.col("old_value"))).cast(STORE_DECIMAL).alias("max_abs_change"),
        F.min("date").alias("earliest_revised_date"),
    )


def clean_with_verdicts(payloads: DataFrame, order: str = "payload") -> DataFrame:
    """One pass over the documents giving both verdicts and clean values.

    Rows: ``landing_key, fetched_at, reason, date, value``. An accepted
    document gives one row per date; a rejected or empty document gives one
    row with null date and value, so every document appears with its reason.
    Copies are removed. ``order`` chooses the fill order as in
    :func:`clean_records`."""
    if order not in ("payload", "date"):
        raise ValueError("order must be 'payload' or 'date'")
    if order == "payload":
        parsed = _payload_ordered_records(parse_documents(payloads)).withColumnRenamed("records_by_payload", "_records")
    else:
        parsed = _date_ordered_records(parse_documents(payloads)).withColumnRenamed("records_by_date", "_records")
    records = F.when(F.col("reason").isNull(), F.col("_records"))
    return (
        parsed.select(*DOCUMENT_KEY, "reason", F.explode_outer(records).alias("_r"))
        .select(
            *DOCUMENT_KEY,
            "reason",
            F.col("_r.date").alias("date"),
            F.col("_r.value").cast(STORE_DECIMAL).alias("value"),
        )
    )
