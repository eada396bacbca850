"""Jobs over the landing log and the catalog: routing, scans, freshness and
the cleaning reports. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import documents
from almanac.sources import catalog as catalog_source_mod
from almanac.sources import landing
from almanac.sources.tables import read_table

# The nightly run's point in time and the reuse window for landed documents.
AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
TTL_SECONDS = landing.DEFAULT_TTL_SECONDS


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payloads")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_catalog")


def catalog_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's position and the four attributes the store keeps."""
    return catalog_source_mod.catalog_attributes(_catalog(spark, tables_dir))


def route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request manifest: route, landing key and parameters per catalog row."""
    return catalog_source_mod.request_manifest(_catalog(spark, tables_dir))


def scan_fred_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest landed document of every FRED catalog series."""
    return landing.scan_routed(_catalog(spark, tables_dir), _payloads(spark, tables_dir), ("fred",))


def scan_commodity_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest landed document of every commodity catalog series."""
    return landing.scan_routed(_catalog(spark, tables_dir), _payloads(spark, tables_dir), ("commodity",))


def scan_metal_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest landed document of every metal catalog series."""
    return landing.scan_routed(_catalog(spark, tables_dir), _payloads(spark, tables_dir), ("metal",))


def payload_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each catalog series' newest document can be reused at the run time."""
    return landing.freshness(_catalog(spark, tables_dir), _payloads(spark, tables_dir), AS_OF, TTL_SECONDS)


def reject_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed document with the first reason that rejects it (null when accepted)."""
    return documents.document_verdicts(_payloads(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents counted by cleaning outcome."""
    return documents.reason_counts(_payloads(spark, tables_dir))


def unnest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every document as raw text, with its array position."""
    return documents.unnest(_payloads(spark, tables_dir))


def select_value_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record field holding each document's values."""
    return documents.value_fields(_payloads(spark, tables_dir))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose date is missing or not a strict ISO calendar date."""
    return documents.bad_dates(_payloads(spark, tables_dir))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many values are not numbers and how many are infinite."""
    return documents.number_counts(_payloads(spark, tables_dir))


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's value filled from the nearest earlier record in array order."""
    return documents.filled_values(_payloads(spark, tables_dir))


def forward_fill_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean values with gaps filled in date order instead of array order."""
    return documents.normalize_payloads(_payloads(spark, tables_dir), order="date")


def drop_leading_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted document, records dropped for lack of an earlier value."""
    return documents.leading_drops(_payloads(spark, tables_dir))


def preview_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five cleaned records of each accepted document."""
    return documents.previews(_payloads(spark, tables_dir))


def normalize_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean dated values of every accepted landed document."""
    return documents.normalize_payloads(_payloads(spark, tables_dir))


def payload_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values each new document revised relative to the previous accepted one."""
    return documents.revisions(_payloads(spark, tables_dir))


def series_revision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per new document: how many values it revised, by how much at most, and how far back."""
    return documents.revision_summary(_payloads(spark, tables_dir))
