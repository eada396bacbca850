"""The series catalog and the request routing derived from it.

Each catalog row names a series (symbol, name, source, unit) and, for metal
price histories, the metal code. Routing decides which provider serves it and
under which landing key its downloaded document is stored:

======================  =======================================  ==========
source / symbol         landing key                              route
======================  =======================================  ==========
``FRED``                ``fred/{symbol}.json``                   fred
``ALPHA_VANTAGE``,      ``alpha_vantage/{sub_symbol}_HISTORY``   metal
``GOLD_SILVER_HISTORY``   ``.json`` (none without a sub symbol)
other ``ALPHA_VANTAGE`` ``alpha_vantage/{symbol}.json``          commodity
anything else           none                                     none
======================  =======================================  ==========

Sources and symbols are compared exactly (no trimming or case folding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRED = "FRED"
ALPHA_VANTAGE = "ALPHA_VANTAGE"
METAL_SYMBOL = "GOLD_SILVER_HISTORY"
# Earliest observation date requested from FRED: the full history.
FRED_OBSERVATION_START = "1776-07-04"
STORED_ATTRIBUTES = ["indicator_symbol", "indicator_name", "indicator_source", "indicator_unit"]


def route(source: Column, symbol: Column) -> Column:
    """``fred``, ``metal``, ``commodity`` or null."""
    return (
        F.when(source == FRED, F.lit("fred"))
        .when((source == ALPHA_VANTAGE) & (symbol == METAL_SYMBOL), F.lit("metal"))
        .when(source == ALPHA_VANTAGE, F.lit("commodity"))
    )


def landing_key(source: Column, symbol: Column, sub_symbol: Column) -> Column:
    """Where the series' document lands; null without a route or metal code."""
    r = route(source, symbol)
    return (
        F.when(r == "fred", F.concat(F.lit("fred/"), symbol, F.lit(".json")))
        .when(r == "metal", F.concat(F.lit("alpha_vantage/"), sub_symbol, F.lit("_HISTORY.json")))
        .when(r == "commodity", F.concat(F.lit("alpha_vantage/"), symbol, F.lit(".json")))
    )


def request_params(source: Column, symbol: Column, sub_symbol: Column) -> Column:
    """Request parameters per route, without credentials; null without a route."""
    r = route(source, symbol)
    fred = F.create_map(
        F.lit("series_id"), symbol,
        F.lit("file_type"), F.lit("json"),
        F.lit("observation_start"), F.lit(FRED_OBSERVATION_START),
    )
    commodity = F.create_map(
        F.lit("function"), symbol,
        F.lit("interval"), F.lit("daily"),
        F.lit("datatype"), F.lit("json"),
    )
    metal = F.map_filter(
        F.create_map(
            F.lit("function"), F.lit(METAL_SYMBOL),
            F.lit("symbol"), sub_symbol,
            F.lit("interval"), F.lit("daily"),
        ),
        lambda k, v: v.isNotNull(),
    )
    return F.when(r == "fred", fred).when(r == "metal", metal).when(r == "commodity", commodity)


def catalog_attributes(catalog: DataFrame) -> DataFrame:
    """The catalog's position and the four attributes the store keeps."""
    return catalog.select("catalog_pos", *STORED_ATTRIBUTES)


def routed_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog with ``route`` and ``landing_key`` added."""
    src, sym, sub = F.col("indicator_source"), F.col("indicator_symbol"), F.col("sub_symbol")
    return catalog.withColumn("route", route(src, sym)).withColumn("landing_key", landing_key(src, sym, sub))


def request_manifest(catalog: DataFrame) -> DataFrame:
    """One request per catalog row: route, landing key and parameters."""
    src, sym, sub = F.col("indicator_source"), F.col("indicator_symbol"), F.col("sub_symbol")
    routed = routed_catalog(catalog)
    return routed.select(
        "catalog_pos",
        "route",
        "landing_key",
        F.when(F.col("route").isNotNull(), request_params(src, sym, sub)).alias("params"),
    )
