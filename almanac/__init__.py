"""almanac: ingest and analyse dated economic series with Spark.

The package turns raw provider JSON documents into one typed table of dated
values, merges them into a Parquet store all or nothing per series, and offers
chart views (resampling, base-100 rebasing, percentage change) as lazy
DataFrame plans.

Layout:
    functions   column expressions (dates, numbers, labels)
    sources     table readers, the series catalog, the landing log, the store
    operators   DataFrame -> DataFrame building blocks
    plans       end-to-end jobs over a folder of tables
    streaming   Structured Streaming variants of the ingest jobs
"""

__version__ = "0.1.0"
