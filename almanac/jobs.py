"""Jobs by name, for the command line and for schedulers.

A job is a public function ``(spark, tables_dir)`` of one of the job modules that returns a
DataFrame; its name is the function's,
without a closing ``_job``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from almanac.plans import charts, cleaning, history, ingest, loading, monitoring, profiles, recovery, views
from almanac.streaming import refresh

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name.removesuffix("_job"): function
    for module in (views, charts, profiles, cleaning, loading, ingest, recovery, history, monitoring, refresh)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "tables_dir"]
}
