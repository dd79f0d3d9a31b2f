"""A Spark session tuned for these jobs. Any other session works too."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile methods over this size, which 80-field records easily exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Sketches per ledger code and term form only a few thousand groups; avoid the sort fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    cores: int | None = None,
    settings: Mapping[str, str] | None = None,
    memory: str = "8g",
) -> SparkSession:
    """Start a session on the ``spark-submit`` master, or locally with ``cores`` and ``memory``."""
    config = dict(_SETTINGS)
    if cores is not None:
        config["spark.master"] = f"local[{cores}]"
        config["spark.driver.memory"] = memory
        config["spark.sql.shuffle.partitions"] = str(cores)
        config["spark.ui.showConsoleProgress"] = "false"
    config.update(settings or {})
    return SparkSession.builder.appName("rollbook").config(map=config).getOrCreate()
