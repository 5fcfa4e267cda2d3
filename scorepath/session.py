"""SparkSession factory with configuration tuned for this library's jobs.

Results do not depend on this configuration, so every function also works with an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs checkpoint often; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs with many stages overflow the default codegen cache, which forces generated classes to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing Python call sites costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str = "scorepath",
    master: str | None = None,
    config_overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` is normally set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONFIG, **(config_overrides or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
