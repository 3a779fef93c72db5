"""SparkSession factory with the configuration the jobs are tuned for.

The library works with any session. This one is intended for the CLI, tests and notebooks.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile longer methods, which casting 80 fields at once would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A file stream would otherwise start one task per file just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Capturing the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession, or return the existing one.

    Args:
        master: Spark master URL. Omit when running under ``spark-submit``.
        conf: Spark properties that extend or override ``DEFAULT_SPARK_CONF``.
    """
    builder = SparkSession.builder.appName("hearthline").config(
        map=DEFAULT_SPARK_CONF | dict(conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
