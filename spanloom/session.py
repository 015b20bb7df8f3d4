"""SparkSession builders for the CLI and tests. The library also works with any other session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "spanloom",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs and micro-batches repeat the same query plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the defaults plus ``settings``; ``spark-submit`` supplies the rest."""
    return SparkSession.builder.config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    ).getOrCreate()


def create_local_session(
    cores: int, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session with one shuffle partition per core."""
    return create_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
