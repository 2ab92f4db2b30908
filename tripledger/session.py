"""SparkSession configuration tuned for these jobs. Results do not depend on these settings."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Fall back from whole-stage codegen when a method is too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs have many short stages, so reduce repeated codegen and plan description overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings, tuned for small inputs and low task overhead."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }


def build_session(
    local_cores: int | None = None, extra_settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession on the job's cluster, or locally if `local_cores` is set."""
    settings = SETTINGS | (local_settings(local_cores) if local_cores else {})
    builder = SparkSession.builder.appName("tripledger")
    return builder.config(map=settings | (extra_settings or {})).getOrCreate()
