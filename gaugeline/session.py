"""SparkSession setup for running the library standalone."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows can contain whole files or documents, and several copies of each Arrow batch are held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates several hundred classes. With the default cache size of 100, every batch recompiles them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With per-session class loaders, executors query the driver for every class name resolved during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("gaugeline").config(
        map=_DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
