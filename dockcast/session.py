"""Helpers to create a Spark session or temporarily reconfigure a caller-owned one."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle for the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A response can be several hundred KB, so the default 4,096-row batch may not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Each streaming query gets its own session. Disabling isolation lets them share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression triples the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("dockcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
