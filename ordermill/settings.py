"""Apply Spark configuration without leaking it into the caller's session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Set this when building the session. A job or micro-batch generates more classes than Spark's
# codegen cache holds by default, so they would all be recompiled on every run.
RECOMMENDED_SPARK_CONF = {"spark.sql.codegen.cache.maxEntries": "2000"}


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings to queries run or started in the context, then restore the previous values."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def private_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with ``spark``'s current conf and ``defaults`` for unset keys."""
    # Passing the conf as options also copies settings such as spark.checkpoint.dir, which Spark
    # does not allow to be set on a running session.
    options = {**defaults, **spark.conf.getAll}
    return SparkSession(spark.sparkContext, spark.newSession()._jsparkSession, options)
