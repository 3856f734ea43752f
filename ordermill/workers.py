"""Configure Python workers to run this library's functions."""

import os
from pathlib import Path

from pyspark.sql import SparkSession


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add this library's location on the driver to the workers' ``PYTHONPATH``.

    This is sufficient on a single machine. On a cluster, ship the library with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if (root := str(Path(__file__).resolve().parents[1])) not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
