"""Spark session configuration. The library never modifies the caller's session settings."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

# Jobs pass explicit file paths, and by default Spark launches one listing task per path.
RECOMMENDED_SPARK_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16"
}


def clone_session(spark: SparkSession, overrides: Mapping[str, Any]) -> SparkSession:
    """Clone a session, including its views and functions, and apply config overrides.

    Static configs cannot be overridden: they keep their values, and Spark logs a warning.
    """
    options = {key: str(value) for key, value in overrides.items()}
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), options
    )
