"""SparkSession setup for the CLI and local development."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    local_cores: int | None = None, local_memory: str = "8g"
) -> SparkSession:
    """Build a session in local mode if ``local_cores`` is set, else on the ``spark-submit`` master.

    Jobs take the session as an argument and do not depend on any configuration set here.
    """
    builder = SparkSession.builder.appName("farewright").config(
        "spark.sql.session.timeZone", "UTC"
    )
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.driver.memory", local_memory)
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.getOrCreate()
