"""Session settings the library is designed for.

Adaptive execution re-plans joins from measured sizes, coalesces small shuffle
partitions and splits skewed ones; that is what keeps a hot account or
security from turning one task into the whole job.  A cluster sets these in
its own defaults; ``local_session`` applies them for tests and local runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "starloom",
                  **conf: str) -> SparkSession:
    """A local session with the recommended settings and the web UI off.

    ``conf`` adds settings, with dots written as double underscores
    (``spark__sql__warehouse__dir="/tmp/wh"``).
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
