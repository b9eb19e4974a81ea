"""Spark session settings the operators rely on.

The operators assume UTC session time (all day and month buckets are UTC) and
ANSI mode (Spark's default). ``configure`` applies these to an existing session;
``local_session`` builds a single-machine session for development and tests.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every operator expects."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(
    app_name: str = "mercato",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session for development: UTC, AQE on, UI off.

    A checkpoint folder is only created when the session has none configured.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Recording the Python line of each column expression takes most of the time that plans need to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir or tempfile.mkdtemp(prefix="mercato-ckpt-"))
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is; without
    it and without a fallback this raises, since a local folder would not be shared. A
    session on one machine gets a new temporary folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if fallback is None and re.match(r"local($|\[)", spark.sparkContext.master):
        fallback = tempfile.mkdtemp(prefix="mercato-ckpt-")
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set; configure a shared folder")
    path = fallback
    os.makedirs(path, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path
