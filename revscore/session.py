"""Session-level settings the jobs rely on: the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        conf = tempfile.mkdtemp(prefix="revscore-")
        spark.conf.set("spark.checkpoint.dir", conf)
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write when the caller names no location."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return root.rstrip("/") + "/revscore-tables"


def job_location(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back.

    Cuts lineage and fixes the rows and their partitioning, so that several
    later passes see exactly the same data (needed when a plan uses
    partition ids or positions).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
