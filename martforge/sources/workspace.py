"""Shared work folders under the cluster's checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting is required: a folder every executor can reach.
    Only a local-mode session, whose executors share one machine, gets a
    fresh temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="martforge-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder: materialised once, lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
