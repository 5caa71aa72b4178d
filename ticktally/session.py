"""Session helpers: shared storage for stored tables and streaming progress."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Stored tables, streaming checkpoints and lineage cuts live there, so they
    survive the loss of any executor. The setting is read from the session
    (or the context's checkpoint directory) and registered as the context's
    checkpoint directory for ``DataFrame.checkpoint``. A session without it
    uses a folder in its warehouse, which is shared as well.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None)
    jdir = sc._jsc.sc().getCheckpointDir()
    current = jdir.get() if jdir.isDefined() else None
    if not path:
        path = current
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set(CHECKPOINT_CONF, path)
    if current is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ticktally/{job}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of the parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")
