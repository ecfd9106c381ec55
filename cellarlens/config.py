"""Session-level settings shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The cluster names its shared folder in ``spark.checkpoint.dir``.  When the
    setting is missing and Spark runs in local mode, a fresh private folder is
    created and registered, so local runs and tests work without setup.  On a
    cluster without the setting this raises, because a machine-local folder
    would not be visible to the executors.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="cellarlens-")
        spark.conf.set(CHECKPOINT_CONF, base)
        spark.sparkContext.setCheckpointDir(base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), *parts]) if parts else base


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the shared directory for one job run."""
    return shared_dir(spark, "cellarlens", kind, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable (see :func:`shared_dir`)."""
    shared_dir(spark)


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Arrow-batched Python steps (isolation forest, Shapley values, t tails)
    run functions defined here; workers import them by module name.
    """
    import shutil

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = tempfile.mkdtemp(prefix="cellarlens-pkg-")
    archive = shutil.make_archive(os.path.join(base, "cellarlens"), "zip",
                                  os.path.dirname(pkg_dir), "cellarlens")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
