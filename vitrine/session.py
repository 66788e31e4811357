"""Session settings the jobs rely on, and where they keep durable state.

All dates in the warehouse are UTC dates, so jobs pin the session time zone.
Durable state (written tables, stream checkpoints, lineage cuts) lives under a
shared folder: ``spark.vitrine.warehouse.dir`` when set, otherwise a
``vitrine`` folder below ``spark.checkpoint.dir``.  Only a local session
without either setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.vitrine.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so that ``to_date`` gives UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster must name one in ``spark.checkpoint.dir``; a local session
    without it gets a new private folder, which is then set on the context.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running vitrine jobs on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="vitrine-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return spark.sparkContext.getCheckpointDir() or folder


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the written warehouse tables."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit
    folder = checkpoint_dir(spark).rstrip("/") + "/vitrine"
    spark.conf.set(WAREHOUSE_CONF, folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path below the warehouse for job-private state such as stream checkpoints."""
    return warehouse_dir(spark).rstrip("/") + "/_state/" + name


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``vitrine`` importable on the Python workers (once per context)."""
    sc = spark.sparkContext
    if getattr(sc, "_vitrine_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="vitrine-pkg-")
    archive = os.path.join(folder, "vitrine.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._vitrine_shipped = True
