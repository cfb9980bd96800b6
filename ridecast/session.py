"""Session-level helpers: shared work folders and table loading."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh private folder, because on a
    cluster a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridecast-ckpt-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def is_inside(child: str, parent: str) -> bool:
    """True when path ``child`` equals or lies below ``parent``, with or without ``file:`` before either."""
    c, p = (re.sub("^file:/+", "/", path).rstrip("/") + "/" for path in (child, parent))
    return c.startswith(p)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Python UDFs refer to library functions by module name, so executors need
    the package; it is zipped from the installed source and added with
    ``addPyFile``, the standard way to distribute Python code to a cluster.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    fd, zpath = tempfile.mkstemp(prefix="ridecast-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)
