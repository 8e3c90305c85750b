"""Session helpers: a sensible local session for tests and tools, and the shared scratch root.

Every job that needs scratch space (built files, streaming checkpoints, versioned tables) places it
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, never a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings every tidemark job relies on: UTC session time and adaptive execution.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with tidemark's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when it is unset: scratch data must live on storage every executor can reach.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; tidemark needs a shared folder for scratch data")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


#: Tasks a core gets when the files of a read are listed.
LISTING_TASKS = 4


@contextmanager
def many_paths(spark: SparkSession) -> Iterator[None]:
    """Reads opened inside list their paths in a few tasks per core. By default each path is a task of its own, up to 10,000
    for every read, and starting so many takes far longer than the listing."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), max(32, LISTING_TASKS * spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def ship_package(spark: SparkSession) -> None:
    """Make the ``tidemark`` package importable on executors by shipping it as a zip (once per context).

    Python UDFs and ``mapInPandas`` functions are pickled by reference to their module, so every
    Python worker must be able to import the package.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tidemark_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="tidemark-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    sc._tidemark_shipped = True


def ensure_importable() -> None:
    """Ship the package to Python workers of the active session, once, unless it is installed there.

    Operators that run Python on executors call this when they build their plan. A package installed
    into the interpreter's site-packages is taken to be installed on the executors as well.
    """
    import os
    import site

    here = os.path.dirname(os.path.abspath(__file__))
    roots = [os.path.abspath(p) for p in site.getsitepackages() + [site.getusersitepackages()]]
    if any(here.startswith(r + os.sep) for r in roots):
        return
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
