"""Session setup and the shared folders a job writes to."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "sluice.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "sluice",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the warehouse jobs.

    Times in the data carry no zone, so the session zone is pinned to UTC; the
    parsing functions do not depend on it, but display and date arithmetic do.
    Adaptive execution re-plans joins and shuffle partition counts at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and stream progress.

    The cluster names it in ``spark.checkpoint.dir``. A session without that
    setting (a laptop, a test) falls back to the SQL warehouse folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the RDD checkpoint folder, setting one under the shared root only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = _join(shared_root(spark), "sluice-checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def source_slug(source_dir: str) -> str:
    """A short, stable folder name for one source folder (its base name plus a hash)."""
    base = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.basename(source_dir.rstrip("/")) or "source")
    digest = hashlib.md5(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Where the warehouse built from ``source_dir`` writes its tables.

    ``sluice.warehouse.dir`` overrides the location; otherwise the tables go to
    ``<shared root>/sluice-warehouse/<source slug>`` so that warehouses built
    from different sources never overwrite each other.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    root = configured or _join(shared_root(spark), "sluice-warehouse")
    return _join(root, source_slug(source_dir))


def table_path(spark: SparkSession, source_dir: str, layer: str, name: str) -> str:
    return _join(output_root(spark, source_dir), layer, name)
