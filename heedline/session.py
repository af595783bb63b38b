"""Session helpers: a configured SparkSession and the shared storage folder."""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "heedline",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the pipeline.

    The pipeline is defined in UTC, with ANSI semantics and adaptive query
    execution (runtime partition coalescing, skew-join splitting and
    broadcast conversion from measured shuffle sizes).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: days, hours and ids are UTC-defined."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Iterative jobs cut lineage there and jobs keep their stored tables under it,
    so it must be a folder that all machines share.  If none is set, a local
    session gets a new temporary folder, and a cluster session an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if re.match(r"local(\[|$)", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="heedline-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def store_dir(spark: SparkSession, source_root: str, *parts: str) -> str:
    """Folder for tables a job stores for one source root.

    ``heedline.store.dir`` wins when set; otherwise tables live under the
    shared checkpoint folder.  The source root's path is hashed into the
    folder so that different inputs never share stored tables.
    """
    base = spark.conf.get("heedline.store.dir", None) or f"{checkpoint_dir(spark)}/heedline-store"
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([base.rstrip("/"), tag, *parts])
