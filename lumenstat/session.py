"""Session helpers and the locations jobs write to."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lumenstat",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Calendars are computed in UTC, so the session time zone is pinned.
    Adaptive execution is on: it coalesces small shuffle partitions and splits
    skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage is cut by writing there, never to a machine-local folder. When
    the setting is missing the context's checkpoint folder is used if one was
    set. A session on one machine may do without: it gets a folder under the
    warehouse directory, which is then registered with the context. On a
    cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Root under which jobs write their tables: ``lumenstat.output.dir`` if
    set, otherwise the session's warehouse directory."""
    return _conf(spark, "lumenstat.output.dir") or _conf(spark, "spark.sql.warehouse.dir")


def _tag(source: str) -> str:
    """Short stable tag of an input location (URIs are kept as written)."""
    name = source if "://" in source else os.path.abspath(source)
    return hashlib.sha1(name.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_location(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job's tables over one input.

    The folder depends on the input path, so runs over different inputs never
    share streaming progress or partitions.
    """
    return f"{output_root(spark).rstrip('/')}/lumenstat/{job}/{_tag(source)}"


def stream_checkpoint(spark: SparkSession, job: str, source: str, sink: str) -> str:
    """Checkpoint folder of a streaming job, under the shared
    ``spark.checkpoint.dir``. Progress belongs to one (input, sink) pair, so
    the folder is keyed by both: a new sink starts from the beginning."""
    return f"{checkpoint_root(spark).rstrip('/')}/lumenstat/{job}/{_tag(source)}-{_tag(sink)}"
