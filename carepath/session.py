"""Session settings and the shared folder that written tables live in."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a cluster job of this library expects.  AQE re-plans joins and
# shuffles at run time: it coalesces small partitions, turns joins whose
# measured side fits under the broadcast threshold into broadcast joins and
# splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}

_OWN_CHECKPOINT_DIRS: dict[str, str] = {}


def build_session(app_name: str = "carepath", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else the one given to ``setCheckpointDir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh private folder
    (and Spark's checkpoint directory is pointed at it), which is how tests
    run.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    app = sc.applicationId
    if app in _OWN_CHECKPOINT_DIRS:
        return _OWN_CHECKPOINT_DIRS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared "
            "storage that all executors can read and write")
    path = tempfile.mkdtemp(prefix="carepath-checkpoints-")
    sc.setCheckpointDir(path)
    _OWN_CHECKPOINT_DIRS[app] = path
    return path


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs
    never share a path while reruns on the same input replace their output."""
    norm = os.path.normpath(str(data_dir))
    base = os.path.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for a written table derived from ``data_dir``."""
    return "/".join([checkpoint_root(spark), "carepath", dataset_tag(data_dir), *parts])


def run_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A new folder for a table of this run only: results of earlier runs on the same input stay readable."""
    return output_dir(spark, data_dir, *parts, uuid.uuid4().hex)
