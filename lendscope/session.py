"""Where jobs keep their tables, exports and streaming checkpoints.

Every output lives under one shared root so that a job survives the loss of
any executor or of the driver host: the root is the folder the cluster names
in ``spark.checkpoint.dir`` (or ``lendscope.warehouse.dir`` when a separate
warehouse is wanted). Outputs for one input folder sit under a stable,
input-specific sub-folder, so a rerun replaces them rather than adding to them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "lendscope.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or "
            f"{WAREHOUSE_CONF}) to a location every executor can reach."
        )
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of all lendscope outputs."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark) + "/lendscope"


def input_tag(data_dir: str) -> str:
    """Short, stable name for an input folder: its base name and a digest."""
    norm = data_dir.rstrip("/")
    base = os.path.basename(norm) or "input"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Location of one output of a job run over ``data_dir``."""
    return "/".join([warehouse_root(spark), input_tag(data_dir), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable with the configured shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
