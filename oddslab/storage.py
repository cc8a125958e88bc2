"""Where jobs write tables, checkpoints and streaming state.

All written output lives under one root on shared storage: the session's
checkpoint directory when the cluster names one, else a folder inside the
SQL warehouse directory.  Each job run gets its own fresh sub-folder so runs
never collide and nothing is ever deleted.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import SparkSession

_ROOT_CONF = "spark.oddslab.output.dir"


def output_root(spark: SparkSession) -> str:
    """Shared folder for this library's written tables.

    Order of preference: ``spark.oddslab.output.dir``, the checkpoint
    directory set on the session (``spark.checkpoint.dir``), then
    ``<spark.sql.warehouse.dir>/oddslab``.  On a cluster a machine-local
    warehouse is refused.
    """
    explicit = spark.conf.get(_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/oddslab"
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse.startswith(("file:", "/")) and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"set {_ROOT_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return warehouse + "/oddslab"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
