"""Session helpers: where jobs write their tables, and a ready-made session.

Jobs that persist results (staging copies, versions, stream checkpoints) write
below one shared folder.  On a cluster that folder must be visible to every
executor and survive executor loss, so it is taken from the session's
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh private folder, created here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``) is used as is.  A local session without
    one gets a new folder of its own; a cluster session without one is an
    error, since a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, object store) "
            "before running jobs that persist tables"
        )
    folder = tempfile.mkdtemp(prefix="scrubline-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for tables written by this library."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "scrubline", *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh, never used path for one run of ``job``."""
    return workspace(spark, job, uuid.uuid4().hex)


def local_session(app: str = "scrubline", cores: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect.

    Adaptive execution re-plans joins and partition counts from measured sizes
    and splits skewed join partitions; the UI is off.
    """
    cores = cores or int(os.environ.get("SCRUBLINE_CORES", "8"))
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def cut_lineage(df):
    """Persist ``df`` in the shared checkpoint folder and return it read back.

    Later plans read the saved rows instead of recomputing the whole lineage,
    and a lost executor does not force a recomputation from the sources.  The
    rows are written once as Parquet (a reliable ``checkpoint()`` would compute
    them twice and store them without columnar pruning).  All copies of an
    application lie in one folder named for it, which may be deleted once it ended.
    """
    spark = df.sparkSession
    path = new_run_path(spark, f"cuts/{spark.sparkContext.applicationId}")
    df.write.mode("errorifexists").parquet(path)
    # The schema is known, so no job reads it from the files.
    return spark.read.schema(df.schema).parquet(path)
