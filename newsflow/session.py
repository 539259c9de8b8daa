"""Session helpers: build a session for the command-line jobs and find shared work folders.

Intermediate tables, checkpoints of streams and cut lineages go below the folder the
cluster names in ``spark.checkpoint.dir``; that folder is on shared storage, so any
executor can read what another wrote and a lost executor costs a recompute, not a
result.
"""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

#: Spark's setting that removes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Where the tables that ``store`` made in this process lie.
_STORED: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def build_session(app_name: str, master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder; a local session without one gets a folder below its warehouse."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and sc.master.partition("[")[0] == "local":
            configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if configured:
            sc.setCheckpointDir(configured)
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run of a job."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    This cuts the lineage, and the rows survive the loss of the executors that made them.
    Nothing reads the shuffles behind the rows again, so their files go at once; a job of
    many steps needs the disk of its largest step, not of all steps together.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/rows"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    stored = spark.read.schema(df.schema).parquet(path)
    _STORED[stored] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Remove the files of a table that ``store`` returned; nothing may read it, or what derives from it, again."""
    sc = stored.sparkSession.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(_STORED.pop(stored))
    path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
