"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and Arrow for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.ui.enabled": "false",
    # Page tables hold large HTML values; smaller columnar batches keep one
    # batch of pages per task well inside executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "marquee", extra: dict | None = None,
                  driver_memory: str | None = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Without ``master`` the job's own configuration decides where it runs, and
    a plain Python process runs on the local machine. In local mode the
    driver's heap holds every task, so ``driver_memory`` applies when this call
    starts the JVM, and 8 shuffle partitions are enough. On a cluster neither
    is set unless asked for.
    """
    builder = SparkSession.builder.appName(app_name)
    conf = dict(DEFAULT_CONF)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        shuffle_partitions = shuffle_partitions or 8
        if driver_memory:
            conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set in a local session, a folder under the session's
    warehouse directory is registered as the checkpoint folder. Elsewhere a
    missing setting is an error, as executors would write to their own disks.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = "/".join([checkpoint_root(spark), "marquee", *parts])
    return f"{base}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later plans read the checkpointed data instead of repeating (and
    re-planning) the whole computation, and the data survives the loss of
    the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
