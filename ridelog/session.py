"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

DEFAULT_CONF = {
    **UTC_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "ridelog", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone so dates, hours and text render in UTC."""
    for k, v in UTC_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and stream checkpoints.

    Uses the cluster's ``spark.checkpoint.dir`` when set. Only when it is unset
    (a local session, as in tests) a fresh folder on the session's default file
    system is named and registered, so driver and executors see the same one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    jvm = spark._jvm
    fresh = jvm.org.apache.hadoop.fs.Path(f"/tmp/ridelog-{uuid.uuid4().hex}")
    shared = fresh.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(fresh).toString()
    spark.sparkContext.setCheckpointDir(shared)
    spark.conf.set("spark.checkpoint.dir", shared)
    return shared


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder that no other run can name."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ship_by_value(*modules) -> None:
    """Send the code of these modules with each Python UDF.

    Python tasks then need only PySpark on the executors, not this package.
    """
    from pyspark import cloudpickle

    for m in modules:
        cloudpickle.register_pickle_by_value(m)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, on any Hadoop-compatible file system."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
