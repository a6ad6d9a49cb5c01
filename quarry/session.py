"""Session settings the jobs rely on, and where they keep their working files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, adaptive execution and the UI off.

    ``checkpoint_dir`` names the shared folder for checkpoints and job outputs
    when the cluster does not set ``spark.checkpoint.dir`` itself.
    """
    builder = SparkSession.builder.appName(app)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC: days, weeks and payload times are UTC by definition."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, staged tables and stream sinks under it, never on a
    machine-local path. Without the setting, the folder given to
    ``SparkContext.setCheckpointDir`` is used.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return base.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/quarry/{label}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder and go on from there.

    Later steps read the stored rows, so they neither repeat the work nor lose it with an executor.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def write_file(spark: SparkSession, target: str, data: bytes) -> None:
    """Write a new file through the file system that Spark uses for ``target``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``quarry`` importable by Python workers, as ``--py-files`` would.

    Jobs with Python running on executors (UDFs, keyed state, per-row sinks)
    call this first. The package is zipped once per application into the shared
    folder and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    import quarry

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(quarry.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(root):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(folder, n)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = work_dir(spark, "package") + "/quarry.zip"
    write_file(spark, target, buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
