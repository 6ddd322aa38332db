"""Session helpers: building a session, the checkpoint folder and job output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "leadspark.output.dir"


def build_session(master: str | None = None, shuffle_partitions: int = 8, app: str = "leadspark") -> SparkSession:
    """A session with the settings the jobs are written for (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder the cluster names (``spark.checkpoint.dir`` or one already set on the
    context). Only a local session without one gets a fresh folder of its own; a cluster
    session without a shared checkpoint folder is an error, because lineage cuts must
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadspark-checkpoint-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``leadspark.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return os.path.join(ensure_checkpoint_dir(spark), "outputs")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the output root for one run of ``job``."""
    return os.path.join(output_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def numbers_in(spark: SparkSession, folder: str) -> list[int]:
    """The numbers claimed in ``folder``, ascending; none if it doesn't exist."""
    at = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(int(x.getPath().getName()) for x in files.listStatus(at)) if files.exists(at) else []


def _create_new(spark: SparkSession, path: str) -> bool:
    """Creates an empty file; False if it exists. Of callers at the same time, one gets True."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(at.getParent())
    if files.getUri().getScheme() == "file":  # Hadoop looks for a local file before it creates it, which leaves a gap
        try:
            os.close(os.open(at.toUri().getPath(), os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True
    try:
        files.create(at, False).close()
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def claim_number(spark: SparkSession, folder: str, number: int | None = None, above: int = 0) -> int | None:
    """Claims ``number``, or else the next free one above ``above`` and all claimed so far.

    A claim is an empty file that only one caller can create, so runs at the same time get different
    numbers. Returns None if ``number`` was claimed before.
    """
    wanted = number or max([above, *numbers_in(spark, folder)]) + 1
    while not _create_new(spark, os.path.join(folder, str(wanted))):
        if number is not None:
            return None
        wanted += 1
    return wanted
