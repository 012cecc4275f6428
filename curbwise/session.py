"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Hours, dates and days of week are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Bytes of compressed files that a task reads, and bytes of the input for each shuffle partition.
READ_BYTES = 32 << 20
SHUFFLE_BYTES = 8 << 20


def use_bounded_tasks(lines: DataFrame) -> DataFrame:
    """Keeps tasks on ``lines`` small however many lines there are; returns ``lines``.

    Sorting and merging lines takes several times their compressed size in
    memory. So files are read in small splits, and shuffles start with
    partitions in proportion to the input; adaptive execution joins those that
    turn out small, up to the same size. Smaller splits and sizes and more
    partitions set before stay.
    """
    spark = lines.sparkSession
    settings = spark._jsparkSession.sessionState().conf()
    if settings.filesMaxPartitionBytes() > READ_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(READ_BYTES))
    joined = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(joined)) > SHUFFLE_BYTES:
        spark.conf.set(joined, str(SHUFFLE_BYTES))
    size = int(str(lines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    parts = max(settings.defaultNumShufflePartitions(), min(size // SHUFFLE_BYTES, 10_000))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))
    return lines


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a folder of its own; a cluster must name one.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    path = tempfile.mkdtemp(prefix="curbwise-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/curbwise/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (once per application).

    Jobs that run Python on executors (``applyInPandas``) need the package
    there; a cluster normally has it installed, otherwise it is zipped in
    memory, staged in the shared folder and sent with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    target = f"{new_output_dir(spark, 'pyfiles')}/curbwise.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
