"""Session helpers: a tuned SparkSession and the shared folder for job outputs.

Jobs that write (exports, archives, stream checkpoints) place their output
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder
is shared by every executor, unlike a machine-local temporary folder, so a
lost executor never takes committed output with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Target size of one shuffle partition; small enough to sort and aggregate in
# executor memory without heavy spilling, large enough to keep task counts sane.
PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(shuffle_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Initial shuffle partition count for an expected shuffle volume.

    Adaptive execution later coalesces partitions that come out small, so it
    is safer to start high than low.
    """
    return max(1, -(-shuffle_bytes // partition_bytes))


def build_session(master: str | None = None, app_name: str = "orderlens",
                  shuffle_partitions: int | None = None,
                  expected_shuffle_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on.

    Give ``shuffle_partitions`` directly, or ``expected_shuffle_bytes`` (about
    the size of the largest table read, e.g. ``document_item``) to size them at
    128 MB each; adaptive execution then coalesces small partitions towards the
    same advisory size and splits skewed ones at run time.
    """
    if shuffle_partitions is None and expected_shuffle_bytes:
        shuffle_partitions = shuffle_partitions_for(expected_shuffle_bytes)
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(PARTITION_BYTES)))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  When the setting is absent and Spark
    runs in local mode (a laptop or a test), a fresh folder is created and set;
    on a cluster a missing setting is an error, because a folder local to the
    driver machine would not be visible to executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="orderlens-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: it needs the context's checkpoint dir."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Jobs with pandas UDFs or ``mapInPandas`` run package code on executors.
    When the package is not installed there, it is zipped in memory, written
    to the shared folder and distributed with ``addPyFile``, as ``--py-files``
    would.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    target = f"{shared_dir(spark)}/code/{uuid.uuid4().hex}/orderlens.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(hpath)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
