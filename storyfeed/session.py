"""Session settings and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the package relies on.  Dates of posts are computed
# from epoch seconds, so results do not depend on the session time zone; UTC
# is still pinned so that printed timestamps read the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Folders made for sessions that name no checkpoint directory, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "storyfeed", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent, the folder given to ``setCheckpointDir``
    counts.  Without either (a local test session), a fresh folder is created
    and registered as the session's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        app = spark.sparkContext.applicationId
        root = _LOCAL_ROOTS.get(app) or spark.sparkContext.getCheckpointDir()
        if root is None:
            root = _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="storyfeed-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/storyfeed/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names one file, on any file system Hadoop can reach."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file on any file system Hadoop can reach."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop_path)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_texts(spark: SparkSession, folder: str) -> list[str]:
    """The contents of the small files directly in ``folder``, by name; none if there is no such folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    texts = []
    for status in sorted(fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else [], key=lambda s: s.getPath().getName()):
        stream = fs.open(status.getPath())
        try:
            texts.append(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
    return texts


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Applications the package has already been shipped to.
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python tasks on every executor.

    Steps that run Python inside tasks (such as Arrow-batched listing and
    reading) need the package on the executors, as
    ``spark-submit --py-files`` would provide.  The package is zipped in
    memory once per application, written to the shared checkpoint folder and
    added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{checkpoint_root(spark)}/storyfeed-package-{uuid.uuid4().hex}.zip"
    jvm = context._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    context.addPyFile(target)
    _SHIPPED.add(context.applicationId)


def cut_lineage(df):
    """Write ``df`` to the session's checkpoint directory and continue from there.

    Used where a DataFrame is read twice and both reads must see the same
    rows (generated ids, listings), or where a long lineage would be
    recomputed after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df):
    """Spread a batch input that arrives in fewer partitions than there are cores.

    A small table is often one file and one task, which leaves per-row
    parsing and tagging on a single core.  Inputs that already have a
    partition per core (any large input) are returned unchanged, so this
    never adds a shuffle at scale.  Streaming inputs are left alone.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
