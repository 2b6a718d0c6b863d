"""Session-level helpers: where jobs may write, and size-checked broadcasts.

Jobs that cut lineage or write intermediate tables use the shared folder named by the
``spark.checkpoint.dir`` setting, so that the files survive the loss of any executor. A folder
is only created here when the setting is absent and Spark runs in local mode (one machine), as
in tests and single-node runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row limits under which a dimension table is broadcast. Beyond them the join shuffles.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, creating one only in local mode."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
            "checkpoints and intermediate tables"
        )
    path = tempfile.mkdtemp(prefix="locusforge-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table in the shared folder and
    reading it back.

    The plan runs once (an RDD checkpoint would run it twice unless cached), the written table
    survives the loss of any executor, and later stages read only the columns they need.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    schema = df.schema
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    row_bytes: int = 64, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its measured row count keeps it under the size limits.

    ``row_bytes`` is the caller's bound on one row's size. Above either limit the frame is
    returned unchanged and the planner uses a shuffle join.
    """
    n = df.count()
    if n <= max_rows and n * row_bytes <= max_bytes:
        return F.broadcast(df)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API (local, HDFS, S3...)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark itself resolves it, so that tasks which open files by
    name use the cluster's default file system and not their own disk."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p)
    return full.toUri().getPath() if full.toUri().getScheme() == "file" else full.toString()


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Make the folder ``path`` (and its parents) if it is missing."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        fs.mkdirs(p)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local folders can be listed from Python."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def list_files(path: str, suffix: str = "") -> list[str]:
    """List data files of a local output folder (used only for local round-trip checks)."""
    root = local_path(path)
    out = []
    for dirpath, _, files in os.walk(root):
        for f in files:
            if f.startswith((".", "_")):
                continue
            if suffix and not f.endswith(suffix):
                continue
            out.append(os.path.join(dirpath, f))
    return sorted(out)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``locusforge`` importable in Python workers (once per application).

    The package is zipped in memory, written into the shared folder through Hadoop's file
    system API (so it works on HDFS or object stores, never a machine-local temp folder), and
    added with ``addPyFile``, which distributes it to every executor; jobs that run Arrow UDFs
    call this before planning them.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, files in os.walk(pkg_root):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.join("locusforge", os.path.relpath(full, pkg_root)))
    target = f"{shared_dir(spark)}/locusforge-{uuid.uuid4().hex[:8]}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
