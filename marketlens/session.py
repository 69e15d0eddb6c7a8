"""Session helpers: the shared work folder and a default session builder."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised intermediate tables.

    Uses the session's checkpoint directory (``spark.checkpoint.dir``) itself, so
    that a later application finds earlier outputs and stream progress. It
    on a cluster must be a shared file system. Only a local-mode session
    without one gets a private folder of its own; a cluster session without a
    checkpoint directory is a configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark adds a folder of its own for each application.
        return re.sub(r"/[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}/*$", "", current.rstrip("/"))
    if sc.master.startswith("local"):
        if sc.applicationId not in _LOCAL_WORK_DIRS:
            _LOCAL_WORK_DIRS[sc.applicationId] = tempfile.mkdtemp(prefix="marketlens-work-")
        return _LOCAL_WORK_DIRS[sc.applicationId]
    raise RuntimeError("marketlens needs spark.checkpoint.dir set to a shared folder on a cluster")


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in that system's full notation."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files, files.makeQualified(found)


def dataset_token(spark: SparkSession, data_dir: str) -> str:
    """A short stable name for an input folder, used to key derived tables."""
    return hashlib.sha1(str(hadoop_path(spark, data_dir)[1]).encode("utf-8")).hexdigest()[:16]


def dataset_version(spark: SparkSession, data_dir: str) -> str:
    """Changes when a table of the folder is replaced, added or removed."""
    files, path = hadoop_path(spark, data_dir)
    entries = sorted((str(s.getPath()), s.getLen(), s.getModificationTime()) for s in files.listStatus(path))
    return hashlib.sha1(repr(entries).encode("utf-8")).hexdigest()[:16]


def build_session(app_name: str = "marketlens", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed join partitions (one seller, zip or
    buyer can hold a large share of rows).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


# Half the size of Spark's default on ids in hexadecimal digits.
COMPRESSION = "zstd"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TABLES: set[str] = set()


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage: write ``df`` once as a Parquet table in the shared work folder.

    Used where a plan is read several times (iterative algorithms, stages
    feeding both a global statistic and the row-level plan). A written table
    rather than an RDD checkpoint: the write goes through adaptive execution
    (small outputs become few files), the read splits by file size, and later
    reads prune columns and push filters into the scan. The table survives
    the loss of any executor, so the shuffle files behind it are removed as
    soon as it is complete. :func:`release` removes the table itself; what is
    still there when the application ends goes then.
    """
    spark = df.sparkSession
    folder = f"{name}-{uuid.uuid4().hex}"
    path = f"{work_dir(spark)}/marketlens/tables/{folder}"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=COMPRESSION)
    finally:
        spark.conf.set(_CLEANUP, before)
    _TABLES.add(folder)
    files, place = hadoop_path(spark, path)
    files.deleteOnExit(place)
    return spark.read.schema(df.schema).parquet(path)


def release(*tables: DataFrame) -> None:
    """Remove tables that :func:`materialize` wrote in this run and that nothing will read again."""
    for table in tables:
        folders = {f.rsplit("/", 2)[0] + "/" + f.rsplit("/", 2)[1] for f in table.inputFiles()}
        for folder in folders:
            token = folder.rsplit("/", 1)[1]
            if token in _TABLES:
                files, path = hadoop_path(table.sparkSession, folder)
                files.delete(path, True)
                _TABLES.discard(token)
