"""Session settings, table access and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "civicspark", **conf) -> SparkSession:
    """A session with adaptive execution, UTC session time and no web UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Give a setting of the session another value, until the block ends."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def smaller_tasks(spark: SparkSession, size: int) -> Iterator[None]:
    """Let tasks read at most `size` bytes of tables or shuffled rows, until the
    block ends. Sizes that are lower already stay."""
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
            stack.enter_context(setting(spark, key, min(size, as_bytes(spark.conf.get(key)))))
        yield


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table `name` stored as `{source}/{name}.parquet`."""
    ensure_shared_dir(spark)
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def ensure_shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It comes from the session: the context's checkpoint folder, else
    `spark.checkpoint.dir`. Only a local-mode session (tests, a laptop)
    with neither set gets a fresh temporary folder; on a cluster the
    setting is required, never a machine-local folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and sc.master.startswith("local"):
            path = tempfile.mkdtemp(prefix="civicspark-")
        if not path:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that `path` names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def table_state(spark: SparkSession, source: str, name: str) -> tuple[int, int, int]:
    """Bytes, files and last change of a table: another once it is rewritten."""
    where = spark._jvm.org.apache.hadoop.fs.Path(f"{source.rstrip('/')}/{name}.parquet")
    store = where.getFileSystem(spark._jsc.hadoopConfiguration())
    content = store.getContentSummary(where)
    return content.getLength(), content.getFileCount(), store.getFileStatus(where).getModificationTime()


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{ensure_shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
