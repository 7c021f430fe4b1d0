"""Where jobs keep the tables they write and the data they checkpoint.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
it is read from the session and never replaced.  A path without a scheme is
left to Spark, which resolves it against its default file system.  Only a
local session that names no folder gets a temporary one.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Whether Spark deletes a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    A local session without one gets a temporary folder; any other session
    raises ``ValueError``, since its executors would each write to their own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = "file://" + tempfile.mkdtemp(prefix="tollgate-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    The path does not exist yet; the first write creates it.  Each call gives a
    new path, so runs never overwrite one another.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/tollgate/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names, by default Spark's."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


@contextmanager
def dropping_shuffles(spark: SparkSession):
    """Within this block the shuffle files of each query are deleted as soon as it ends."""
    kept = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, kept)


def materialize(df: DataFrame, name: str = "materialized", by: str | None = None) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table in the shared folder.

    Used where a result feeds several actions, or where a later write changes
    the data the plan reads (the published table is read and then appended
    to).  The plan runs once; the result is read back columnar, so later
    readers prune columns and push filters down, and a lost executor only
    costs re-reading files, not recomputing the plan.  The plan's shuffle files
    are deleted at once, the table by ``discard`` or when the Spark application ends.

    With ``by`` the table is kept in buckets of that column, as many as a shuffle has
    partitions.  Joins on the column then read it as it lies, and only the other side is shuffled.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    listed = path.rsplit("/", 1)[-1].replace("-", "_") if by else None  # Spark keeps bucket layouts in its catalog
    with dropping_shuffles(spark):
        writer = df.write.option("compression", "zstd")
        if by:
            writer.format("parquet").option("path", path).bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), by).saveAsTable(listed)
        else:
            writer.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    table = spark.table(listed) if by else spark.read.schema(df.schema).parquet(path)
    table.written_to, table.listed_as = path, listed
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(table.written_to)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        if table.listed_as:
            spark.sql(f"DROP TABLE IF EXISTS {table.listed_as}")


def with_row_keys(df: DataFrame, name: str = "keyed_rows") -> DataFrame:
    """``df`` with a unique, never null ``_row``, written so that every later read finds the same keys."""
    return materialize(df.withColumn("_row", F.monotonically_increasing_id()), name)
