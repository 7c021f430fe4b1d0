"""Reading and writing the engine's tables.

Parquet folders are the default store; catalog table names and database tables
(``JdbcTable``) work wherever a source or target is accepted.  Reads declare the columns they need so that
Catalyst prunes the scan; writes go through Spark's batched writers.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from tollgate.schemas import PUBLISHED_COLUMNS, STAGED_COLUMNS
from tollgate.workspace import dropping_shuffles, materialize, path_exists

#: Masked keys are hex digits, which this codec stores in half the space.
COMPRESSION = "zstd"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``, optionally only ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


@dataclass(frozen=True)
class JdbcTable:
    """A database table, reached through Spark's JDBC reader and writer.

    ``options`` go to Spark unchanged.  To read in parallel give ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions``; without them Spark reads
    through a single connection.
    """

    url: str
    table: str
    options: dict = field(default_factory=dict)

    def spark_options(self) -> dict:
        return {**self.options, "url": self.url, "dbtable": self.table}


def is_path(name: str) -> bool:
    return "/" in name or name.endswith(".parquet")


def scan_table(spark: SparkSession, source: str | JdbcTable, columns=None) -> DataFrame:
    """Read a whole table from a Parquet path, a catalog table name or a database."""
    if isinstance(source, JdbcTable):
        df = spark.read.format("jdbc").options(**source.spark_options()).load()
    elif is_path(source):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, target: str | JdbcTable, mode: str) -> None:
    """Write ``df`` to a Parquet path, a catalog table name or a database table.

    Overwriting a database table empties it and keeps its definition.
    """
    if isinstance(target, JdbcTable):
        df.write.format("jdbc").mode(mode).options(truncate="true", **target.spark_options()).save()
    elif is_path(target):
        df.write.mode(mode).option("compression", COMPRESSION).parquet(target)
    else:
        df.write.format("parquet").mode(mode).saveAsTable(target)


def published_key_scan(spark: SparkSession, source: str, key: str = "transaction_id", **kwargs) -> DataFrame:
    """Only the key column of the whole published table, for the duplicate guard."""
    return scan_table(spark, source, [key], **kwargs)


def staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staged_transactions", STAGED_COLUMNS)


def published(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "published_transactions", PUBLISHED_COLUMNS)


def stage_batch(df: DataFrame, target: str | JdbcTable, ingested_at=None) -> None:
    """Replace the staging table at ``target`` with ``df``: overwrite, never append.

    When ``ingested_at`` is given and the batch has no load time yet, it is
    added, as the database default would in a row-oriented store.
    """
    if ingested_at is not None and "ingested_at" not in df.columns:
        df = df.withColumn("ingested_at", F.lit(ingested_at).cast("timestamp_ntz"))
    write_table(df, target, "overwrite")


def append_rows(df: DataFrame, target: str | JdbcTable, row_count: int | None = None) -> int:
    """Append ``df`` to ``target``; write nothing at all when it has no rows.

    ``row_count`` may carry a count already taken (metrics are taken before the
    write, because the appended table is often the one the rows were diffed
    against).  Returns the number of rows appended.
    """
    n = df.count() if row_count is None else row_count
    if n == 0:
        return 0
    write_table(df, target, "append")
    return n


def append_and_read(spark: SparkSession, table: AppendOnlyTable | BucketedTable, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``table`` and return them as read back from the files that this added.

    The rows are computed and written once, even if they are computed from the table itself.
    What is returned can be read until the table's content is replaced.
    """
    before = set(table.read(spark).inputFiles())
    with dropping_shuffles(spark):
        table.store(rows)
    added = [unquote(file) for file in table.read(spark).inputFiles() if file not in before]
    return spark.read.schema(rows.schema).parquet(*added) if added else spark.createDataFrame([], rows.schema)


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table stored as read-only base files plus one folder this engine appends to.

    The base is the table as it stood (for example an earlier snapshot); all
    writes go to the append folder.  Reading combines both.  The folder is created
    empty with the table's schema, so the table is readable before the first append.

    ``replace`` writes the table's new content to a folder of the next ``generation``
    and only then empties the one before, so a stop in between loses nothing.  From then on
    the base is no longer read; its files belong to others and stay as they are.
    """

    base: tuple
    folder: str
    generation: int = 0
    keys_partitioned = False

    @property
    def appends(self) -> str:
        return self._folder_of(self.generation)

    def _folder_of(self, generation: int) -> str:
        return f"{self.folder}.{generation}" if generation else self.folder

    @property
    def erased(self) -> str:
        """Where the keys of erased rows are listed."""
        return f"{self.folder}.erased"

    @classmethod
    def create(cls, spark: SparkSession, folder: str, schema: T.StructType, base=()) -> "AppendOnlyTable":
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(folder)
        return cls(tuple(base), folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, schema: T.StructType, base=()) -> "AppendOnlyTable":
        """The table kept in ``folder``, created on first use, in its latest complete generation."""
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            return cls.create(spark, folder, schema, base)
        table = cls(tuple(base), folder)
        while path_exists(spark, f"{table._folder_of(table.generation + 1)}/_SUCCESS"):
            table = cls((), folder, table.generation + 1)
        return table

    def read(self, spark: SparkSession, columns=None) -> DataFrame:
        df = spark.read.parquet(*self.base, self.appends)
        return df.select(*columns) if columns else df

    def keys(self, spark: SparkSession, key: str = "transaction_id") -> DataFrame:
        """The keys that must not be published again: those in the table and those erased from it."""
        keys = self.read(spark, [key])
        return keys.union(spark.read.parquet(self.erased).select(key)) if path_exists(spark, self.erased) else keys

    def append(self, df: DataFrame, row_count: int | None = None) -> int:
        return append_rows(df, self.appends, row_count)

    def store(self, df: DataFrame) -> None:
        write_table(df, self.appends, "append")

    def replace(self, spark: SparkSession, rows: DataFrame) -> "AppendOnlyTable":
        """Make ``rows`` the table's whole content; they may be computed from the table itself."""
        following = replace(self, base=(), generation=self.generation + 1)
        rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(following.appends)
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(self.appends)
        return following

    def forget(self, spark: SparkSession, keys: DataFrame) -> None:
        """List ``keys`` as erased, so that no later diff takes them for new."""
        append_rows(keys, self.erased)


@dataclass(frozen=True)
class BucketedTable:
    """A catalog table bucketed and sorted by its key, appended to in place.

    Bucketing is what keeps the daily insert-only diff cheap as the table
    grows: the key column is read already hash-partitioned into ``buckets``
    partitions, so the diff shuffles only the day's batch, never the
    published table.  Appends keep the same bucket layout.
    """

    name: str
    key: str = "transaction_id"
    buckets: int = 256
    keys_partitioned = True

    @classmethod
    def create(cls, spark: SparkSession, name: str, schema: T.StructType, key: str = "transaction_id",
               buckets: int = 256, initial: DataFrame | None = None) -> "BucketedTable":
        table = cls(name, key, buckets)
        rows = initial if initial is not None else spark.createDataFrame([], schema)
        table._writer(rows.select(*schema.fieldNames()), "errorifexists").saveAsTable(name)
        return table

    def _writer(self, df: DataFrame, mode: str):
        return df.write.format("parquet").mode(mode).bucketBy(self.buckets, self.key).sortBy(self.key)

    def read(self, spark: SparkSession, columns=None) -> DataFrame:
        df = spark.table(self.name)
        return df.select(*columns) if columns else df

    def keys(self, spark: SparkSession, key: str | None = None) -> DataFrame:
        """The keys that must not be published again.  Only a list of erased keys makes Spark shuffle the table's own."""
        keys = self.read(spark, [key or self.key])
        return keys.union(spark.table(self.erased)) if spark.catalog.tableExists(self.erased) else keys

    def append(self, df: DataFrame, row_count: int | None = None) -> int:
        n = df.count() if row_count is None else row_count
        if n:
            self.store(df)
        return n

    def store(self, df: DataFrame) -> None:
        self._writer(df.select(*df.sparkSession.table(self.name).columns), "append").saveAsTable(self.name)

    @property
    def erased(self) -> str:
        return f"{self.name}_erased"

    def replace(self, spark: SparkSession, rows: DataFrame) -> "BucketedTable":
        """Make ``rows`` the table's whole content; they may be computed from the table itself."""
        self._writer(materialize(rows, "replacement"), "overwrite").saveAsTable(self.name)
        return self

    def forget(self, spark: SparkSession, keys: DataFrame) -> None:
        append_rows(keys.select(self.key), self.erased)
