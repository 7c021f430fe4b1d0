"""Helpers shared by the streaming jobs.

Exactly-once output
-------------------
Every streaming job writes through ``foreachBatch`` into a folder per
micro-batch (``_epoch=<batch id>``), replacing that folder if it exists.
A micro-batch that is re-run after a restart from the checkpoint therefore
rewrites the same folder with the same rows, so no record is lost or
repeated.  Readers combine the epoch folders (taking the latest version of
each key where a job emits updates).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "_epoch"
_EPOCH_NTZ = "1970-01-01 00:00:00"


def file_stream_path(path: str) -> str:
    """A path the file stream source can watch.

    A folder is watched as it is.  A single-file table is watched through a
    glob pattern that matches exactly that file (the source needs a folder
    or a pattern).
    """
    local = path[len("file://"):] if path.startswith("file://") else path
    if os.path.isdir(local) or not os.path.basename(path):
        return path
    head, name = os.path.split(path)
    return os.path.join(head, f"{name[:-1]}[{name[-1]}]")


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_stream_path(path))


def ntz_to_instant(col: Column) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ as a zoned TIMESTAMP instant (watermarks need one).

    Computed from microseconds since the epoch, so the session time zone
    plays no part.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), col))


def instant_to_ntz(col: Column) -> Column:
    """The inverse of ``ntz_to_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def write_epoch(df: DataFrame, target: str, epoch_id: int) -> None:
    """Write one micro-batch's rows into its own epoch folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{target}/{EPOCH}={epoch_id}")


def read_epochs(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """All epoch folders of a target, with the ``_epoch`` column; empty when nothing was written."""
    try:
        return spark.read.option("basePath", target).parquet(f"{target}/{EPOCH}=*")
    except AnalysisException as missing:
        # a damaged or unreadable epoch must fail, or its keys would be emitted again
        if schema is None or missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())]))


def epochs_before(spark: SparkSession, target: str, epoch_id: int, schema: T.StructType) -> DataFrame:
    """Rows written by earlier micro-batches only (a re-run batch never sees its own output)."""
    return read_epochs(spark, target, schema).filter(F.col(EPOCH) < F.lit(epoch_id))


def latest_per_key(df: DataFrame, keys) -> DataFrame:
    """The most recent version (highest epoch) of every key of an update-mode output."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != EPOCH]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(EPOCH)).alias("_v")
    return df.groupBy(*keys).agg(best).select(*keys, "_v.*")


def run_available(stream_writer, checkpoint: str, trigger: dict | None = None):
    """Start the stream with its checkpoint.

    Without ``trigger``, process everything available now and stop (the call
    returns None once done; a later call resumes from the checkpoint).  With
    a trigger such as ``{"processingTime": "1 minute"}`` the stream keeps
    running and its ``StreamingQuery`` is returned.
    """
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if trigger:
        return writer.trigger(**trigger).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None
