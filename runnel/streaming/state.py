"""Per-micro-batch state and output tables for ``foreachBatch`` jobs.

Some stream semantics are per record rather than per micro-batch: a record is
late against the greatest event time of every earlier arrival, not against
the watermark of the previous micro-batch. Those jobs run each micro-batch as
a batch DataFrame inside ``foreachBatch`` and keep their own state:

* ``<state>/batch=<id>/`` holds the state after micro-batch ``id``
  (open windows, pending records, the greatest event time so far);
* ``<output>/batch=<id>/`` holds what micro-batch ``id`` emitted.

When Spark re-runs an unfinished micro-batch after a restart (same id, same input,
read from the query's checkpoint), it replaces the state of its own earlier attempt
and leaves a finished output as it is: outputs are neither lost nor repeated. Micro-batch ``id`` reads the state of ``id - 1``,
which Spark committed before starting ``id``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINAL_BATCH = 10**15  # state folder name used by the end-of-input flush


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:016d}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object of ``path``."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), where


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return files.exists(where)


def make_folder(spark: SparkSession, path: str) -> None:
    files, where = _file_system(spark, path)
    files.mkdirs(where)


def rename(spark: SparkSession, path: str, target: str) -> None:
    files, where = _file_system(spark, path)
    if not files.rename(where, spark._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"{path} could not be renamed to {target}")


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def previous_state(spark: SparkSession, root: str, name: str, batch_id: int,
                   schema: T.StructType) -> DataFrame:
    """State table ``name`` as left by micro-batch ``batch_id - 1`` (empty before
    the first). Missing state raises: going on without it would lose what is open."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{batch_dir(root, batch_id - 1)}/{name}")


def latest_state(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 last_batch: int) -> DataFrame:
    """State table ``name`` after micro-batch ``last_batch``. Missing state raises:
    to end the stream without it would lose what is open."""
    return spark.read.schema(schema).parquet(f"{batch_dir(root, last_batch)}/{name}")


_written: set[str] = set()  # state folders that this process made and still keeps


def write_state(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write state table ``name``. A restart reads at most the state before the
    current micro-batch, so what this process wrote earlier than that goes."""
    df.write.mode("overwrite").parquet(f"{batch_dir(root, batch_id)}/{name}")
    _written.add(batch_dir(root, batch_id))
    old = batch_dir(root, batch_id - 2)
    if old in _written:
        files, path = _file_system(df.sparkSession, old)
        files.delete(path, True)
        _written.remove(old)


def publish(df: DataFrame, folder: str) -> None:
    """Write ``df`` as ``folder``, which readers see only once it is complete.
    If it is there already, nothing is written. The folder is written under a
    hidden name and renamed, so the file system has to rename folders at once,
    as HDFS and local disks do."""
    spark = df.sparkSession
    if not exists(spark, folder):
        hidden = f"{folder.rpartition('/')[0]}/_writing-{uuid.uuid4().hex}"
        df.write.parquet(hidden)
        rename(spark, hidden, folder)


def write_output(df: DataFrame, root: str, batch_id: int) -> None:
    """Emit this micro-batch's results. A micro-batch that runs again after a
    failure has the same results, so those that are there stay, and readers see
    each row once at any time. What a flush emits is replaced by a later flush."""
    if batch_id == FINAL_BATCH:
        df.write.mode("overwrite").parquet(batch_dir(root, batch_id))
    else:
        publish(df, batch_dir(root, batch_id))


def read_output(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Everything emitted so far, in one table."""
    return _read_or_empty(spark, root, schema).select(*schema.fieldNames())


MAX_SCHEMA = T.StructType([T.StructField("max_ms", T.LongType())])


def previous_max(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """Greatest event time of all arrivals before micro-batch ``batch_id``."""
    row = previous_state(spark, root, "max", batch_id, MAX_SCHEMA).first()
    return None if row is None else row["max_ms"]


def write_max(spark: SparkSession, root: str, batch_id: int, value: int | None) -> None:
    write_state(spark.createDataFrame([(value,)], MAX_SCHEMA), root, "max", batch_id)


def batch_max(df: DataFrame, time_col: str, before: int | None) -> int | None:
    """Greatest of ``time_col`` over the micro-batch and ``before``."""
    m = df.agg(F.max(time_col)).first()[0]
    if before is None:
        return m
    return before if m is None else max(before, m)


def _batches_with(spark: SparkSession, root: str, name: str) -> list[int]:
    """Ids of the micro-batches that have a complete state table ``name``."""
    files, where = _file_system(spark, f"{root.rstrip('/')}/batch=*/{name}/_SUCCESS")
    ids = (int(found.getPath().getParent().getParent().getName().removeprefix("batch="))
           for found in files.globStatus(where) or [])
    return [i for i in ids if i < FINAL_BATCH]


def last_committed_batch(spark: SparkSession, root: str) -> int | None:
    """Id of the last micro-batch whose greatest-time state was written."""
    return max(_batches_with(spark, root, "max"), default=None)


def newest_state(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """State table ``name`` after the last micro-batch that wrote it."""
    return latest_state(spark, root, name, schema, max(_batches_with(spark, root, name)))


def schema_of(columns: str) -> T.StructType:
    return T.StructType.fromDDL(columns)
