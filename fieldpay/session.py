"""Session helpers: the shared folder for written tables and lineage cuts."""

from __future__ import annotations

import contextlib
import contextvars
import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and lineage cuts live below it, so they
    survive the loss of any executor.  The setting is read from the session;
    a missing setting is an error, except in local mode, where one process does
    all the work and a temporary folder serves.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="fieldpay-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


# Version of the stored table layouts; a layout change gets fresh folders instead of meeting old files.
TABLE_LAYOUT = 4


def output_path(spark: SparkSession, table: str, source: str) -> str:
    """Folder for a table derived from ``source``, below the shared folder.

    The source path is hashed into the name so that jobs over different inputs
    never overwrite each other's tables, while a rerun over the same input
    replaces its own.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/fieldpay/layout-{TABLE_LAYOUT}/{tag}/{table}"


# Stage folders written by cut_lineage inside the innermost active ``stage_scope``.
_STAGES: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("fieldpay_stages", default=None)


@contextlib.contextmanager
def stage_scope(spark: SparkSession):
    """Delete, on exit, the stage folders this job wrote with :func:`cut_lineage`.

    Only for jobs whose result is read from a table they wrote, so nothing
    returned still reads a stage.  Folders made before the scope, or by anyone
    else, are never touched.
    """
    made: list[str] = []
    token = _STAGES.set(made)
    try:
        yield
    finally:
        _STAGES.reset(token)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(conf).delete(hadoop_path, True)


def write_stage(df: DataFrame, partition_by: str | None = None) -> str:
    """Write ``df`` as a table in a new folder of the shared folder and return that folder."""
    path = f"{shared_dir(df.sparkSession)}/fieldpay/_stages/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    return path


def remove_at_end(path: str) -> None:
    """Leave a stage folder of this run to the active ``stage_scope``, if there is one."""
    made = _STAGES.get()
    if made is not None:
        made.append(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and return a scan of it.

    Used where several consumers share an expensive intermediate (each would
    otherwise re-run its shuffles with a different column pruning) and where a
    job replaces a table it also reads.  The scan survives executor loss and
    restarts the lineage at the stored files.
    """
    path = write_stage(df)
    remove_at_end(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of a large table that one task of a shuffle gets; a few hundred bytes each.
ROWS_PER_TASK = 250_000


def tasks_for(table: DataFrame) -> int:
    """Tasks over which to spread the rows of ``table``, so that the memory of one doesn't grow with the table.

    At least one for each core. The rows are counted, which reads only the file footers of a Parquet table.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))


def recommended_conf(input_bytes: int, executor_cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Session settings for a run over ``input_bytes`` of input on ``executor_cores`` cores in total.

    Shuffle partitions are sized so that one partition of the largest shuffle
    (about the size of the ticket input after column pruning) stays near
    ``target_partition_bytes`` and fits an executor's memory; adaptive
    execution then merges small partitions and splits skewed ones.
    """
    partitions = max(executor_cores * 2, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
    }
