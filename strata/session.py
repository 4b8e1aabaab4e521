"""Where jobs keep what they write: a fresh folder per run under the shared checkpoint folder.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach (HDFS, S3, ...).
Written tables, stream checkpoints and lineage cuts all go below it. Only a local session
without that setting gets a private temporary folder, so that tests and laptops work too.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Sequence, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

R = TypeVar("R")


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; sets a temporary one only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run has used, below the shared root."""
    return f"{shared_root(spark)}/strata-runs/{name}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, name: str) -> str:
    """A new database of the session's catalog, whose tables lie in a fresh folder below the shared root."""
    folder = new_run_dir(spark, name)
    database = folder.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    return database


def version_of(source: DataFrame) -> str:
    """A digest of the files that a stored table consists of: their paths, sizes and times of change."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = source.select(F.xxhash64(file).cast("decimal(38,0)").alias("file")).distinct()
    total, count = files.agg(F.coalesce(F.sum("file"), F.lit(0)), F.count("file")).first()
    return hashlib.sha256(f"{total} {count}".encode()).hexdigest()[:20]


def stored_once(source: DataFrame, name: str, write: Callable[[str], None]) -> str:
    """The folder of what ``write`` makes of ``source`` as it is now, written only if no run has done so.

    A folder counts once its mark is written, after everything else. What an interrupted run
    left behind is never read.
    """
    spark = source.sparkSession
    folder = f"{shared_root(spark)}/strata-stored/{name}-{version_of(source)}"
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_stored/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    if found:
        return min(f.getPath().getParent().getParent().toString() for f in found)
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    write(path)
    spark.range(1).coalesce(1).write.json(f"{path}/_stored")
    return path


def run_concurrently(actions: Sequence[Callable[[], R]], max_workers: int | None = None) -> list[R]:
    """Runs independent Spark actions (such as writes of different tables) from driver threads.

    Their jobs are scheduled side by side, so small stages of one table do not leave the
    cluster idle while another table waits its turn. Results come back in order; the first
    failure is raised.
    """
    if not actions:
        return []
    with ThreadPoolExecutor(max_workers=max_workers or min(8, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


#: Rows that a file of a small intermediate table holds.
ROWS_PER_FILE = 50_000


def written(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Writes ``df`` below the shared root and reads it back: cuts its lineage and computes it once.

    A lost executor then costs a re-read instead of a recomputation, and the planner knows the
    true size of the table when it chooses a join. ``rows`` is about how many rows a table behind a
    shuffle can have: a small one then goes to few files, not to one per shuffle partition.
    """
    return _stored(df, new_run_dir(df.sparkSession, name), rows)


def _stored(df: DataFrame, path: str, rows: int | None) -> DataFrame:
    if rows is not None:
        df = df.coalesce(max(1, -(-rows // ROWS_PER_FILE)))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that a job writes as :func:`written` does, and removes once it has read them for the last time."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder = spark, new_run_dir(spark, name)
        self._tables: dict[str, DataFrame] = {}

    def write(self, df: DataFrame, rows: int | None = None) -> DataFrame:
        path = f"{self._folder}/{uuid.uuid4().hex[:12]}"
        self._tables[path] = _stored(df, path, rows)
        return self._tables[path]

    def remove(self, *tables: DataFrame) -> None:
        """Removes the tables among these that this object has written. Nothing may read them any more."""
        for path in [p for p, table in self._tables.items() if any(table is t for t in tables)]:
            del self._tables[path]
            folder = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
