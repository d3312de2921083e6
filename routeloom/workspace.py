"""Shared scratch storage for intermediate tables, and small file-system helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="routeloom-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/routeloom/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch path for the job's output."""
    return out_dir.rstrip("/") if out_dir else new_scratch_folder(spark, "output")


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in the shared folder and return a DataFrame that reads it back.

    The copy survives executor loss, truncates the lineage, and gives Spark size statistics for
    planning broadcast joins. It is deleted when the enclosing :func:`scratch_scope` exits, or at
    application exit if there is no scope.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "stage")
    rows.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if scope := _scope.get():
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged within the block on exit, so that long-running streams do not accumulate files."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage several DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *(partial(stage, df) for df in dfs))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones share the cluster."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def get_path_fingerprint(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return the name, size and modification time of a file, or of each file in a folder, for change detection."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in statuses
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
