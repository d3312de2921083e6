"""Executor-side I/O for individual named files, such as those that feed consumers download."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from routeloom.workspace import absolute_uri


def write_feed_files(
    df: DataFrame, content_col: str, folder: str, extension: str
) -> None:
    """Write the binary ``content_col`` to ``<folder>/<feed_id>.<extension>``. Expects one row per feed."""
    folder_uri = absolute_uri(df.sparkSession, folder)

    def write_partition(rows: Iterable[Row]) -> None:
        for feed_id, data in rows:
            with replacing(feed_file_uri(folder_uri, feed_id, extension)) as stream:
                stream.write(data)

    df.select("feed_id", content_col).foreachPartition(write_partition)


def list_files(spark: SparkSession, parent: str, folders: Sequence[str]) -> DataFrame:
    """Recursively list each file's ``uri`` and ``size`` in ``folders`` under ``parent``, on the executors."""
    parent_uri = absolute_uri(spark, parent)

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in chain.from_iterable(
            batch["folder"].to_pylist() for batch in batches
        ):
            file_system, path = resolve_arrow_path(f"{parent_uri}/{folder}")
            entries = [
                e
                for e in file_system.get_file_info(
                    fs.FileSelector(path, recursive=True)
                )
                if e.is_file
            ]
            uris = pa.array(
                [
                    f"{parent_uri}/{folder}{quote(e.path.removeprefix(path))}"
                    for e in entries
                ],
                pa.string(),
            )
            yield pa.record_batch(
                {"uri": uris, "size": pa.array([e.size for e in entries], pa.int64())}
            )

    folders_df = spark.createDataFrame(pa.table({"folder": list(folders)}))
    return folders_df.mapInArrow(walk_folders, "uri string, size bigint")


def read_file_content(uri: str) -> Column:
    """Read the binary content of the file referenced by each row's ``uri`` column."""

    @F.arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for file_uri in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = resolve_arrow_path(file_uri)
            with file_system.open_input_stream(path) as stream:
                yield pa.array([stream.readall()], pa.binary())

    return read_files(uri)


def with_feed_files(
    df: DataFrame, content_col: str, folder: str, extension: str
) -> DataFrame:
    """Read the file that :func:`write_feed_files` wrote for each row's feed into ``content_col``."""
    folder_uri = absolute_uri(df.sparkSession, folder)

    @F.arrow_udf("string")
    def build_uris(feed_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                feed_file_uri(folder_uri, feed_id, extension)
                for feed_id in feed_ids.to_pylist()
            ],
            pa.string(),
        )

    return df.withColumn(content_col, build_uris("feed_id")).withColumn(
        content_col, read_file_content(content_col)
    )


def feed_file_uri(folder_uri: str, feed_id: str, extension: str) -> str:
    """Return the URI of a feed's file. The feed ID is percent-encoded to prevent path traversal."""
    file_name = f"{quote(feed_id, safe='')}.{extension}"
    return f"{folder_uri}/{quote(file_name)}"


@contextmanager
def replacing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it, so readers and retries never see a partial file."""
    file_system, path = resolve_arrow_path(uri)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, path)


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
