"""Helpers for running streaming queries with a ``foreachBatch`` handler."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import Context
from dataclasses import dataclass, field, replace
from functools import lru_cache
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from routeloom.sources.tables import read_optional_table, stream_table
from routeloom.workspace import (
    resolve_output_folder,
    scratch_scope,
    stage,
    get_path_fingerprint,
)


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default it processes all available data and then stops."""

    files_per_batch: int = 1000
    # A processing-time interval such as "1 minute" keeps the stream running and polling for new files.
    interval: str | None = None


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming job with its input, output and checkpoint folders and trigger settings."""

    spark: SparkSession
    data_dir: str
    out_dir: str
    restart_dir: str
    pace: Pace
    # Stop signal shared by a job's streams, so that a long-running stream cannot mask another's failure.
    ended: Event = field(default_factory=Event)

    @classmethod
    def named(
        cls,
        name: str,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        restart_dir: str | None,
        pace: Pace,
    ) -> StreamRunner:
        """Create a runner with job-specific sub-folders, so that jobs can share output and checkpoint folders."""
        out_dir = resolve_output_folder(spark, out_dir)
        return cls(
            spark, data_dir, out_dir, restart_dir or f"{out_dir}/restart", pace
        ).branch(name)

    def branch(self, name: str) -> StreamRunner:
        """Return a runner for one of a job's streams, with its own output and checkpoint sub-folders."""
        return replace(
            self,
            out_dir=f"{self.out_dir}/{name}",
            restart_dir=f"{self.restart_dir}/{name}",
        )

    def source(self, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(self.spark, self.data_dir, table, self.pace.files_per_batch)

    def followed(
        self, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> Callable[[], DataFrame]:
        """Return a loader that applies ``transform`` to an input table, cached until the table's files change."""

        @lru_cache(maxsize=1)
        def load_cached(fingerprint: tuple) -> DataFrame:
            # Stage outside the batch's scratch scope, since later batches reuse the result.
            return Context().run(
                stage, transform(read_optional_table(self.spark, self.data_dir, table))
            )

        return lambda: load_cached(
            tuple(get_path_fingerprint(self.spark, f"{self.data_dir}/{table}.parquet"))
        )

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, resuming after the last committed batch."""

        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch, batch_id)

        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_with_cleanup)
            .trigger(**trigger)
        )
        try:
            query = writer.option("checkpointLocation", self.restart_dir).start()
            while not query.awaitTermination(timeout=1):
                if interval and self.ended.is_set():
                    query.stop()
        finally:
            self.ended.set()
