"""Incremental state tables in which each numbered batch writes only its own rows."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.functions.times import DAY_SEC, time_buckets, utc_date
from routeloom.operators.keys import dedup_keep_first
from routeloom.sinks.tables import replace_partitions, write_table
from routeloom.workspace import list_child_names, exists, write_text_file

BATCHES_PER_COMPACTION = 32


class BatchStateStore:
    """A store of rows appended in batches, partitioned by day if a ``time`` column is given.

    Each batch writes only to its own folder under ``recent``, so replays are idempotent. Every
    ``BATCHES_PER_COMPACTION`` batches, those folders are compacted into ``settled`` and then
    reused. With ``keys``, rows are upserted by key and can be deleted; the timestamp for a key
    must never change.
    """

    def __init__(
        self,
        template_df: DataFrame,
        path: str,
        time: str | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark = template_df.sparkSession
        self.path = path
        self.time = time
        self.keys = list(keys)
        self.columns = template_df.columns
        self._schema = self._entries(template_df, 0).schema
        self._by_day = ["day"] if time else []
        self._layout = json.dumps(
            {"columns": template_df.schema.toDDL(), "time": time, "keys": self.keys}
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BatchStateStore:
        """Open the existing state store at ``path``."""
        layout = json.loads(spark.read.text(f"{path}/layout.json").first().value)
        return cls(
            spark.createDataFrame([], layout["columns"]),
            path,
            layout["time"],
            layout["keys"],
        )

    def append(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Append a batch, with tombstones for the ``removed`` rows. Batch IDs must be consecutive from zero."""
        if batch_id == 0:
            write_text_file(self.spark, f"{self.path}/layout.json", self._layout)
        entries = self._entries(df, batch_id)
        if removed is not None:
            entries = entries.unionByName(
                self._entries(removed, batch_id, is_live=False)
            )
        folder = f"{self.path}/recent/{batch_id % BATCHES_PER_COMPACTION}"
        write_table(entries, folder, self._by_day, [self.time] if self.time else [])
        self._compact_if_due(batch_id)

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._current(self._scan(self._compactions(), BATCHES_PER_COMPACTION))

    def before(self, batch_id: int) -> DataFrame:
        """Return the state as it was before ``batch_id``."""
        return self._current(self._scan(*divmod(batch_id, BATCHES_PER_COMPACTION)))

    def around(
        self, df: DataFrame, batch_id: int, margin_sec: int = 0, onwards: bool = False
    ) -> DataFrame:
        """Return the state :meth:`before` a batch within the time range of ``df``, padded by ``margin_sec``.

        With ``onwards``, the range has no upper bound. Other day partitions are pruned before file listing.
        """
        if batch_id == 0:
            return self.before(0)
        start, end, days = get_time_bounds(df, self.time, margin_sec)

        def day_filter(day: str) -> bool:
            return day in days or bool(onwards and days and day > days[0])

        time = F.col(self.time)
        after_start = time >= F.timestamp_seconds(F.lit(start))
        before_end = time < F.timestamp_seconds(F.lit(end + 1))
        entries = self._scan(*divmod(batch_id, BATCHES_PER_COMPACTION), day_filter)
        return self._current(
            entries.filter(after_start if onwards else after_start & before_end)
        )

    def unseen(self, df: DataFrame, batch_id: int, keys: Sequence[str]) -> DataFrame:
        """Deduplicate ``df`` and drop rows stored by earlier batches. Rows with equal keys must be identical."""
        return (
            df.distinct()
            .join(self.around(df, batch_id), list(keys), "left_anti")
            .select(*df.columns)
        )

    def next_batch_id(self) -> int:
        """Return the next batch ID, for writers that don't track their own."""
        num_compactions = self._compactions()
        max_recent_id = (
            self._files([f"{self.path}/recent"]).agg(F.max("batch_id")).first()[0]
        )
        last_id = max(
            num_compactions * BATCHES_PER_COMPACTION - 1,
            -1 if max_recent_id is None else max_recent_id,
        )
        self._compact_if_due(last_id)
        return last_id + 1

    def _compact_if_due(self, batch_id: int) -> None:
        compaction_id, slot = divmod(batch_id, BATCHES_PER_COMPACTION)
        if slot < BATCHES_PER_COMPACTION - 1 or compaction_id < self._compactions():
            return
        if self.time:
            recent = self._newest(self._files([f"{self.path}/recent"])).withColumn(
                "compaction", F.lit(compaction_id)
            )
            replace_partitions(
                recent,
                self._settled(compaction_id + 1),
                ["day", "compaction"],
                [self.time],
            )
        else:
            latest_entries = self._newest(
                self._scan(compaction_id, BATCHES_PER_COMPACTION)
            )
            write_table(
                latest_entries.filter("is_live"), self._settled(compaction_id + 1)
            )
        write_text_file(self.spark, f"{self.path}/compactions/{compaction_id}")

    def _compactions(self) -> int:
        return len(list_child_names(self.spark, f"{self.path}/compactions"))

    def _settled(self, num_compactions: int) -> str:
        """Return the compacted data path. Without a time column, full rewrites alternate between two folders."""
        return (
            f"{self.path}/settled"
            if self.time
            else f"{self.path}/settled/{num_compactions % 2}"
        )

    def _scan(
        self,
        num_compactions: int,
        num_batches: int,
        day_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read the entries of the first ``num_compactions`` compactions and the next ``num_batches`` batches."""

        def read_entries(roots: list[str]) -> DataFrame:
            if day_filter is None:
                return self._files(roots)
            names = (
                (root, name)
                for root in roots
                for name in list_child_names(self.spark, root)
            )
            return self._files(
                [
                    f"{root}/{name}"
                    for root, name in names
                    if name[:4] == "day=" and day_filter(name[4:])
                ]
            )

        is_compacted = F.col("batch_id") < num_compactions * BATCHES_PER_COMPACTION
        recent = read_entries(
            [f"{self.path}/recent/{slot}" for slot in range(num_batches)]
        ).filter(~is_compacted)
        return (
            recent.unionByName(
                read_entries([self._settled(num_compactions)]).filter(is_compacted)
            )
            if num_compactions
            else recent
        )

    def _files(self, folders: list[str]) -> DataFrame:
        existing_paths = [folder for folder in folders if exists(self.spark, folder)]
        if not existing_paths:
            return self.spark.createDataFrame([], self._schema).limit(0)
        entries = self.spark.read.schema(self._schema).parquet(
            *existing_paths, recursiveFileLookup=True
        )
        return entries.withColumn("day", utc_date(self.time)) if self.time else entries

    def _entries(self, df: DataFrame, batch_id: int, is_live: bool = True) -> DataFrame:
        partition_cols = [utc_date(self.time).alias("day")] if self.time else []
        metadata_cols = [
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.lit(is_live).alias("is_live"),
        ]
        return df.select(*self.columns, *metadata_cols, *partition_cols)

    def _newest(self, entries: DataFrame) -> DataFrame:
        sort_key = -2 * F.col("batch_id") - F.col("is_live").cast("int")
        return (
            dedup_keep_first(entries, self.keys, [sort_key]) if self.keys else entries
        )

    def _current(self, entries: DataFrame) -> DataFrame:
        return self._newest(entries).filter("is_live").select(*self.columns)


def get_time_bounds(
    df: DataFrame, time: str, margin_sec: int = 0
) -> tuple[int, int, list[str]]:
    """Return the min and max Unix seconds and the days covered, padding each row's time by ``margin_sec``."""
    day = F.explode(time_buckets(time, DAY_SEC, -margin_sec, margin_sec)).alias("day")
    start, end, days = (
        df.select(F.unix_seconds(time).alias("second"), day)
        .agg(
            F.min("second") - margin_sec,
            F.max("second") + margin_sec,
            F.collect_set(F.date_from_unix_date(F.col("day").cast("int"))).cast(
                "array<string>"
            ),
        )
        .first()
    )
    return start or 0, end or 0, sorted(days)
