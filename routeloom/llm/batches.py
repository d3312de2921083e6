"""Helpers for vectorized text processing over size-bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeloom.llm.partitioning import repartition_small_input
from routeloom.llm.texts import text_or_empty

# A task's working memory is a small multiple of this or of its longest text, whichever is larger.
SLICE_BYTES = 2 << 20


def select_sanitized_text(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` followed by a ``text`` column that is non-null and valid UTF-8."""
    return docs.select(*columns, F.make_valid_utf8(text_or_empty()).alias("text"))


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.StringArray], Sequence[pa.Array | np.ndarray]],
    schema: str,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to the texts, returning the ``carry`` columns and then its outputs for each input row."""
    input_df = repartition_small_input(select_sanitized_text(docs, *carry))
    output_schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(schema).fields]
    )
    column_names = output_schema.fieldNames()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough, texts in iter_text_slices(batches):
            yield pa.record_batch(
                [*passthrough.columns, *func(texts)], names=column_names
            )

    return input_df.mapInArrow(process_batches, output_schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield ``(other columns, texts)`` slices of about ``SLICE_BYTES``, split on row boundaries."""
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            batch_slice = batch[chunk]
            yield batch_slice.drop_columns(["text"]), batch_slice["text"].cast(
                pa.string()
            )
            pa.default_memory_pool().release_unused()


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def utf8_bytes(texts: pa.StringArray | pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes and the offsets that delimit each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets; the inverse of :func:`utf8_bytes`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split flat values at ``offsets`` into one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
