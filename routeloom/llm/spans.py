"""Text span utilities and regex matching. Offsets are in code points, and end offsets are exclusive."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.llm.batches import to_list_array


@dataclass(frozen=True)
class Pattern:
    """A regex whose leftmost, non-overlapping matches are filtered by the ``accepted`` predicate.

    ``clue`` is an RE2 prefilter that must match every text containing an accepted match. Arrow evaluates it
    in linear time, so most texts are never converted to Python strings. ``group`` selects the capture group
    whose span is reported.
    """

    kind: str
    expression: str
    clue: str
    accepted: Callable[[re.Match], object] = bool
    group: int = 0

    def find(self, texts: pa.StringArray) -> Iterator[tuple[int, str, int, int]]:
        """Yield ``(row, kind, start, end)`` for each accepted match."""
        compiled = re.compile(self.expression, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.clue)
        ).to_pylist():
            for match in filter(self.accepted, compiled.finditer(texts[row].as_py())):
                yield row, self.kind, *match.span(self.group)


def find_spans(patterns: Iterable[Pattern], texts: pa.StringArray) -> pd.DataFrame:
    """Return the spans matched by the patterns, sorted by ``row``, ``start`` and pattern order."""
    return to_span_table(span for pattern in patterns for span in pattern.find(texts))


def to_span_table(spans: Iterable[tuple[int, str, int, int]]) -> pd.DataFrame:
    """Convert ``(row, kind, start, end)`` tuples to a sorted pandas DataFrame."""
    dtypes = {"row": np.int64, "kind": object, "start": np.int64, "end": np.int64}
    return sort_spans(pd.DataFrame(list(spans), columns=list(dtypes)).astype(dtypes))


def sort_spans(spans: pd.DataFrame) -> pd.DataFrame:
    """Stable-sort spans by row and start offset."""
    return spans.iloc[np.argsort(place(spans, "start"), kind="stable")].reset_index(
        drop=True
    )


def place(spans: pd.DataFrame, offset_col: str) -> np.ndarray:
    """Pack the row index and an offset into one sort key, so spans from different rows never overlap."""
    return spans["row"].to_numpy() << 32 | spans[offset_col].to_numpy()


def overlaps(spans: pd.DataFrame, other_spans: pd.DataFrame) -> np.ndarray:
    """Return a mask of the spans that overlap any of ``other_spans``, which must be sorted."""
    return _max_end_offset(other_spans, place(spans, "end")) > place(spans, "start")


def is_contained_in(spans: pd.DataFrame, other_spans: pd.DataFrame) -> np.ndarray:
    """Return a mask of the spans fully contained in one of ``other_spans``, which must be sorted."""
    return _max_end_offset(other_spans, place(spans, "start") + 1) >= place(
        spans, "end"
    )


def to_span_lists(
    spans: pd.DataFrame, num_rows: int, schema: pa.Schema
) -> pa.ListArray:
    """Convert sorted spans to an Arrow array with one list of structs per row."""
    columns = [
        pa.array(spans[field.name], field.type, from_pandas=True) for field in schema
    ]
    structs = pa.StructArray.from_arrays(columns, fields=list(schema))
    return to_list_array(
        structs, np.searchsorted(spans["row"], np.arange(num_rows + 1))
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _max_end_offset(spans: pd.DataFrame, starting_before: np.ndarray) -> np.ndarray:
    running_max_end = np.maximum.accumulate(np.append(-1, place(spans, "end")))
    return running_max_end[np.searchsorted(place(spans, "start"), starting_before)]
