"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key document kept size count host lines digest winner copies fingerprint component position positions "
    "spans ids features score word row repeat removed_lines stripped weight target _lane _lanes _range"
).split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int = 40) -> str:
    """Generate a text of random words, determined by the seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  Ünï ÇODE İ no-break space \U0001f600 \x00 \x1c\x85 end\n",
    "x" * 70_000,
    generate_text(-1, 30_000),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": None,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_documents(
    texts: list[str | None], source: str | None = "web", first: int = 0
) -> list[dict]:
    return [document(doc_id, text, source) for doc_id, text in enumerate(texts, first)]


def make_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a documents DataFrame that includes ``CONFLICTING_COLUMNS`` to expose column name collisions."""
    docs_df = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def write_documents(folder, rows: list[dict]) -> str:
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), f"{folder}/documents.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
