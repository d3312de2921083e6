"""Column expressions for text normalisation, tokenisation and document keys, shared by all operators."""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\x0c\r "
ROW_KEY_TYPE = "struct<unnumbered: boolean, doc_id: bigint, content: bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. A single-character delimiter avoids regex matching."""
    normalised = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        WHITE_SPACE.strip(" "),
        text,
    )
    return F.array_remove(F.split(normalised, " "), "")


def word_count(text: Column) -> Column:
    """Count the :func:`words` in a text."""
    return F.size(words(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace. Unlike a regex, literal replacement operates directly on bytes."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def row_key(*extra_cols: str) -> Column:
    """Build a document key from its id and a hash of its text and ``extra_cols``.

    The key is never null, distinguishes different rows with the same id, and sorts by id with nulls last.
    """
    # Cast to the exact stored type so that a join on the key can reuse an earlier shuffle on it.
    return (
        F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64(text_or_empty(), *extra_cols))
        .cast(ROW_KEY_TYPE)
        .alias("row_key")
    )


def attach_documents(
    decisions: DataFrame, docs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each decision to its source row on ``row_key``, adding the row as a ``document`` struct.

    Documents are deduplicated by key before their texts are shuffled.
    """
    keyed_docs = docs.select(row_key(*extra_cols), F.struct("*").alias("document"))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    unique_docs = (
        keyed_docs.withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
        .drop("repeat")
    )
    return unique_docs.join(decisions, "row_key")


def filter_kept_documents(decisions: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the deduplicated rows of ``docs`` that are marked ``kept`` in ``decisions``."""
    kept_keys = decisions.filter("kept").select("row_key").distinct()
    return attach_documents(kept_keys, docs).select("document.*")
