"""Quality rules: strip boilerplate lines repeated across a host's documents, and reject documents left empty.

Only built-in DataFrame functions are used. Texts are read once to compute metrics; after that only
64-bit line hashes are shuffled, until :func:`clean_documents` applies the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.partitioning import salted_join, repartition_small_input
from routeloom.llm.texts import (
    attach_documents,
    let,
    lower_ascii,
    row_key,
    text_or_empty,
    remove_whitespace,
    words,
)
from routeloom.workspace import stage

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate for a host if it appears in more than ``line_documents`` of the host's documents,
    regardless of how many the host has. A document fails the base checks if it has fewer than ``min_words``
    words, or more than ``repeat_percent`` of them are in repeated n-grams. It is ``depleted`` if removing
    boilerplate leaves fewer than ``min_words``, or less than ``min_remaining_share`` of its words.
    """

    line_documents: int = 4
    min_words: int = 10
    repeat_percent: int = 20
    min_remaining_share: float = 0.25


def evaluate_documents(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute each row's quality metrics, boilerplate lines and ``kept`` flag.

    Lines are split on line feeds and compared after removing whitespace, lowercasing ASCII and normalizing numbers.
    A host's documents that are equal after this normalization count once, so a text is not emptied just
    because it has duplicates. ``removed_lines`` holds the zero-based indices of the boilerplate lines.

    Returns one row per input row, including duplicates and null ids. Null hosts are treated as a single host.
    A null or blank text has no words and fails. Lines without words are never removed.
    """
    profiles = stage(
        _profile_documents(
            repartition_small_input(
                docs.select("doc_id", "text", F.col(host_col).alias("host"))
            )
        )
    )
    lines = profiles.select("row_key", F.inline("lines"))
    matches = salted_join(
        lines,
        _find_boilerplate_lines(profiles, thresholds),
        ["line"],
        "documents",
        salt="row_key",
    )
    removals = matches.groupBy("row_key").agg(
        F.collect_set(F.struct("number", "words")).alias("removed")
    )

    n_words = F.col("n_words")
    removed_words = F.col("n_removed_words")
    too_repetitive = 100 * F.col("n_repeat_words") > thresholds.repeat_percent * n_words
    min_remaining_words = F.greatest(
        F.lit(thresholds.min_words), thresholds.min_remaining_share * n_words
    )
    zero = F.lit(0).cast("long")
    return (
        profiles.drop("lines")
        .join(removals, "row_key", "left")
        .withColumn("base_failed", (n_words < thresholds.min_words) | too_repetitive)
        .withColumn(
            "removed_lines", F.coalesce(F.sort_array("removed.number"), F.array())
        )
        .withColumn(
            "n_removed_words", F.ifnull(F.reduce("removed.words", zero, _add), zero)
        )
        .withColumn(
            "depleted",
            (removed_words > 0) & (n_words - removed_words < min_remaining_words),
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
        .drop("removed")
    )


def clean_documents(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_documents`, with boilerplate lines removed.

    All columns are preserved, and ``n_chars``, if present, is recomputed when the text changes.
    Duplicate rows are returned once.
    """
    passed = (
        evaluate_documents(docs, host_col, thresholds)
        .filter("kept")
        .select("row_key", "removed_lines")
        .distinct()
    )

    def strip_boilerplate(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(kept_indices, lambda idx: lines[idx]), "\n")

    stripped = F.when(
        F.size("removed_lines") > 0,
        let(F.split("document.text", "\n"), strip_boilerplate),
    )
    document = F.col("document").withField(
        "text", F.coalesce("stripped", "document.text")
    )
    if "n_chars" in docs.columns:
        length = F.length("stripped").cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", F.coalesce(length, "document.n_chars"))
    cleaned = attach_documents(passed, docs, host_col).withColumn("stripped", stripped)
    return cleaned.select(document.alias("document")).select("document.*")


def _profile_documents(docs: DataFrame) -> DataFrame:
    """Compute per-row metrics, plus the index, hash and word count of each non-blank line."""
    text = text_or_empty()
    host_hash = F.xxhash64("host", F.col("host").isNull())

    def profile_line(line_words: Column, idx: Column) -> Column:
        normalized = F.regexp_replace(
            lower_ascii(F.array_join(line_words, "")), "[0-9]+", "0"
        )
        line_hash = F.xxhash64(host_hash, normalized)
        return F.struct(
            idx.alias("number"),
            line_hash.alias("line"),
            F.size(line_words).alias("words"),
        )

    with_lines = (
        docs.withColumn("written", F.split(text, "\n"))
        .withColumn("line_words", F.transform("written", lambda line: words(line)))
        .withColumn(
            "lines",
            F.filter(
                F.transform("line_words", profile_line), lambda line: line.words > 0
            ),
        )
    )
    non_blank_lines = F.transform("lines.number", lambda idx: F.col("written")[idx])
    word_hashes = F.transform(F.flatten("line_words"), lambda word: F.xxhash64(word))
    return with_lines.select(
        row_key("host"),
        "doc_id",
        F.reduce("lines.words", F.lit(0).cast("long"), _add).alias("n_words"),
        F.length(remove_whitespace(text)).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        let(non_blank_lines, _count_duplicates).cast("long").alias("n_dup_lines"),
        let(let(word_hashes, _hash_windows), _words_in_repeated_windows)
        .cast("long")
        .alias("n_repeat_words"),
        "lines",
    )


def _find_boilerplate_lines(
    profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return each host-scoped ``line`` hash above the threshold, with its count of distinct ``documents``."""
    distinct_docs = profiles.select(F.col("lines.line").alias("lines")).distinct()
    return stage(
        distinct_docs.select(F.explode(F.array_distinct("lines")).alias("line"))
        .groupBy("line")
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > thresholds.line_documents)
    )


def _hash_windows(sequence: Column) -> Column:
    """Hash each sliding window to 64 bits. A million-word text has a 1 in 37 million chance of a collision."""
    first_items = F.slice(
        sequence, 1, F.greatest(F.size(sequence) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    offsets = range(1, REPEAT_WINDOW)
    return F.transform(
        first_items,
        lambda first, idx: F.xxhash64(first, *(sequence[idx + n] for n in offsets)),
    )


def _words_in_repeated_windows(windows: Column) -> Column:
    """Count words in repeated windows. Sorting makes duplicates adjacent, so this is O(n log n) rather than O(n^2)."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            return item.window.isin(
                F.get(sorted_windows, idx - 1).window,
                F.get(sorted_windows, idx + 1).window,
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return F.least(start - F.get(starts, idx - 1), F.lit(REPEAT_WINDOW))

        return F.reduce(F.transform(starts, count_new_words), F.lit(0), _add)

    indexed = F.transform(
        windows,
        lambda window, idx: F.struct(window.alias("window"), idx.alias("start")),
    )
    count = let(let(F.sort_array(indexed), find_repeated_starts), count_covered_words)
    return F.when(_count_duplicates(windows) > 0, count).otherwise(0)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _add(total: Column, item: Column) -> Column:
    return total + item
