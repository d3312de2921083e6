"""Jobs that run each corpus operator on a directory of Parquet tables with production parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.llm import (
    chat,
    credentials,
    curriculum,
    exact_dedup,
    language_model,
    line_rules,
    personal_data,
    pieces,
    quality,
    simhash,
)
from routeloom.llm.spans import Pattern, format_spans

QUALITY_THRESHOLD = 0.3
# Increasing, midpoint-peaking and decaying schedules, with areas under the curve of 5, 2 and 1.
MIX_SCHEDULES = (((0, 3), (1, 7)), ((0, 1), (0.5, 3), (1, 1)), ((0, 1.5), (1, 0.5)))
MIX_SHARE = 1.5
MIX_EPOCHS = 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one of seven folds held out, then score all documents."""
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, 7)
    model = language_model.train_language_model(docs.filter(~is_held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets and their associated identifiers and endpoints in each document."""
    spans_df = credentials.find_credentials(_read_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, credentials.STRONG_PATTERNS, "strong")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with one of five folds held out, then score all documents."""
    is_held_out = _is_in_fold(0, 5)
    features_df = quality.extract_document_features(
        _read_table(spark, data_dir, "documents")
    )
    model = quality.train_classifier(
        features_df, _read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = quality.score_documents(features_df, model)
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the training mix and return all documents ordered by their first position in it."""
    plan_df = plan_production_mix(_read_table(spark, data_dir, "documents"))
    return plan_df.orderBy(F.get("positions", 0).asc_nulls_last(), "row_key").drop(
        "row_key"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and assign it to a near-duplicate group."""
    groups_df = simhash.find_near_duplicates(_read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups_df.select("doc_id", fingerprint_hex, "component_id", "kept")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each speaker's perspective, with token ids and a loss mask."""
    examples_df = chat.render_speaker_perspectives(
        _read_table(spark, data_dir, "conversations")
    )
    return chat.tokenize_with_loss_mask(
        examples_df.drop("messages"), pieces.Vocabulary.load()
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger on pattern matches from the corpus, then detect PII in each document."""
    docs = _read_table(spark, data_dir, "documents")
    tagger = personal_data.train_tagger(personal_data.pattern_labels(docs))
    return _build_span_report(
        personal_data.find_personal_data(docs, tagger),
        personal_data.PATTERNS,
        "by_pattern",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained member of its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(
        _read_table(spark, data_dir, "documents")
    ).drop("row_key")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document metrics and evaluate the rules on the text left after per-source boilerplate removal."""
    results_df = line_rules.evaluate_documents(
        _read_table(spark, data_dir, "documents")
    )
    with_counts_df = results_df.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    )
    return with_counts_df.drop("row_key", "removed_lines")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of both results for comparison."""
    docs = _read_table(spark, data_dir, "documents")
    return pieces.encode_documents(
        docs, pieces.Vocabulary.load(), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan the training mix, assigning ``MIX_SCHEDULES`` to sources in round-robin order."""
    return curriculum.plan_mix(
        docs,
        curriculum.assign_schedules_round_robin(docs, MIX_SCHEDULES),
        MIX_SHARE,
        MIX_EPOCHS,
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _build_span_report(
    spans_df: DataFrame, patterns: Sequence[Pattern], pattern_flag_field: str
) -> DataFrame:
    """Report per-kind counts and a digest of the pattern-matched spans, along with the list of all spans."""
    pattern_spans = F.filter("spans", lambda span: span[pattern_flag_field])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return spans_df.select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in patterns),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("long").alias("n_added"),
    )
