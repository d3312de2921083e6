"""Pipeline that transforms raw documents into token IDs in training order.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the shared directory and
read back as the next stage's input, so executor loss never recomputes an earlier stage. All stages
except the last preserve their input columns. Empty input produces empty output, and each operator
documents how it handles nulls and duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.llm import curriculum, exact_dedup, line_rules, pieces, simhash
from routeloom.llm.queries import plan_production_mix
from routeloom.workspace import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that fail the rules or have too little text left."""
    return line_rules.clean_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the curriculum's mix plan and sort them into training order."""
    return curriculum.apply_mix_plan(docs, plan_production_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``ids`` and record its position in training order as ``sequence``."""
    indexed_df = curriculum.add_parquet_row_index(
        docs.select("doc_id", "source", "text"), "sequence"
    )
    encoded_df = pieces.encode_documents(
        indexed_df, pieces.Vocabulary.load(), ("doc_id", "sequence", "source")
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
