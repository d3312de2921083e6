"""End-to-end tests for the corpus pipeline. Inline texts are synthetic."""

import re

import pyarrow as pa
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from routeloom.llm.pieces import Vocabulary
from routeloom.workspace import stage
from tests.comparison import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    make_documents_df,
    make_documents,
    generate_text,
    write_documents,
)


def test_each_stage_processes_previous_stage_output(spark, monkeypatch):
    clean_docs = [
        document(
            n, f"{generate_text(n, 60)}\nAll rights reserved", ["a", "b", None][n % 3]
        )
        for n in range(30)
    ]
    long_doc = document(30, EDGE_CASE_TEXTS[-1])
    exact_duplicate = document(31, generate_text(4, 60).replace(" ", "", 3))
    near_duplicate = document(32, EDGE_CASE_TEXTS[-1] + " more")
    low_quality_docs = make_documents(
        [*EDGE_CASE_TEXTS[:-1], "buy now " * 40], first=40
    )
    docs_df = input_df = make_documents_df(
        spark,
        [
            *clean_docs,
            clean_docs[0],
            long_doc,
            exact_duplicate,
            near_duplicate,
            *low_quality_docs,
        ],
    )

    plans = []
    write_parquet = DataFrameWriter.parquet
    results = {}
    python_operators = {}

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stage(transform(spark, docs_df, ""))
        results[name], python_operators[name] = records(docs_df), re.findall(
            "Python|Pandas|Arrow", "".join(plans)
        )
        assert not re.search("Cartesian|NestedLoop|BatchEvalPython", "".join(plans))
        # Only the per-range totals (one row per partition) may be shuffled to a single partition.
        assert not re.search(
            r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys=\[_range#\d+\])",
            "".join(plans),
        )
        plans.clear()

    def get_doc_ids(stage_name):
        return sorted(row["doc_id"] for row in results[stage_name])

    assert not python_operators["quality_rules"] and not python_operators["mix_sources"]
    assert get_doc_ids("quality_rules") == list(range(33))
    assert get_doc_ids("exact_dedup") == [*range(31), 32]
    assert get_doc_ids("simhash_near_dedup") == list(range(31))
    assert max(map(get_doc_ids("mix_sources").count, range(31))) == 2

    encoded = sorted(results["sentencepiece_encoding"], key=lambda row: row["sequence"])
    texts = (
        Vocabulary.load().decode(pa.array([row["ids"] for row in encoded])).to_pylist()
    )
    assert texts == [row["text"] for row in results["mix_sources"]]
    assert not any("reserved" in text for text in texts)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).count() == 0
