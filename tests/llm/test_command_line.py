"""Every corpus job is a command, and makes nothing of empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from routeloom.llm import __main__ as command_line


def test_every_job_stores_an_empty_result_for_empty_tables(
    spark, small_dir, tmp_path, monkeypatch
):
    def run(job):
        command_line.main(
            [job.__name__, "--input", str(tmp_path), "--output", f"{tmp_path}/out"]
        )
        return spark.read.parquet(f"{tmp_path}/out/results/{job.__name__}").count()

    for name in ("documents", "labels", "conversations"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    with ThreadPoolExecutor(5) as pool:
        assert list(pool.map(run, command_line.JOBS)) == [0] * 10
