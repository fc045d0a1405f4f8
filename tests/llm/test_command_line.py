from __future__ import annotations

from holdfast.llm.__main__ import main


def test_cli_writes_job_output(spark, samples, tmp_path):
    main(
        [
            "dedup_lines",
            "--data",
            str(samples / "sf0.001"),
            "--out",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 200
