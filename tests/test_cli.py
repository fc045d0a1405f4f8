from __future__ import annotations

import pytest

from holdfast.catalog import JOBS
from holdfast.cli import main
from tests.support import subscriber


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS) and all(
        line.endswith(".") for line in lines
    )


def test_run_prints_and_writes_result(spark, tables, warehouse, capsys):
    tables.add("subscribers", [subscriber()])
    main(["run", "quality_report", "--data", tables.path, "--out", warehouse.root])
    assert "APPROVED" in capsys.readouterr().out
    assert warehouse.read("results/quality_report").count() == 7


@pytest.mark.parametrize(
    ("command", "named"),
    [
        (["stages", "split"], "'features'"),
        (["stages", "cleen"], "cleen"),
        (["run", "target_balance"], "subscribers"),
    ],
)
def test_missing_input_or_unknown_stage_exits_with_error(
    spark, tables, warehouse, capsys, command, named
):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--data", tables.path, "--out", warehouse.root])
    assert exc_info.value.code == 1 and named in capsys.readouterr().err


def test_options_are_passed_to_job(spark, tables, warehouse, capsys):
    tables.add("subscribers", [subscriber()])
    command = [
        "run",
        "predict_subscribers",
        "--data",
        tables.path,
        "--out",
        warehouse.root,
        "--set",
    ]
    main([*command, "threshold=0.0"])
    assert warehouse.read("predictions").first().churn_class == "Yes"
    with pytest.raises(SystemExit):
        main([*command, "treshold=0"])
    assert "has no options ['treshold']" in capsys.readouterr().err
