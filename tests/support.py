"""Helpers for building small input tables and comparing results. All test customers are synthetic."""

from __future__ import annotations

import hashlib
import io
import json
import math
import shutil
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.contract import ADD_ONS, COLUMNS, TARGET
from holdfast.plain_sql import load_sql
from holdfast.sources.tables import SCHEMAS

FIXED_TABLES = ("field_specs", "model_terms", "search_space")
START = datetime(2025, 1, 1)

# Without these settings, Spark would coalesce small data into one partition and use broadcast joins.
LARGE_DATA_SPARK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SMALL_ENSEMBLE_PARAMS = {
    "forest": {"trees": "12", "max_depth": "5"},
    "boosted": {"trees": "6", "max_depth": "3"},
}


def month_start(number: int) -> date:
    return date(2025, number, 1)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def customer(number: int) -> str:
    return f"{number:04d}-ABCDE"


def subscriber(number: int = 1, **changes) -> dict:
    """Build a valid raw subscriber row and apply the given overrides."""
    row = {
        **dict.fromkeys(COLUMNS, "No"),
        **dict.fromkeys(ADD_ONS, "Yes"),
        "customer_id": customer(number),
        "gender": "Female",
        "senior_citizen": 0,
        "tenure": 10,
        "phone_service": "Yes",
        "internet_service": "DSL",
        "contract": "One year",
        "payment_method": "Mailed check",
        "monthly_charges": 50.0,
        "total_charges": "500.00",
    }
    return row | changes


def make_csv(
    rows: Iterable[dict],
    header: Iterable[str] = COLUMNS,
    ending: str = "\n",
    quote: str = "",
) -> str:
    header = list(header)
    lines = [
        header,
        *(
            ["" if row.get(name) is None else str(row[name]) for name in header]
            for row in rows
        ),
    ]
    return "".join(
        ",".join(f"{quote}{cell}{quote}" for cell in line) + ending for line in lines
    )


def make_delivery(file_id: int, csv_text: str, **changes) -> dict:
    """Build a file delivery row with a valid checksum and apply the given overrides."""
    row = {
        "file_id": file_id,
        "file_path": f"region/{file_id}.csv",
        "received_at": at(file_id),
        "declared_sha256": hashlib.sha256(csv_text.encode()).hexdigest(),
        "csv_text": csv_text,
    }
    return row | changes


def payload(number: int = 1, without: Iterable[str] = (), **changes) -> str:
    """Build a JSON request body from valid defaults, applying overrides and omitting the fields in `without`."""
    fields = subscriber(number, total_charges=500.0) | changes
    return json.dumps(
        {
            name: value
            for name, value in fields.items()
            if name not in (TARGET, *without)
        }
    )


def request(request_id: int, body: str | None, **changes) -> dict:
    timestamps = {"sent_at": at(request_id), "received_at": at(request_id + 1)}
    return {
        "request_id": request_id,
        "channel": "web",
        **timestamps,
        "payload": body,
    } | changes


def score(
    score_id: int, customer_id: str | None, churn_prob: float | None, **changes
) -> dict:
    row = {
        "score_id": score_id,
        "run_id": 1,
        "customer_id": customer_id,
        "churn_prob": churn_prob,
    }
    return row | {"churn_class": "No", "predicted_at": at(score_id)} | changes


def make_scoring_run(run_id: int = 1, **changes) -> dict:
    row = {
        "run_id": run_id,
        "batch_month": month_start(1),
        "model_name": "logistic",
        "model_version": "1",
        "threshold": 0.5,
        "created_at": at(run_id),
        "source_sha256": "a" * 64,
        "source_path": f"batches/{run_id}.csv",
        "source_rows": 10,
    }
    return row | changes


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: str = SCHEMAS["subscribers"]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


class InputTables:
    """A directory of input tables. Each `add` appends a Parquet part file to simulate streaming input."""

    def __init__(self, folder: Path, fixed_tables_dir: Path):
        self.folder, self.path = folder, str(folder)
        folder.mkdir()
        for name in FIXED_TABLES:
            shutil.copyfile(
                fixed_tables_dir / f"{name}.parquet", folder / f"{name}.parquet"
            )

    def add(self, name: str, rows: Iterable[dict], schema: str | None = None) -> None:
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, schema or SCHEMAS[name]), part_file)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(conn.sql(load_sql(name)))


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.9g}") for value in row.values() if isinstance(value, float)
    ]


def _rows_equal(actual: dict, expected: dict) -> bool:
    # Scale the tolerance, since a sum that cancels to zero retains the rounding error of its largest terms.
    tolerance = 1e-9 + 1e-14 * max(
        (abs(v) for v in expected.values() if isinstance(v, float)), default=0
    )
    return all(
        type(a) is type(b)
        and (math.isclose(a, b, abs_tol=tolerance) if isinstance(a, float) else a == b)
        for a, b in zip(actual.values(), expected.values())
    )


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.columns == expected.column_names
    actual_rows, expected_rows = (
        sorted(t.to_pylist(), key=_sort_key) for t in (actual.toArrow(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _rows_equal(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def index_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def compute_reference_metrics(
    scores: Iterable[tuple[float, bool]],
) -> dict[str, float | None]:
    """Compute the ten classification metrics for (probability, label) pairs directly from their definitions."""
    probs, labels = map(np.array, zip(*scores))
    positives = probs[labels]
    negatives = probs[~labels]
    tp = int((positives >= 0.5).sum())
    fp = int((negatives >= 0.5).sum())
    fn, tn = len(positives) - tp, len(negatives) - fp
    concordance_rates = [
        np.mean((p > negatives) + (p == negatives) / 2)
        for p in positives
        if len(negatives)
    ]
    precisions = [labels[probs >= p].mean() for p in positives]
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "recall_pos": tp / max(tp + fn, 1),
        "precision_pos": tp / max(tp + fp, 1),
        "f1_pos": 2 * tp / max(2 * tp + fp + fn, 1),
        "accuracy": (tp + tn) / len(probs),
        "auc_roc": np.mean(concordance_rates) if concordance_rates else None,
        "auc_pr": np.mean(precisions) if precisions else None,
    }


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map every file under `folder` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
