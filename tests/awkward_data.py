"""Small input tables full of edge cases: nulls, ties, duplicates, hot keys and malformed text.

All data is synthetic, including the corrupted files and payloads.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal
from math import inf, nan

from holdfast.contract import ADD_ONS, COLUMNS, RAW_TYPES
from tests.support import (
    at,
    make_csv,
    customer,
    make_delivery,
    month_start,
    payload,
    request,
    score,
    make_scoring_run,
    subscriber,
)

HOT_CUSTOMER = customer(0)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t",
    "yes",
    "No ",
    "S\u00ed",
    "Si\u0301",
    "\U0001f600",
    "\uffee",
    "x" * 300,
    "constant",
]
EDGE_CASE_IDS = [
    None,
    "",
    "0001-abcde",
    "0001-ABCDE\n",
    "\u0660\u0660\u0660\u0661-ABCDE",
    "\U0001f600" * 20,
    "x" * 21,
]
EDGE_CASE_TOTALS = [
    None,
    "",
    " \t",
    "NaN",
    "Infinity",
    "12.5d",
    "0x1p3",
    "1,5",
    " +1.2E+03\n",
    "1.",
    ".5",
    "1e999",
    "-3",
]
EDGE_CASE_VALUES = {
    "customer_id": EDGE_CASE_IDS,
    "senior_citizen": [None, 2, -1],
    "tenure": [None, -1, 0, 73, 2**31 - 1],
    "monthly_charges": [None, nan, inf, -inf, -0.0, 18.245, -20.125, 1e12],
    "total_charges": EDGE_CASE_TOTALS,
}


def make_valid_row(rng: random.Random, customer_number: int) -> dict:
    tenure = rng.randint(0, 72)
    monthly_charges = rng.randrange(2000, 11000, 5) / 100
    internet = rng.choice(["DSL", "Fiber optic", "No"])
    contract = rng.choice(["Month-to-month", "One year", "Two year"])
    churn_prob = 0.05 + 0.45 * (contract == "Month-to-month") + 0.4 * (tenure < 18)
    return subscriber(
        customer_number,
        gender=rng.choice(["Female", "Male"]),
        senior_citizen=rng.randint(0, 1),
        tenure=tenure,
        internet_service=internet,
        contract=contract,
        payment_method=rng.choice(["Electronic check", "Mailed check"]),
        monthly_charges=monthly_charges,
        total_charges=f"{tenure * monthly_charges:.2f}" if tenure else " ",
        churn="Yes" if rng.random() < churn_prob else "No",
        **{
            name: (
                "No internet service" if internet == "No" else rng.choice(["Yes", "No"])
            )
            for name in ADD_ONS
        },
    )


def _make_dirty_rows(
    rng: random.Random, num_rows: int, num_customers: int
) -> list[dict]:
    rows = [
        make_valid_row(
            rng,
            rng.choice([0, rng.randrange(num_customers), rng.randrange(num_customers)]),
        )
        for _ in range(num_rows)
    ]
    for row in rows:
        for name in rng.sample(
            [*COLUMNS, *EDGE_CASE_VALUES, *EDGE_CASE_VALUES], rng.choice([0, 0, 1, 3])
        ):
            row[name] = rng.choice(EDGE_CASE_VALUES.get(name, EDGE_CASE_TEXTS))
    null_and_nan_rows = [
        subscriber(9001, monthly_charges=value) for value in (None, nan)
    ]
    swapped_null_rows = [
        subscriber(9002, partner=None),
        subscriber(9002, dependents=None),
    ]
    return (
        rows
        + rng.choices(rows, k=num_rows // 10)
        + null_and_nan_rows
        + swapped_null_rows
        + [dict.fromkeys(RAW_TYPES)] * 2
    )


def _files(rng: random.Random) -> list[dict]:
    def make_rows(num_rows: int = 4) -> list[dict]:
        return [
            make_valid_row(rng, customer_number)
            for customer_number in rng.sample(range(3000), num_rows)
        ]

    valid_csv = make_csv(make_rows())
    header = ",".join(COLUMNS)
    contents = [
        *[valid_csv] * 4,
        make_csv(make_rows(2001)),
        make_csv(make_rows(1000), ending="\r\n", quote='"'),
        "\n\r\n" + make_csv(make_rows(), ending="\n\n").rstrip(),
        "",
        "\r\n\n",
        " ",
        header,
        header + "\r",
        header + ",\n",
        valid_csv[:-30],
        valid_csv + "a,b\n",
        valid_csv.replace("DSL", 'D"SL').replace("Male", '"Ma\nle"'),
        valid_csv.replace("gender", '"gender'),
        valid_csv.replace("gender", '"gen,""der"'),
        "\ufeff" + valid_csv,
        make_csv(make_rows(), reversed(COLUMNS)),
        make_csv(make_rows(), [*COLUMNS, "tenure"]),
        make_csv(make_rows(), ["note", "Gender", "note", *COLUMNS[2:]]),
        make_csv(
            [
                subscriber(tenure="7.9", senior_citizen="0.5"),
                subscriber(2, tenure=" 0 ", total_charges=None),
            ]
        ),
        make_csv([subscriber(), subscriber(total_charges="500.0")]),
        make_csv([subscriber(), subscriber(gender='"Female"')]),
        make_csv(
            [
                subscriber(
                    gender='"a,""b"""', partner='""', dependents='""""', contract="$1\\"
                )
            ]
        ),
        make_csv([dict.fromkeys(COLUMNS)]),
        *(make_csv([row]) for row in _make_dirty_rows(rng, 40, 40)),
    ]
    files = [
        make_delivery(file_id, text, received_at=at(rng.randrange(3)))
        for file_id, text in enumerate(contents)
    ]
    checksum = files[0]["declared_sha256"]
    declared_checksums = [None, "", checksum.upper(), checksum + " "]
    return files + [
        make_delivery(-1 - index, valid_csv, declared_sha256=value)
        for index, value in enumerate(declared_checksums)
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    valid = payload()
    json_edge_cases = [
        None,
        "",
        "7",
        " 7 ",
        "7.5",
        "x",
        "NaN",
        True,
        [],
        {"a": 1},
        7,
        7.0,
        7.5,
        -1,
        0,
        1e300,
        "No",
        'a"\\b',
    ]
    bodies = [
        *[
            None,
            "",
            "null",
            "7",
            "{}",
            f"[{valid}]",
            valid + "x",
            valid + valid,
            valid + "]",
            valid + ',{"":""}]',
        ],
        *[
            valid[:-1],
            valid[:-1] + ",}",
            valid.replace('"', "'"),
            valid.replace("50.0", "NaN"),
            f" \n{valid}\t",
        ],
        valid.replace("50.0", "050.0"),
        valid.replace("Female", "Fe\tmale"),
        valid.replace("Female", "\\u0046emale").replace("tenure", "\\u0074enure"),
        valid[:-1] + ', "tenure": 99}',
        '{"tenure": 99, "x": {"a": 1, "a": 2}, "x": null, "": 1, " tenure": 1, '
        + valid[1:],
        '{"tenure": 99, ' + valid[1:],
        payload(remarks='say "hi" \\' * 4000),
        *(
            payload(tenure=tenure, without=["total_charges"])
            for tenure in (0, 5, 99, 0.5, "3", None)
        ),
        *(
            payload(**{name: value})
            for name in ("gender", *EDGE_CASE_VALUES)
            for value in json_edge_cases
        ),
        *(payload(customer_id=customer_id) for customer_id in EDGE_CASE_IDS),
    ]
    for _ in range(300):
        row = make_valid_row(rng, rng.choice([0, rng.randrange(60)]))
        bodies.append(
            payload(**row | {"total_charges": row["total_charges"].strip() or None})
        )
    requests = []
    for request_id, body in enumerate(bodies):
        sent_hour = 24 * rng.randrange(0, 70, 3)
        delay_hours = rng.choice([0, 0, 1, 168, 168.001])
        requests.append(
            request(
                request_id,
                body,
                sent_at=at(sent_hour),
                received_at=at(sent_hour + delay_hours),
            )
        )
    return requests + rng.choices(requests, k=40) + [requests[-1]] * 150


def _make_scores(rng: random.Random) -> list[dict]:
    scores = [
        score(
            score_id,
            rng.choice(
                [
                    HOT_CUSTOMER,
                    HOT_CUSTOMER,
                    rng.choice(EDGE_CASE_IDS),
                    *map(customer, rng.sample(range(70), 3)),
                ]
            ),
            rng.choice(
                [
                    rng.random(),
                    rng.randrange(11) / 10,
                    rng.choice([None, nan, inf, -0.1, 1.1, 0.5000005]),
                ]
            ),
            run_id=rng.randrange(24),
            churn_class=rng.choice(["Yes", "No"] * 4 + [None, "yes"]),
            predicted_at=at(rng.randrange(20)),
        )
        for score_id in range(1800)
    ]
    fixed_scores = [
        score(2000 + n, customer(n), prob, run_id=30 + n // 2)
        for n, prob in enumerate([0.3, 0.3, 0.3, 0.9, 0.1])
    ]
    return scores + fixed_scores + rng.choices(scores, k=100)


def _make_runs(rng: random.Random) -> list[dict]:
    runs = [
        make_scoring_run(
            run_id,
            batch_month=month_start(run_id % 7 + 1),
            model_name=["logistic", "forest", "boosted"][run_id % 3],
            model_version=rng.choice([None, "2"]),
            threshold=rng.choice([0.5, 0.345, 1.0, 0.0, 0.5, None, nan, 1.5]),
            created_at=at(rng.randrange(3)),
            source_sha256=rng.choice(["a", "b", "c", "A", None]),
        )
        for run_id in range(22)
    ]
    return runs + [
        make_scoring_run(
            30 + n, batch_month=month_start(n + 1), model_name="flat", source_sha256="d"
        )
        for n in range(4)
    ]


def _make_stored_predictions(rng: random.Random) -> list[dict]:
    return [
        {
            "customer_id": customer(customer_number),
            "churn_prob": Decimal(rng.randrange(10**6)) / 10**6,
            "churn_class": rng.choice(["Yes", "No", "no"]),
            "model_name": "logistic",
            "model_version": "1",
            "source_sha256": rng.choice(["a", "b", "gone", "lost"]),
            "threshold": Decimal("0.50"),
            "predicted_at": at(rng.randrange(14, 22)),
        }
        for customer_number in range(1, 100, 2)
    ]


def _make_trials(rng: random.Random) -> list[dict]:
    forest_params = {"trees": "200", "max_depth": "10", "min_leaf": "3"}
    params = [
        *["{}", "", "[]", '{"c": "1"', '{"c": "1"} x', "{'c': '1'}"],
        *[
            '{"c":"1"}',
            '{ "c" : "1" }',
            '{"c": "1.0"}',
            '{"c": "10", "c": "0.1"}',
            '{"c": "1", "l1_ratio": "0"}',
        ],
        json.dumps(forest_params),
        json.dumps(forest_params, sort_keys=True, indent=1),
        '{"max_depth": "10,min_leaf=3,trees=200"}',
    ]

    def make_metrics() -> dict | None:
        values = [0.5, 0.6, 0.7] * 4 + [None, nan, inf]
        return rng.choice(
            [
                None,
                *[{"auc_pr": rng.choice(values), "recall_pos": rng.choice(values)}] * 9,
            ]
        )

    return [
        {
            "trial_id": trial_id - 5,
            "study_id": rng.choice([0, rng.randrange(40), rng.randrange(40)]),
            "model_family": rng.choice(["logistic", "logistic", "forest", "Forest"]),
            "trial_kind": rng.choice(["default", "grid", "univariate", "random"]),
            "swept_param": rng.choice([None, "c", "trees", ""]),
            "params": rng.choice(params),
            "metrics": make_metrics(),
            "train_sha256": rng.choice(["t"] * 6 + ["u", None]),
            "validation_sha256": rng.choice(["v"] * 6 + ["w", None]),
            "created_at": at(0),
        }
        for trial_id in range(500)
    ]


def _make_events(rng: random.Random, trials: list[dict]) -> list[dict]:
    metric_values = [0.6, 0.7] * 4 + [None, nan]
    return [
        {
            "event_id": event_id,
            "study_id": rng.choice([trial["study_id"]] * 9 + [rng.randrange(45)]),
            "event_kind": rng.choice(
                ["register", "promote", "discard"] * 3 + ["archive", "Promote"]
            ),
            "model_family": trial["model_family"],
            "version_no": rng.choice([None, 1, 2, 3, 4]),
            "trial_id": rng.choice([trial["trial_id"]] * 19 + [9999]),
            "test_auc_pr": rng.choice(metric_values),
            "test_recall": rng.choice(metric_values),
            "event_at": at(rng.randrange(4)),
        }
        for event_id, trial in enumerate(rng.choices(trials, k=900))
    ]


def make_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows in random order for every input table that grows, keyed by table name."""
    rng = random.Random(seed)
    monthly_rows = [
        row
        | {"batch_month": month_start(month), "loaded_at": at(rng.randrange(9))}
        | overrides
        for month, overrides in {
            1: {},
            2: {},
            3: {"churn": "No"},
            5: {},
            6: {"churn": None, "tenure": None},
        }.items()
        for row in _make_dirty_rows(rng, 150, 60)
    ]
    trials = _make_trials(rng)
    tables = {
        "subscribers": _make_dirty_rows(rng, 700, 3000),
        "subscriber_months": monthly_rows,
        "extract_files": _files(rng),
        "score_requests": _make_requests(rng),
        "score_history": _make_scores(rng),
        "scoring_runs": _make_runs(rng),
        "stored_predictions": _make_stored_predictions(rng),
        "experiment_runs": trials,
        "registry_events": _make_events(rng, trials),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
