from __future__ import annotations

from math import inf, nan

import pytest

from holdfast.contract import RAW_TYPES
from holdfast.operators import quality
from holdfast.operators.quality import RULES, QualityGateError, Rule
from holdfast.plans.quality.jobs import (
    audit_subscribers,
    batch_digests,
    quality_report,
    quarantine_subscribers,
)
from holdfast.sources.digests import digest
from holdfast.sources.tables import read_table
from tests.support import (
    at,
    index_by_key,
    customer,
    make_dataframe,
    month_start,
    subscriber,
)

RULE_VIOLATION_CASES = [
    ({}, []),
    ({"tenure": 0, "total_charges": " "}, []),
    ({"tenure": 72, "monthly_charges": 118.75, "total_charges": " 1e3 "}, []),
    ({"phone_service": "No", "multiple_lines": "No phone service"}, []),
    ({"gender": "female"}, ["R2"]),
    ({"churn": None}, ["R2"]),
    ({"tenure": 73}, ["R3"]),
    ({"senior_citizen": None}, ["R3"]),
    ({"monthly_charges": nan}, ["R3"]),
    ({"monthly_charges": inf}, ["R3"]),
    ({"total_charges": "abc"}, ["R3"]),
    ({"total_charges": "-0.01"}, ["R3"]),
    ({"customer_id": "12-AB"}, ["R4"]),
    ({"multiple_lines": "No phone service"}, ["R6"]),
    ({"internet_service": "No"}, ["R6"]),
    ({"total_charges": ""}, ["R7"]),
    ({"total_charges": None, "tenure": None}, ["R3", "R7"]),
]


def test_rows_are_flagged_with_expected_failed_rules(spark, contract):
    rows = [
        subscriber(i, **overrides)
        for i, (overrides, _) in enumerate(RULE_VIOLATION_CASES)
    ]
    actual = index_by_key(
        quality.with_failed_rules(make_dataframe(spark, rows), contract), "customer_id"
    )
    assert [actual[row["customer_id"]].failed_rules for row in rows] == [
        rules for _, rules in RULE_VIOLATION_CASES
    ]


def test_duplicate_counts_exclude_first_occurrence(spark, contract):
    rows = [subscriber(1)] * 3 + [
        subscriber(2),
        subscriber(2, tenure=11),
        subscriber(3, internet_service="No"),
    ]
    violations = quality.validate_table(
        make_dataframe(spark, rows), contract
    ).violations
    assert violations == {"R1": 0, "R2": 0, "R3": 0, "R4": 3, "R5": 2, "R6": 6, "R7": 0}


@pytest.mark.parametrize(
    "columns", [list(RAW_TYPES)[::-1], list(RAW_TYPES)[1:], [*RAW_TYPES, "note"]]
)
def test_schema_mismatch_is_reported_without_raising(spark, tables, columns):
    tables.add(
        "subscribers",
        [subscriber()],
        ", ".join(f"{name} {RAW_TYPES.get(name, 'string')}" for name in columns),
    )
    schema_check = index_by_key(quality_report(spark, tables.path), "rule_id")["R1"]
    assert (schema_check.violations, schema_check.status) == (1, "REJECTED")


def test_custom_rule_is_reported_and_can_fail_quality_gate(spark, tables, warehouse):
    tables.add("subscribers", [subscriber(1), subscriber(2, total_charges="1")])
    assert {
        row.status
        for row in quality_report(spark, tables.path, blocking=True).collect()
    } == {"APPROVED"}

    def is_total_below_monthly(cells, _):
        return cells.number("total_charges") < cells.number("monthly_charges")

    rules = (
        *RULES,
        Rule("R8", "The total covers a month", faults=is_total_below_monthly),
    )
    with pytest.raises(QualityGateError, match="R8"):
        quality_report(spark, tables.path, warehouse.root, rules, blocking=True)
    assert (
        index_by_key(warehouse.read("quality_report"), "rule_id")["R8"].violations == 1
    )


def test_every_row_is_either_quarantined_or_accepted(
    spark, awkward, warehouse, contract
):
    quarantine_subscribers(spark, awkward, warehouse.root)
    screened_df = warehouse.read("screened_subscribers").drop("failed_rules")
    accepted_df = screened_df.filter("verdict = 'accepted'").drop("verdict")
    combined_df = accepted_df.union(
        screened_df.filter("verdict = 'quarantined'").drop("verdict")
    )
    assert digest(combined_df) == digest(read_table(spark, awkward, "subscribers"))
    assert (
        accepted_df.count() > 0
        and quality.validate_table(accepted_df, contract).approved
    )


def test_audit_writes_supplementary_reports(spark, tables, warehouse):
    rows = [subscriber(1)] * 2 + [
        subscriber(1, tenure=0, total_charges=""),
        subscriber(2, total_charges=None, churn="Yes"),
    ]
    tables.add("subscribers", rows)
    audit_subscribers(spark, tables.path, warehouse.root)
    assert warehouse.read("audit_dimensions").first() == (4, 21, 1, 2)
    assert dict(warehouse.read("audit_missing_totals").collect()) == {0: 1, 10: 1}
    assert index_by_key(warehouse.read("audit_coherence"), "field_name")[
        "total_charges"
    ][1:] == (1, 1, 0)
    assert index_by_key(warehouse.read("audit_target"), "churn")["Yes"].pct == 25


def test_batch_digests_depend_on_content_not_row_order_or_load_time(
    spark, tables, warehouse
):
    rows = [subscriber(1), subscriber(2), subscriber(customer_id=None)]
    batches = {
        1: rows,
        2: rows[::-1],
        3: rows + rows[:1],
        4: [*rows[:2], subscriber(customer_id=customer(3))],
    }
    for month, batch in batches.items():
        tables.add(
            "subscriber_months",
            [
                row | {"batch_month": month_start(month), "loaded_at": at(month)}
                for row in batch
            ],
        )
    batch_digests(spark, tables.path, warehouse.root)
    actual = index_by_key(
        batch_digests(spark, tables.path, warehouse.root), "batch_month"
    )
    assert actual[month_start(1)].digest == actual[month_start(2)].digest
    assert len({row.digest for row in actual.values()}) == 3
    assert warehouse.read("batch_lineage").count() == 8
