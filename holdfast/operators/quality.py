"""Data quality rules for the data contract.

Each rule is defined once and reused for table reports, per-file quality gates, row-level quarantine
and running counts on streams. To add a rule, pass a tuple that extends RULES.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.contract import (
    DEPENDENCIES,
    ID,
    ID_PATTERN,
    NO,
    Contract,
    Dependency,
    Field,
)
from holdfast.functions.hashing import row_fingerprint
from holdfast.functions.numbers import count_true
from holdfast.functions.planning import without_whole_stage_codegen
from holdfast.operators.cleaning import RawColumns
from holdfast.operators.partitioning import lookup_join
from holdfast.sources.records import collect_bounded, records_frame
from holdfast.sources.storage import materialize

APPROVED, REJECTED = "APPROVED", "REJECTED"
FINGERPRINT_COLUMNS = ["key_a", "key_b"]


@dataclass(frozen=True)
class Rule:
    """A data quality rule whose violation count is the sum of up to three checks.

    `wrong_columns` checks the column names and counts as one violation. `faults` returns the violation
    count for each row. `unique` selects the columns that form a unique key: each duplicate after the
    first occurrence counts as one violation.
    """

    rule_id: str
    description: str
    wrong_columns: Callable[[Sequence[str], Contract], bool] | None = None
    faults: Callable[[RawColumns, Contract], Column] | None = None
    unique: Callable[[Sequence[str]], Sequence[str]] | None = None


def within_bounds(value: Column, field: Field) -> Column:
    """Check that the value is non-null and within the field's bounds. The result is never null."""
    lower_bound = float("-inf") if field.min_value is None else field.min_value
    upper_bound = float("inf") if field.max_value is None else field.max_value
    return F.coalesce(value.between(lower_bound, upper_bound), F.lit(False))


def is_well_formed_id(customer_id: Column) -> Column:
    return F.coalesce(customer_id.rlike(ID_PATTERN), F.lit(False))


def dependency_flags(
    cells: RawColumns, dependency: Dependency
) -> tuple[Column, Column]:
    """Return two non-null flags: the field is marked 'not applicable', and its service is absent."""
    not_applicable = cells.text(dependency.field).eqNullSafe(dependency.mark)
    return not_applicable, cells.text(dependency.service).eqNullSafe(NO)


def missing_total_and_zero_tenure_flags(cells: RawColumns) -> tuple[Column, Column]:
    """Return two non-null flags: `total_charges` is missing, and `tenure` is 0."""
    return cells.is_missing("total_charges"), cells.number("tenure").eqNullSafe(0)


def _count_domain_violations(cells: RawColumns, contract: Contract) -> Column:
    return count_true(
        ~F.coalesce(
            cells.text(field.name).isin(*field.allowed), F.lit(field.may_be_missing)
        )
        for field in contract.domain_fields
    )


def _count_numeric_violations(cells: RawColumns, contract: Contract) -> Column:
    def is_invalid(field: Field) -> Column:
        invalid = ~within_bounds(cells.number(field.name), field)
        return (
            invalid & ~cells.is_missing(field.name) if field.may_be_missing else invalid
        )

    return count_true(is_invalid(field) for field in contract.numeric_fields)


def _count_malformed_ids(cells: RawColumns, _: Contract) -> Column:
    return count_true([~is_well_formed_id(cells.text(ID))])


def _count_dependency_violations(cells: RawColumns, _: Contract) -> Column:
    return count_true(
        not_applicable != no_service
        for not_applicable, no_service in (
            dependency_flags(cells, d) for d in DEPENDENCIES
        )
    )


def _count_missing_total_violations(cells: RawColumns, _: Contract) -> Column:
    missing_total, zero_tenure = missing_total_and_zero_tenure_flags(cells)
    return count_true([missing_total & ~zero_tenure])


SCHEMA_RULE = Rule(
    "R1",
    "The columns are the contract's, in order",
    wrong_columns=lambda columns, contract: list(columns) != contract.names,
)
RULES = (
    SCHEMA_RULE,
    Rule(
        "R2",
        "Categories and the target hold allowed values",
        faults=_count_domain_violations,
    ),
    Rule(
        "R3",
        "Numeric fields hold numbers within their bounds",
        faults=_count_numeric_violations,
    ),
    Rule(
        "R4",
        "Customer ids are well formed and unique",
        faults=_count_malformed_ids,
        unique=lambda _: [ID],
    ),
    Rule("R5", "No row is repeated", unique=lambda columns: columns),
    Rule(
        "R6",
        "Dependent fields agree with their service",
        faults=_count_dependency_violations,
    ),
    Rule(
        "R7",
        "The total is missing only at tenure 0",
        faults=_count_missing_total_violations,
    ),
)


class QualityGateError(RuntimeError):
    """Raised to stop data that failed the quality gate from reaching the next stage."""


@dataclass(frozen=True)
class ValidationResult:
    """Violation counts per rule for one table."""

    violations: dict[str, int]

    @property
    def approved(self) -> bool:
        return not any(self.violations.values())

    def require_approval(self) -> None:
        if not self.approved:
            failed_rules = {
                rule_id: count for rule_id, count in self.violations.items() if count
            }
            raise QualityGateError(f"The data breaks quality rules: {failed_rules}")

    def report(self, spark: SparkSession) -> DataFrame:
        status = APPROVED if self.approved else REJECTED
        rows = (
            {
                "rule_id": rule_id,
                "violations": count,
                "passed": count == 0,
                "status": status,
            }
            for rule_id, count in self.violations.items()
        )
        return records_frame(
            spark,
            rows,
            "rule_id string, violations bigint, passed boolean, status string",
        )


def project_rule_inputs(
    df: DataFrame,
    contract: Contract,
    rules: Sequence[Rule] = RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Project wide rows to the columns the rules need: `by`, `rule_id`, `faults` and FINGERPRINT_COLUMNS.

    The fingerprint is a hash of the rule's unique key, or null for rules without a uniqueness check.
    """
    cells = RawColumns(df)
    columns = [name for name in df.columns if name not in by]
    row_rules = [rule for rule in rules if rule.faults or rule.unique]
    null_key = (F.lit(None).cast("long"),) * len(FINGERPRINT_COLUMNS)
    rule_exprs = []
    for rule in row_rules:
        violation_count = rule.faults(cells, contract) if rule.faults else F.lit(0)
        key = _unique_key(rule, cells, columns) if rule.unique else null_key
        rule_exprs += [
            without_whole_stage_codegen(F.lit(rule.rule_id)),
            violation_count.cast("int"),
            *key,
        ]
    wide_df = df.select(
        *by, *(column.alias(f"_{index}") for index, column in enumerate(rule_exprs))
    )
    stack_expr = F.expr(
        f"stack({len(row_rules)}, {', '.join(wide_df.columns[len(by) :])})"
    )
    unpivoted_df = wide_df.select(
        *by, stack_expr.alias("rule_id", "faults", *FINGERPRINT_COLUMNS)
    )
    return unpivoted_df.filter(
        (F.col("faults") > 0) | F.col(FINGERPRINT_COLUMNS[0]).isNotNull()
    )


def _unique_key(
    rule: Rule, cells: RawColumns, columns: Sequence[str]
) -> tuple[Column, Column]:
    return row_fingerprint([cells.value(name) for name in rule.unique(columns)])


def count_violations(
    df: DataFrame,
    contract: Contract,
    rules: Sequence[Rule] = RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count `violations` per group for each failed row-level rule, in a single scan."""
    duplicate_count = F.greatest(F.count(FINGERPRINT_COLUMNS[0]) - 1, F.lit(0))
    return (
        project_rule_inputs(df, contract, rules, by)
        .groupBy(*by, "rule_id", *FINGERPRINT_COLUMNS)
        .agg((F.sum("faults") + duplicate_count).alias("violations"))
        .filter(F.col("violations") > 0)
        .groupBy(*by, "rule_id")
        .agg(F.sum("violations").alias("violations"))
    )


def validate_table(
    df: DataFrame, contract: Contract, rules: Sequence[Rule] = RULES
) -> ValidationResult:
    """Run all rules on a table."""
    row_violations = dict(
        collect_bounded(count_violations(df, contract, rules), "rules", len(rules))
    )

    def count_rule_violations(rule: Rule) -> int:
        schema_mismatch = rule.wrong_columns is not None and rule.wrong_columns(
            df.columns, contract
        )
        return row_violations.get(rule.rule_id, 0) + schema_mismatch

    return ValidationResult(
        {rule.rule_id: count_rule_violations(rule) for rule in rules}
    )


def with_failed_rules(
    df: DataFrame, contract: Contract, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add `failed_rules`, each row's sorted failed rule ids. All occurrences of a duplicate fail, even the first."""
    cells, columns = RawColumns(df), df.columns
    uniqueness_rules = [
        Rule(rule.rule_id, rule.description, unique=rule.unique)
        for rule in rules
        if rule.unique
    ]
    failure_exprs = [
        F.when(rule.faults(cells, contract) > 0, rule.rule_id)
        for rule in rules
        if rule.faults
    ]

    if uniqueness_rules:
        key_counts_df = (
            project_rule_inputs(df, contract, uniqueness_rules)
            .groupBy("rule_id", *FINGERPRINT_COLUMNS)
            .count()
        )
        duplicate_keys_df = materialize(
            key_counts_df.filter(F.col("count") > 1).drop("count")
        )
    for index, rule in enumerate(uniqueness_rules):
        flag_column = f"_repeats_{index}"
        lookup_df = duplicate_keys_df.filter(
            F.col("rule_id") == rule.rule_id
        ).withColumnRenamed("rule_id", flag_column)
        keyed_df = df.withColumns(
            dict(zip(FINGERPRINT_COLUMNS, _unique_key(rule, cells, columns)))
        )
        df = lookup_join(keyed_df, lookup_df, FINGERPRINT_COLUMNS, "left")
        failure_exprs.append(F.col(flag_column))

    failed_rules = F.sort_array(
        F.array_except(F.array(*failure_exprs), F.array(F.lit(None)))
    )
    return df.select(
        *columns, without_whole_stage_codegen(failed_rules).alias("failed_rules")
    )
