"""Describing what is wrong with raw rows, field by field, without changing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.contract import COLUMNS, DEPENDENCIES, ID, Contract, Field
from holdfast.functions.hashing import row_fingerprint, hex_prefix_to_uint32
from holdfast.functions.labels import churned, case_when, is_labelled
from holdfast.functions.numbers import percent, sum_where
from holdfast.operators.cleaning import RawColumns
from holdfast.operators.partitioning import SHARD, with_shard
from holdfast.operators.quality import (
    is_well_formed_id,
    dependency_flags,
    missing_total_and_zero_tenure_flags,
    within_bounds,
)
from holdfast.sources.records import names_frame, records_frame

# HyperLogLog sketches of 2^14 buckets have a standard error below 1%.
SKETCH_LOG_BUCKETS = 14


def audit_fields(rows: DataFrame, contract: Contract) -> DataFrame:
    """Per contract field: its stored type, missing and unparsable cells, observed values and compliance."""
    cells = RawColumns(rows)
    name = F.col("field_name")
    text = F.col("text")
    number = F.col("number")
    n = F.col("count")

    def cell(field: Field) -> list[Column]:
        if not field.is_numeric:
            return [
                F.lit(field.name),
                cells.text(field.name),
                F.lit(None).cast("double"),
                F.lit(False),
            ]
        is_text = cells.stored_kind(field.name) == "text"
        has_text = cells.text(field.name).isNotNull() if is_text else F.lit(False)
        return [
            F.lit(field.name),
            F.lit(None).cast("string"),
            cells.number(field.name),
            has_text,
        ]

    def is_acceptable(field: Field) -> Column:
        if field.is_numeric:
            return within_bounds(number, field)
        return (
            text.isin(*field.allowed)
            if field.has_domain
            else is_well_formed_id(text) & (n == 1)
        )

    stacked = F.stack(
        F.lit(len(contract.fields)),
        *(part for f in contract.fields for part in cell(f)),
    )
    has_value = text.isNotNull() | number.isNotNull()
    acceptable = case_when(
        (name == field.name, is_acceptable(field)) for field in contract.fields
    )
    has_domain = name.isin(*(field.name for field in contract.domain_fields))
    observed = (
        rows.select(stacked.alias("field_name", "text", "number", "has_text"))
        .groupBy("field_name", "text", "number", "has_text")
        .count()
        .groupBy("field_name")
        .agg(
            sum_where(~has_value, n).alias("missing"),
            sum_where(~has_value & F.col("has_text"), n).alias("unparsable"),
            F.count_if(has_value).alias("distinct_values"),
            F.min(number).alias("observed_min"),
            F.max(number).alias("observed_max"),
            F.sort_array(F.collect_list(F.when(has_domain, text))).alias("observed"),
            F.bool_and(~has_value | acceptable).alias("complies"),
        )
    )

    kinds = (
        {
            "field_name": field.name,
            "field_kind": field.kind,
            "stored_kind": cells.stored_kind(field.name),
        }
        for field in contract.fields
    )
    return (
        records_frame(
            rows.sparkSession,
            kinds,
            "field_name string, field_kind string, stored_kind string",
        )
        .join(observed, "field_name", "left")
        .fillna({"missing": 0, "unparsable": 0, "distinct_values": 0, "complies": True})
        .withColumn("observed", F.coalesce("observed", F.array()))
    )


def count_rows_by_id(rows: DataFrame) -> DataFrame:
    """Per customer id, null included: its rows, and how many of them differ."""
    cells = RawColumns(rows)
    return (
        rows.groupBy(ID, *row_fingerprint([cells.value(name) for name in rows.columns]))
        .count()
        .groupBy(ID)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
    )


def id_violations(rows: DataFrame) -> DataFrame:
    """The ids that repeat or are malformed. `conflicting` tells differing records from exact copies."""
    return (
        count_rows_by_id(rows)
        .select(
            ID,
            is_well_formed_id(F.col(ID)).alias("well_formed"),
            "row_count",
            "distinct_rows",
            (F.col("distinct_rows") > 1).alias("conflicting"),
        )
        .filter((F.col("row_count") > 1) | ~F.col("well_formed"))
    )


def dimensions(rows: DataFrame) -> DataFrame:
    """One row: the table's size, and how many rows repeat an earlier row or an earlier id."""
    row_count = F.sum("row_count")
    return (
        count_rows_by_id(rows)
        .agg(
            row_count.alias("row_count"),
            F.lit(len(rows.columns)).alias("column_count"),
            (row_count - F.sum("distinct_rows")).alias("repeated_rows"),
            (row_count - F.count("*")).alias("repeated_ids"),
        )
        .fillna(0)
    )


def domain_violations(rows: DataFrame, contract: Contract) -> DataFrame:
    """The values, null included, that categorical fields hold but may not, with their counts."""
    cells = RawColumns(rows)
    stacked = []
    for field in contract.domain_fields:
        text = cells.text(field.name)
        stacked += [F.lit(field.name), text, text.isin(*field.allowed)]
    unpivoted = F.stack(F.lit(len(contract.domain_fields)), *stacked)
    return (
        rows.select(unpivoted.alias("field_name", "found_value", "allowed"))
        .filter(~F.col("allowed").eqNullSafe(True))
        .groupBy("field_name", "found_value")
        .agg(F.count("*").alias("row_count"))
    )


def _counts_per_field(
    rows: DataFrame, conditions: dict[str, dict[str, Column]]
) -> DataFrame:
    """Count the rows meeting each condition in a single aggregate, and return one row per field."""
    per_field = (
        F.struct(
            F.lit(name).alias("field_name"),
            *(F.count_if(c).alias(as_) for as_, c in counted.items()),
        )
        for name, counted in conditions.items()
    )
    return rows.agg(F.array(*per_field).alias("fields")).select(F.inline("fields"))


def numeric_violations(rows: DataFrame, contract: Contract) -> DataFrame:
    """Per numeric field: its missing, unparsable and out-of-range cells, and whether it passes."""
    cells = RawColumns(rows)

    def faults(field: Field) -> dict[str, Column]:
        number = cells.number(field.name)
        missing = cells.is_missing(field.name)
        return {
            "missing": missing,
            "unparsable": number.isNull() & ~missing,
            "below_min": number < F.lit(field.min_value),
            "above_max": number > F.lit(field.max_value),
        }

    optional = F.col("field_name").isin(
        *(field.name for field in contract.fields if field.may_be_missing)
    )
    no_bad_number = F.col("unparsable") + F.col("below_min") + F.col("above_max") == 0
    counts = _counts_per_field(
        rows, {field.name: faults(field) for field in contract.numeric_fields}
    )
    return counts.withColumn(
        "passed", no_bad_number & ((F.col("missing") == 0) | optional)
    )


def audit_dependencies(rows: DataFrame) -> DataFrame:
    """Per dependent field: how often its 'not applicable' mark and the cause of it occur, and together."""
    cells = RawColumns(rows)
    sides = {
        dependency.field: dependency_flags(cells, dependency)
        for dependency in DEPENDENCIES
    }
    sides["total_charges"] = missing_total_and_zero_tenure_flags(cells)
    return _counts_per_field(
        rows,
        {
            name: {
                "explained": mark & cause,
                "mark_only": mark & ~cause,
                "cause_only": ~mark & cause,
            }
            for name, (mark, cause) in sides.items()
        },
    )


def missing_counts(rows: DataFrame) -> DataFrame:
    """Per column: its null, blank and non-finite cells."""
    cells = RawColumns(rows)
    return _counts_per_field(
        rows, {name: {"missing": cells.is_missing(name)} for name in rows.columns}
    )


def missing_totals_by_tenure(rows: DataFrame) -> DataFrame:
    """The tenures at which totals are missing. In good data that is 0 alone."""
    unbilled = rows.filter(RawColumns(rows).is_missing("total_charges"))
    return unbilled.groupBy("tenure").agg(F.count("*").alias("missing_totals"))


def missing_patterns(rows: DataFrame) -> DataFrame:
    """Per set of fields that are missing together: its rows, new customers and churn rate."""
    cells = RawColumns(rows)
    pattern = F.concat_ws(
        ",", *(F.when(cells.is_missing(name), name) for name in rows.columns)
    )
    labelled = F.count_if(is_labelled())
    left = F.count_if(churned())
    return rows.groupBy(pattern.alias("pattern")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("tenure") == 0).alias("zero_tenure"),
        labelled.alias("labelled"),
        left.alias("churned"),
        percent(left, labelled).alias("churn_pct"),
    )


def portable_digests(rows: DataFrame, by: str) -> DataFrame:
    """Per group: a digest of its subscriber rows that ignores their order and that any system can redo.

    It sums the first 32 bits of each row's SHA-256. Money is written in whole cents, because systems
    print doubles differently.
    """
    cells = RawColumns(rows)
    cents = cells.value("monthly_charges") * 100
    texts = {name: cells.text(name) for name in COLUMNS}
    texts["monthly_charges"] = F.when(
        cents.isNotNull(),
        F.coalesce(
            cents.try_cast("decimal(38,0)").cast("string"),
            F.format_string("%.0f", cents),
        ),
    )
    row_text = F.concat_ws(
        "|", *(F.coalesce(text, F.lit("<null>")) for text in texts.values())
    )
    total = F.sum(hex_prefix_to_uint32(F.sha2(row_text, 256)).cast("decimal(20,0)"))
    digest = (total % F.lit(str(2**63)).cast("decimal(19,0)")).cast("long")
    return rows.groupBy(by).agg(F.count("*").alias("row_count"), digest.alias("digest"))


def estimate_cardinality(rows: DataFrame, fields: Sequence[str], by: str) -> DataFrame:
    """Per field: its exact number of values and estimated number of distinct ones, in each group.

    Rows with a null `by` cover all groups; they come from merging the groups' sketches, not a second scan.
    """
    cells = RawColumns(rows)

    def summary(name: str) -> Column:
        value = cells.value(name)
        # The sketch takes no doubles and skips empty text, so it is given hashes.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_LOG_BUCKETS
        )
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count(value).alias("n"),
            sketch.alias("sketch"),
        )

    value_count = F.sum("n")
    estimates = (
        with_shard(rows)
        .groupBy(by, SHARD)
        .agg(F.array(*map(summary, fields)).alias("fields"))
        .select(by, F.inline("fields"))
        .groupingSets([["field_name", by], ["field_name"]], "field_name", by)
        .agg(
            value_count.alias("value_count"),
            F.least(
                F.hll_sketch_estimate(F.hll_union_agg("sketch")), value_count
            ).alias("distinct_estimate"),
        )
    )
    every_field = names_frame(rows.sparkSession, "field_name", fields)
    return every_field.join(estimates, "field_name", "left").fillna(
        0, ["value_count", "distinct_estimate"]
    )
