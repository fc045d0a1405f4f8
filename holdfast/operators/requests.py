"""Validate and score JSON prediction requests. All transformations are row-wise and support streaming."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.contract import ID, Contract, Field
from holdfast.functions import json_text
from holdfast.functions.labels import churn_class, case_when
from holdfast.functions.numbers import parse_number
from holdfast.functions.planning import without_whole_stage_codegen, computed_once
from holdfast.operators.features import featurize
from holdfast.operators.quality import within_bounds
from holdfast.sources.records import text_array

OK, INVALID = "ok", "invalid_request"


def _raw_column_name(field: Field) -> str:
    """Return the name of the temporary column that holds the field's raw payload value."""
    return f"_given_{field.name}"


def _typed_value(field: Field) -> Column:
    raw = F.col(_raw_column_name(field))
    # The JSON string marker is whitespace, so quoted and unquoted numbers parse the same way.
    return (
        parse_number(raw)
        if field.is_numeric
        else F.when(json_text.is_string(raw), json_text.unmark(raw))
    )


def _value_error_conditions(field: Field) -> list[tuple[Column, str]]:
    value = F.col(field.name)
    conditions = [(value.isNull(), "type")]
    if field.kind == "int":
        conditions.append((value != F.rint(value), "type"))
    if field.is_numeric:
        return [*conditions, (~within_bounds(value, field), "range")]
    return [
        *conditions,
        (~value.isin(*field.allowed) if field.has_domain else value == "", "domain"),
    ]


def _first_field_error(field: Field, contract: Contract) -> Column:
    """Return the field's first validation error, or null if it is valid."""
    missing_error = F.lit("missing")
    if field.may_be_missing:
        # Total charges may be missing only for customers who have not been billed yet.
        tenure_field = next(f for f in contract.fields if f.name == "tenure")
        missing_error = F.when(
            case_when(_value_error_conditions(tenure_field)).isNull()
            & (F.col("tenure") > 0),
            missing_error,
        )
    return case_when(
        [
            (F.col(_raw_column_name(field)).isNull(), missing_error),
            *_value_error_conditions(field),
        ]
    )


def _with_fields(requests_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add each field's raw and typed columns, and the payload's `_keys` with string markers (null if malformed)."""
    keys, values = F.col("_keys"), F.col("_values")
    # Reverse the members so that the last occurrence of a duplicate key takes precedence. array_position
    # returns 0 for a missing key, so prepend a null to the values.
    reversed_members = {
        "_keys": F.reverse(F.map_keys("_members")),
        "_values": F.concat(F.array(F.lit(None)), F.reverse(F.map_values("_members"))),
    }
    raw_columns = {
        _raw_column_name(f): F.get(
            values, F.array_position(keys, json_text.mark(f.name))
        )
        for f in fields
    }
    return (
        requests_df.withColumn(
            "_members", json_text.parse_object_members(F.col("payload"))
        )
        .withColumns(reversed_members)
        .withColumns({**raw_columns, "_keys": without_whole_stage_codegen(keys)})
        .withColumns({field.name: _typed_value(field) for field in fields})
    )


def _zip_field_errors(names: Column, errors: Column) -> Column:
    return F.arrays_zip(names.alias("field_name"), errors.alias("error"))


def parse_requests(requests_df: DataFrame, contract: Contract) -> DataFrame:
    """Parse each `payload` into typed input columns and an `errors` array, which is empty for valid requests.

    Each error has a `field_name` and an `error`: 'malformed', 'unknown', 'missing', 'type', 'domain' or
    'range'. The payload's customer id replaces the message key.
    """
    fields = contract.input_fields
    keys = F.col("_keys")
    names = [field.name for field in fields]
    field_errors = {
        f"_error_{field.name}": _first_field_error(field, contract) for field in fields
    }
    # Fast path: most requests have exactly the expected keys and no errors, so skip building their error list.
    only_known_keys = F.array_size(keys) == F.expr(
        " + ".join(f"int(isnotnull({_raw_column_name(field)}))" for field in fields)
    )
    checked_df = _with_fields(requests_df, fields).withColumns(
        {**field_errors, "_plain": without_whole_stage_codegen(only_known_keys)}
    )

    unknown_keys = F.transform(
        F.array_except(keys, text_array(map(json_text.mark, names))), json_text.unmark
    )
    invalid_fields = F.filter(
        _zip_field_errors(text_array(names), F.array(*field_errors)),
        lambda entry: entry["error"].isNotNull(),
    )
    errors = (
        F.when(F.col("_plain") & F.coalesce(*field_errors).isNull(), F.array())
        .when(
            keys.isNull(),
            _zip_field_errors(text_array(["body"]), text_array(["malformed"])),
        )
        .otherwise(
            F.concat(
                invalid_fields,
                _zip_field_errors(
                    unknown_keys, F.array_repeat(F.lit("unknown"), F.size(unknown_keys))
                ),
            )
        )
    )
    parsed_df = checked_df.select(
        *requests_df.drop(*names).columns, *names, errors.alias("errors")
    )
    return computed_once(parsed_df, *names, "errors")


def is_valid() -> Column:
    return F.size("errors") == 0


def valid_features(parsed_df: DataFrame) -> DataFrame:
    """Filter to valid requests and apply the same cleaning and feature engineering as in training."""
    return featurize(parsed_df.filter(is_valid()).drop("payload", "errors"))


def score_parsed_requests(
    parsed_df: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build a response for each parsed request using `score_fn`. Invalid requests keep `payload` and `errors`."""
    valid = is_valid()
    return score_fn(featurize(parsed_df)).select(
        "request_id",
        F.when(valid, OK).otherwise(INVALID).alias("status"),
        F.size("errors").alias("error_count"),
        F.when(valid, F.col(ID)).alias(ID),
        F.when(valid, F.col("churn_prob")).alias("churn_prob"),
        F.when(valid, churn_class()).alias("churn_class"),
        F.when(~valid, F.col("payload")).alias("payload"),
        "errors",
    )
