"""Row-level cleaning of raw subscriber data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.contract import NO, YES
from holdfast.functions.numbers import finite_or_null, is_blank, parse_number

CLEANING_STEPS = (
    "total_charges read as a number",
    "missing total_charges filled with 0",
    "senior_citizen 0 and 1 written as No and Yes",
    "non-finite monthly_charges made null",
)


class RawColumns:
    """Uniform accessors for a DataFrame's raw columns, whether stored as strings or numeric types.

    Missing columns are treated as null strings, so a schema mismatch is reported instead of raising an error.
    """

    def __init__(self, df: DataFrame):
        self._types = dict(df.dtypes)

    def stored_kind(self, name: str) -> str:
        """Classify the column's data type as 'text', 'int' or 'float'."""
        dtype = self._types.get(name, "string")
        if dtype in ("tinyint", "smallint", "int", "bigint"):
            return "int"
        return "float" if dtype.startswith(("float", "double", "decimal")) else "text"

    def value(self, name: str) -> Column:
        """Return the stored value, replacing NaN and infinities with null."""
        if self.stored_kind(name) == "text":
            return self.text(name)
        return (
            finite_or_null(F.col(name))
            if self.stored_kind(name) == "float"
            else F.col(name)
        )

    def text(self, name: str) -> Column:
        if self._types.get(name) == "string":
            return F.col(name)
        return (F.col(name) if name in self._types else F.lit(None)).cast("string")

    def number(self, name: str) -> Column:
        """Return the value as a double, or null if it is not a finite number."""
        value = self.value(name)
        return (
            parse_number(value)
            if self.stored_kind(name) == "text"
            else value.cast("double")
        )

    def is_missing(self, name: str) -> Column:
        """Check for null, blank, NaN or infinite values. Unparsable strings do not count as missing."""
        value = self.value(name)
        return is_blank(value) if self.stored_kind(name) == "text" else value.isNull()


def clean(raw_df: DataFrame) -> DataFrame:
    """Convert the raw numeric fields to their target types, preserving all rows and other columns.

    Missing `total_charges` is filled with 0, which is the exact total for a customer not yet billed.
    Tables, CSV files and requests all use this function to prevent training-serving skew.
    """
    raw_cols = RawColumns(raw_df)
    senior_flag = raw_cols.number("senior_citizen").try_cast("int")
    return raw_df.withColumns(
        {
            "senior_citizen": F.when(senior_flag == 0, NO).when(senior_flag == 1, YES),
            "tenure": raw_cols.number("tenure").try_cast("int"),
            "monthly_charges": raw_cols.number("monthly_charges"),
            "total_charges": F.coalesce(raw_cols.number("total_charges"), F.lit(0.0)),
        }
    )
