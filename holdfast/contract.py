"""Data contract for subscriber records: the schema and its value constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

ID = "customer_id"
TARGET = "churn"
YES = "Yes"
NO = "No"

# Four digits, a hyphen and five uppercase letters. `\z`, unlike `$`, rejects a trailing newline.
ID_PATTERN = r"\A[0-9]{4}-[A-Z]{5}\z"

# Raw subscriber schema: column names, in order, with their storage types.
RAW_TYPES = {
    "customer_id": "string",
    "gender": "string",
    "senior_citizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    "online_security": "string",
    "online_backup": "string",
    "device_protection": "string",
    "tech_support": "string",
    "streaming_tv": "string",
    "streaming_movies": "string",
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "string",
    "churn": "string",
}
COLUMNS = tuple(RAW_TYPES)
NUMERIC_COLUMNS = ("senior_citizen", "tenure", "monthly_charges", "total_charges")
ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)


class SchemaError(ValueError):
    """Raised when a table's columns don't match the expected schema."""


@dataclass(frozen=True)
class Dependency:
    """Cross-field constraint: `field` equals the not-applicable value `mark` if and only if `service` is 'No'."""

    field: str
    mark: str
    service: str


DEPENDENCIES = (
    Dependency("multiple_lines", "No phone service", "phone_service"),
    *(
        Dependency(add_on, "No internet service", "internet_service")
        for add_on in ADD_ONS
    ),
)


@dataclass(frozen=True)
class Field:
    """A column definition of kind 'id', 'category', 'int', 'float' or 'target'. Bounds are inclusive."""

    name: str
    kind: str
    allowed: tuple[str, ...] = ()
    min_value: float | None = None
    max_value: float | None = None
    may_be_missing: bool = False

    @property
    def is_numeric(self) -> bool:
        return self.kind in ("int", "float")

    @property
    def has_domain(self) -> bool:
        return self.kind in ("category", "target")


@dataclass(frozen=True)
class Contract:
    """Field definitions in column order, used to generate audits, quality rules and request validation."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def numeric_fields(self) -> list[Field]:
        return [field for field in self.fields if field.is_numeric]

    @property
    def domain_fields(self) -> list[Field]:
        return [field for field in self.fields if field.has_domain]

    @property
    def input_fields(self) -> list[Field]:
        """The fields available at prediction time."""
        return [field for field in self.fields if field.kind != "target"]


def require_columns(
    actual: Sequence[str], expected: Sequence[str], ordered: bool = False
) -> None:
    """Raise SchemaError unless `actual` has exactly the expected columns, in the same order if `ordered`."""
    if sorted(actual) != sorted(expected):
        missing = [name for name in expected if name not in actual]
        extra = [name for name in actual if name not in expected]
        raise SchemaError(
            f"Columns differ from the contract: absent {missing}, extra {extra}"
        )
    if ordered and list(actual) != list(expected):
        raise SchemaError(
            f"Columns are out of order: expected {list(expected)}, found {list(actual)}"
        )
