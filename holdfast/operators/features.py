"""Feature engineering. Each derived feature is computed from a single row and never uses the label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.contract import COLUMNS, ID, NO, TARGET
from holdfast.functions.labels import case_when, to_yes_no
from holdfast.functions.numbers import count_true
from holdfast.operators.cleaning import clean

# Tenure bands in months, with inclusive bounds.
TENURE_BANDS = ((0, 5), (6, 11), (12, 23), (24, 35), (36, 47), (48, 59), (60, 72))
TENURE_LABELS = tuple(f"{lower}-{upper}" for lower, upper in TENURE_BANDS)
NEW_CLIENT_MONTHS = 3
# Add-ons whose absence is associated with churn.
PROTECTIVE_ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
)

DERIVED_FEATURES = (
    "tenure_bin",
    "is_new_client",
    "is_month_to_month",
    "is_electronic_check",
    "is_fiber_optic",
    "addon_missing_count",
    "avg_monthly_charge_hist",
)
FEATURE_TABLE_COLUMNS = COLUMNS + DERIVED_FEATURES
MODEL_FEATURES = tuple(
    name for name in FEATURE_TABLE_COLUMNS if name not in (ID, TARGET)
)
NUMERIC_FEATURES = (
    "tenure",
    "monthly_charges",
    "total_charges",
    "addon_missing_count",
    "avg_monthly_charge_hist",
)
CATEGORICAL_FEATURES = tuple(
    name for name in MODEL_FEATURES if name not in NUMERIC_FEATURES
)


def tenure_bin() -> Column:
    """Return the label of the row's tenure band, or null if tenure is outside all bands."""
    tenure = F.col("tenure")
    return case_when(
        (tenure.between(*band), label)
        for band, label in zip(TENURE_BANDS, TENURE_LABELS)
    )


def add_features(cleaned_df: DataFrame) -> DataFrame:
    """Add the DERIVED_FEATURES columns to a cleaned DataFrame."""
    tenure = F.col("tenure")
    return cleaned_df.withColumns(
        {
            "tenure_bin": tenure_bin(),
            "is_new_client": to_yes_no(tenure <= NEW_CLIENT_MONTHS),
            "is_month_to_month": to_yes_no(F.col("contract") == "Month-to-month"),
            "is_electronic_check": to_yes_no(
                F.col("payment_method") == "Electronic check"
            ),
            "is_fiber_optic": to_yes_no(F.col("internet_service") == "Fiber optic"),
            "addon_missing_count": count_true(
                F.col(name) == NO for name in PROTECTIVE_ADD_ONS
            ),
            "avg_monthly_charge_hist": F.when(
                tenure > 0, F.col("total_charges") / tenure
            ).otherwise(0.0),
        }
    )


def featurize(raw: DataFrame) -> DataFrame:
    """Clean raw rows and add the derived features."""
    return add_features(clean(raw))
