"""Map drift metrics to an 'ok', 'warn' or 'alert' status."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

OK, WARN, ALERT = STATUSES = ("ok", "warn", "alert")


@dataclass(frozen=True)
class Thresholds:
    """Inclusive warning and alert thresholds for a metric."""

    warn: float
    alert: float

    def status(self, metric: Column) -> Column:
        """Return the metric's status, or null if the metric is null."""
        return (
            F.when(metric >= self.alert, ALERT)
            .when(metric >= self.warn, WARN)
            .when(metric.isNotNull(), OK)
        )


# Monitoring thresholds.
PSI_THRESHOLDS = Thresholds(warn=0.10, alert=0.25)
CATEGORY_SHIFT_THRESHOLDS = Thresholds(warn=0.05, alert=0.10)
RATE_THRESHOLDS = Thresholds(warn=0.03, alert=0.08)
METRIC_DROP_THRESHOLDS = Thresholds(warn=0.05, alert=0.10)


def worst_status(status: Column) -> Column:
    """Aggregate: return the most severe status."""
    return F.max_by(status, F.array_position(F.lit(list(STATUSES)), status))
