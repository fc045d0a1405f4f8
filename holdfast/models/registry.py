"""Model registry with numbered versions per family, at most one of which is in production.

The registry is an append-only event log. The current state is derived from the log, so no history is lost.
"""

from __future__ import annotations

from pyspark.sql import Row
from pyspark.sql import functions as F

from holdfast.models.model import ChurnModel
from holdfast.operators.scoring import ModelUnavailable
from holdfast.operators.studies import (
    ARCHIVE,
    FAMILY,
    PROMOTE,
    REGISTER,
    version_states,
)
from holdfast.sources.records import collect_bounded
from holdfast.sources.warehouse import Warehouse

EVENTS = "model_events"
EVENT_FIELDS = "event_id bigint, model_family string, event_kind string, version_no int, run_id string, model_path string"


class ModelRegistry:
    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def versions(self, family: str) -> list[Row]:
        """Return the family's versions, oldest first, with `run_id`, `model_path`, `archived` and `in_production`."""
        if not self._warehouse.exists(f"{EVENTS}/{family}"):
            return []
        events_df = self._warehouse.read(f"{EVENTS}/{family}").withColumn(
            "event_at", F.col("created_at")
        )
        states = collect_bounded(
            version_states(events_df, FAMILY, ["run_id", "model_path"]),
            "model versions",
        )
        return sorted(states, key=lambda version: version.version_no)

    def latest(self, family: str) -> Row:
        """Return the latest version that isn't archived."""
        active_versions = [
            version for version in self.versions(family) if not version.archived
        ]
        if not active_versions:
            raise ModelUnavailable(
                f"The {family} family has no version that isn't archived"
            )
        return active_versions[-1]

    def production(self, family: str) -> Row | None:
        """Return the version that the production alias points to, or None if there is none."""
        return next(
            (version for version in self.versions(family) if version.in_production),
            None,
        )

    def load_latest(self, family: str) -> ChurnModel:
        return ChurnModel.load(self._warehouse.spark, self.latest(family).model_path)

    def require_production(self, family: str) -> Row:
        version = self.production(family)
        if version is None:
            raise ModelUnavailable(
                f"No version of the {family} family is in production"
            )
        return version

    def load_production(self, family: str) -> ChurnModel:
        return ChurnModel.load(
            self._warehouse.spark, self.require_production(family).model_path
        )

    def register(self, family: str, run_id: str, model_path: str) -> int:
        """Register a run's saved model as the family's next version and return its number. Idempotent per run."""
        version_by_run = {
            version.run_id: version.version_no for version in self.versions(family)
        }
        if run_id not in version_by_run:
            version_by_run[run_id] = len(version_by_run) + 1
            self._log(
                REGISTER,
                family,
                version_by_run[run_id],
                run_id=run_id,
                model_path=model_path,
            )
        return version_by_run[run_id]

    def promote(self, family: str, version_no: int | None = None) -> int:
        """Point the production alias at a version that isn't archived, defaulting to the latest."""
        if version_no is None:
            version_no = self.latest(family).version_no
        elif not any(
            v.version_no == version_no and not v.archived for v in self.versions(family)
        ):
            raise ModelUnavailable(
                f"Version {version_no} of the {family} family is unknown or archived"
            )
        self._log(PROMOTE, family, version_no)
        return version_no

    def archive(self, family: str, version_no: int) -> None:
        """Archive a version so that it can't be promoted again."""
        self._log(ARCHIVE, family, version_no)

    def _log(self, kind: str, family: str, version_no: int, **details: str) -> None:
        table = f"{EVENTS}/{family}"
        event_id = self._warehouse.next_number(table)
        event = {
            "event_id": event_id,
            FAMILY: family,
            "event_kind": kind,
            "version_no": version_no,
            **details,
        }
        self._warehouse.record(table, [event], EVENT_FIELDS)
