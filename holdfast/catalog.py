"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast.plans.exploration import jobs as exploration
from holdfast.plans.intake import jobs as intake
from holdfast.plans.monitoring import jobs as monitoring
from holdfast.plans.preparation import jobs as preparation
from holdfast.plans.quality import jobs as quality
from holdfast.plans.scoring import jobs as scoring
from holdfast.plans.store import jobs as store
from holdfast.plans.studies import jobs as studies
from holdfast.plans.training import jobs as training
from holdfast.plans.workflow import jobs as workflow
from holdfast.streaming import intake as intake_streams
from holdfast.streaming import scores as score_streams
from holdfast.streaming import serving

JOB_MODULES = (
    intake,
    quality,
    exploration,
    preparation,
    training,
    studies,
    scoring,
    store,
    monitoring,
    workflow,
    serving,
    score_streams,
    intake_streams,
)

# A job is a public function defined in one of these modules whose parameters start with (spark, data_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}
