"""Checkpointing per job and project, without scanning the input separately for each project.

Projects that have always run together are at the same input offsets. They form a *cohort* and
share one stream and one checkpoint. Initially all projects, known or not, belong to one cohort.
Starting a job for a subset of a cohort splits that subset off with a copy of the checkpoint, so
every project resumes exactly where it stopped, regardless of which projects it is started with.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.sources import files
from moodmill.stores.workspace import Workspace
from moodmill.streaming.runner import query_name

# The cohort of all projects that have never been explicitly selected.
_DEFAULT_SCOPE = "000000"
_MEMBERS_FILE = "projects.json"
_QUERY_METADATA_FILE = "metadata"


class Cohort(NamedTuple):
    """The ``projects`` that share a checkpoint ``scope``; None means all except ``excluded``."""

    scope: str
    projects: list[str] | None
    excluded: Sequence[str] = ()

    def holds(self, column_name: str, prefix: str = "") -> Column:
        """Return a predicate that the column equals ``prefix`` plus a member project's name."""
        column = F.col(column_name)
        if self.projects is None:
            return column.startswith(prefix) & ~column.isin(
                [prefix + p for p in self.excluded]
            )
        return column.isin([prefix + project for project in self.projects])


def resolve_cohorts(
    job: str, projects: Sequence[str] | None, workspace: Workspace
) -> list[Cohort]:
    """Return cohorts covering exactly ``projects``, or all projects if None.

    Cohorts are split as needed; a cohort with an active query cannot be split.
    """
    scope_by_project = _read_membership(job, workspace)
    selected_by_scope: dict[str, list[str]] = {}
    for project in sorted(scope_by_project if projects is None else set(projects)):
        selected_by_scope.setdefault(
            scope_by_project.get(project, _DEFAULT_SCOPE), []
        ).append(project)
    cohorts = (
        [Cohort(_DEFAULT_SCOPE, None, sorted(scope_by_project))]
        if projects is None
        else []
    )
    for scope, members in selected_by_scope.items():
        if list(scope_by_project.values()).count(scope) != len(members):
            scope = _split_cohort(job, scope, members, workspace)
        cohorts.append(Cohort(scope, members))
    return cohorts


def _read_membership(job: str, workspace: Workspace) -> dict[str, str]:
    """Map each explicitly assigned project to the scope of the latest cohort that lists it."""
    spark = workspace.spark
    job_dir = workspace.path("progress", job)
    return {
        project: scope
        for scope in _list_scopes(job, workspace)
        if scope != _DEFAULT_SCOPE
        for project in json.loads(
            files.read_text(spark, f"{job_dir}/{scope}/{_MEMBERS_FILE}")
        )
    }


def _list_scopes(job: str, workspace: Workspace) -> list[str]:
    return files.list_names(workspace.spark, workspace.path("progress", job), "[0-9]*")


def _split_cohort(
    job: str, scope: str, members: list[str], workspace: Workspace
) -> str:
    """Move ``members`` to a new cohort, committed by an atomic rename, and return its scope."""
    spark = workspace.spark
    job_dir = workspace.path("progress", job)
    if query_name(job, scope, workspace) in {
        query.name for query in spark.streams.active
    }:
        raise RuntimeError(
            f"{job} is already running for {', '.join(members)}; stop it first."
        )
    staging_path = f"{job_dir}/_splitting-{uuid.uuid4().hex}"
    files.write_text(spark, f"{staging_path}/{_MEMBERS_FILE}", json.dumps(members))
    files.write_text(
        spark,
        f"{staging_path}/{_QUERY_METADATA_FILE}",
        json.dumps({"id": str(uuid.uuid4())}),
    )
    for name in set(files.list_names(spark, f"{job_dir}/{scope}")) - {
        _MEMBERS_FILE,
        _QUERY_METADATA_FILE,
    }:
        files.copy(spark, f"{job_dir}/{scope}/{name}", f"{staging_path}/{name}")
    new_scope = (
        f"{int(max(_list_scopes(job, workspace), default=_DEFAULT_SCOPE)) + 1:06d}"
    )
    files.rename(spark, staging_path, f"{job_dir}/{new_scope}")
    return new_scope
