"""Persistent progress tracking for restartable jobs."""

from __future__ import annotations

from collections.abc import Collection

from tillhouse.tables.namespace import Namespace
from tillhouse.tables.sql import build_partition_clause
from tillhouse.tables.table import TableSpec

RUN_LOG = TableSpec(
    "run_log",
    "note string, run_id string, event string, subject string",
    partition_by=("run_id", "event", "subject"),
    comment="Progress of restartable jobs, as one empty partition per event",
)


class RunLog:
    """The event log for a single run, with entries such as ``("finished", "consumer_full_load")``.

    Each event is stored as an empty partition in a marker table. Adding partitions is one atomic catalog call
    that starts no Spark job, so concurrent steps can record their progress and schedulers can wait on them.
    """

    def __init__(self, namespace: Namespace, run_id: str):
        self._table = namespace.table(RUN_LOG).ensure()
        self._run_id = run_id

    def subjects(self, event: str) -> set[str]:
        """Return the subjects for which this run has recorded ``event``."""
        return {
            partition["subject"]
            for partition in self._table.partitions(run_id=self._run_id, event=event)
        }

    def record(self, event: str, subjects: Collection[object]) -> None:
        """Record ``event`` for all ``subjects`` in a single idempotent operation."""
        self._alter("ADD IF NOT EXISTS", " ", event, subjects)

    def forget(self, event: str, subjects: Collection[object]) -> None:
        """Delete the ``event`` entries for ``subjects``."""
        self._alter("DROP IF EXISTS", ", ", event, subjects)

    def _alter(
        self, action: str, separator: str, event: str, subjects: Collection[object]
    ) -> None:
        if subjects:
            partitions = [
                {"run_id": self._run_id, "event": event, "subject": subject}
                for subject in subjects
            ]
            clauses = separator.join(map(build_partition_clause, partitions))
            self._table.spark.sql(f"ALTER TABLE {self._table.name} {action} {clauses}")
