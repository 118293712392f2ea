"""Stage status tracking for resumable pipeline runs."""

from collections.abc import Callable
from itertools import groupby

from farelane.sources.journal import Journal


class RunProgress:
    """Tracks a run's stages in a journal: the latest run if `resume` is set, else a new one."""

    def __init__(self, journal: Journal, resume: bool = False):
        runs = groupby(journal.newest_first(), key=lambda entry: entry["run"])
        latest_run, entries = next(runs, (0, ()))
        is_resumed = resume and latest_run > 0
        self.run = latest_run if is_resumed else latest_run + 1
        self._journal = journal
        self._events = (
            [(entry["stage"], entry["event"]) for entry in entries]
            if is_resumed
            else []
        )

    def times_begun(self, stage: str) -> int:
        """Return the number of times `stage` was started in this run."""
        return self._events.count((stage, "begun"))

    def has_finished(self, stage: str) -> bool:
        """Return whether `stage` has succeeded in this run."""
        return (stage, "finished") in self._events

    def perform(self, stage: str, stage_fn: Callable[[], object]) -> bool:
        """Run `stage_fn` unless `stage` already completed, and return whether the stage succeeded.

        `stage_fn` signals failure by returning False or raising, and must be idempotent.
        """
        if self.has_finished(stage):
            return True
        self._record(stage, "begun")
        try:
            succeeded = stage_fn() is not False
        except Exception:
            self._record(stage, "failed")
            raise
        self._record(stage, "finished" if succeeded else "failed")
        return succeeded

    def _record(self, stage: str, event: str) -> None:
        self._journal.record(run=self.run, stage=stage, event=event)
        self._events.append((stage, event))
