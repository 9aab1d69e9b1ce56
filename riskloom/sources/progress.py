"""Track completed steps so that an interrupted run can resume instead of starting over."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from riskloom.sources import files


@dataclass(frozen=True)
class ProgressTracker:
    """Tracks the completed run dates for each step.

    A step is marked complete only after all of its output is written. Every step overwrites its own
    output, so an interrupted step is safe to rerun.
    """

    spark: SparkSession
    folder: str

    def finished(self, step: str) -> set[date]:
        entries = files.read_journal(self.spark, files.join(self.folder, step))
        return {date.fromisoformat(run_date) for entry in entries for run_date in entry}

    def run_pending(
        self, step: str, run_dates: Sequence[date], job: Callable[..., object]
    ) -> list[date]:
        """Call ``job`` once with the step's pending run dates, if any, and return those dates."""
        completed_dates = self.finished(step)
        pending_dates = [
            run_date for run_date in run_dates if run_date not in completed_dates
        ]
        if pending_dates:
            job(*pending_dates)
            files.append_journal(
                self.spark, files.join(self.folder, step), pending_dates
            )
        return pending_dates
