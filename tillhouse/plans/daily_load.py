"""Daily incremental load of one month folder, or one file, through every layer."""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.bronze import Bronze
from tillhouse.plans.gold import Gold
from tillhouse.plans.raw_copy import RawCopy
from tillhouse.plans.silver import Silver
from tillhouse.sources.folder import Folder
from tillhouse.sources.landing import Landing, Scope

log = logging.getLogger(__name__)

STAGES = ("copy", "bronze", "silver", "gold")
COMPLETED = "completed"


class Lakehouse:
    """All layers under one root folder, along with their load history."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.raw_copy = RawCopy(spark, f"{root}/copy")
        self.bronze = Bronze(spark, f"{root}/bronze")
        self.silver = Silver(spark, f"{root}/silver")
        self.gold = Gold(spark, f"{root}/gold")
        self._loads = Folder(spark, f"{root}/loads")

    def rebuild(self, feed: DataFrame) -> None:
        """Run a full refresh of bronze, silver and gold from a complete feed."""
        self.bronze.rebuild(feed, rebalance=False)
        totals = self.silver.rebuild(self.bronze)
        self.gold.publish_totals(totals)

    def load(
        self,
        landing: Landing,
        year: int | str | None = None,
        month: int | str | None = None,
        file_name: str | None = None,
        *,
        run_time: datetime | None = None,
        through: str = "gold",
    ) -> Folder:
        """Load a month folder, or one file in it. Year and month default to the run time, in UTC.

        Loads are incremental and idempotent, and can run in any order. Each finished stage writes a
        marker, so a load that failed, or only ran ``through`` an earlier stage, resumes from there
        when rerun. If new data has landed in the meantime it restarts from the first stage, so
        that no file is skipped. Returns the folder containing the run's markers.
        """
        run_time = (run_time or datetime.now(UTC)).astimezone(UTC)
        scope = Scope.at(run_time, year, month, file_name)
        stage_actions = {
            "copy": lambda: self.raw_copy.copy(landing, scope),
            "bronze": lambda: self.bronze.load(self.raw_copy.read(scope), scope),
            "silver": lambda: self.silver.refresh(self.bronze, scope),
            "gold": lambda: self.gold.publish_totals(self.silver.totals.current()),
        }
        landing_size = (
            (landing.root / scope.path).size() if landing.holds(scope) else None
        )
        run_folder = self._open_run(scope, landing_size)
        run_metadata = {
            "run_time": run_time.isoformat(),
            **vars(scope),
            "landed": landing_size,
        }
        for stage in STAGES[: STAGES.index(through) + 1]:
            if not run_folder.has_note(stage):
                stage_actions[stage]()
                run_folder.write_note(stage, **run_metadata)
                log.info("%s: %s stage finished", scope.path, stage)
        if through == STAGES[-1]:
            run_folder.write_note(
                COMPLETED, finished_at=datetime.now(UTC).isoformat(), **run_metadata
            )
        return run_folder

    def _open_run(self, scope: Scope, landing_size: dict[str, int] | None) -> Folder:
        """Return the folder of the scope's last run if it is resumable, or a new run folder."""
        encoded_name = quote(scope.file_name or "all", safe="")
        runs_root = self._loads / f"{scope.year}-{scope.month}" / encoded_name
        run_ids = runs_root.names()
        if run_ids and _can_resume(runs_root / run_ids[-1], landing_size):
            return runs_root / run_ids[-1]
        return runs_root / f"{int(run_ids[-1]) + 1 if run_ids else 1:06d}"


def _can_resume(run_folder: Folder, landing_size: dict[str, int] | None) -> bool:
    """Return whether a run is unfinished and has a raw copy whose source is unchanged or gone."""
    if run_folder.has_note(COMPLETED) or not run_folder.has_note("copy"):
        return False
    return landing_size in (None, run_folder.read_note("copy")["landed"])
