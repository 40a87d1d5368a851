"""Transactional file replacement that restores the original files on failure."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from landfall.concurrency import run_concurrently
from landfall.sources import storage

SWAPS_DIR = "_swaps"
PLAN_MARKER = "_plan.json"
CLOSED_MARKER = "_closed.json"


class SwapTransaction:
    """A set of file moves that is either fully committed or rolled back.

    New files are staged under ``drafts``. Replaced files are backed up next to them, in a
    subdirectory of ``folder`` that readers skip. A swap interrupted by a crash is rolled back by
    the next swap in the same directory. Swaps are not isolated: readers can see a partial commit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        for path in list_unfinished_swaps(spark, folder):
            _undo(spark, path)
        self.spark = spark
        self.path = f"{folder}/{SWAPS_DIR}/{uuid.uuid4().hex}"
        self.drafts = f"{self.path}/new"
        self.outgoing: list[tuple[str, str]] = []
        self.incoming: list[tuple[str, str]] = []

    def retire(self, paths: Iterable[str]) -> None:
        """Schedule files or directories for removal from their dataset."""
        for path in paths:
            name = path.rpartition("/")[2]
            self.outgoing.append((path, f"{self.path}/old/{len(self.outgoing)}-{name}"))

    def add(self, staged_path: str, target: str) -> None:
        """Schedule a staged file or directory to be moved to ``target``."""
        self.incoming.append((staged_path, target))

    def add_files(self, staging_dir: str, folder: str) -> None:
        """Schedule all data files in ``staging_dir`` to be moved into ``folder``."""
        for name in storage.list_data_files(self.spark, staging_dir):
            self.add(f"{staging_dir}/{name}", f"{folder}/{name}")

    def commit(self) -> None:
        """Execute the scheduled moves, rolling back the completed ones if any move fails."""
        plan = {"outgoing": self.outgoing, "incoming": self.incoming}
        storage.write_marker(self.spark, f"{self.path}/{PLAN_MARKER}", plan)
        try:
            for moves in plan.values():
                run_concurrently(
                    self.spark, lambda move: storage.move(self.spark, *move), moves
                )
            storage.write_marker(
                self.spark, f"{self.path}/{CLOSED_MARKER}", {"undone": False}
            )
        except Exception:
            _undo(self.spark, self.path)
            raise


def list_closed_swaps(spark: SparkSession, folder: str) -> list[str]:
    """List the directories of committed or rolled-back swaps. No table reads their files."""
    return _list_swaps_with_marker(spark, folder, CLOSED_MARKER)


def list_unfinished_swaps(spark: SparkSession, folder: str) -> list[str]:
    """List the directories of swaps that started committing but have not closed."""
    return sorted(
        set(_list_swaps_with_marker(spark, folder, PLAN_MARKER))
        - set(list_closed_swaps(spark, folder))
    )


def _list_swaps_with_marker(spark: SparkSession, folder: str, marker: str) -> list[str]:
    paths = (
        f"{folder}/{SWAPS_DIR}/{name}"
        for name in storage.list_child_names(spark, f"{folder}/{SWAPS_DIR}")
    )
    return [path for path in paths if storage.exists(spark, f"{path}/{marker}")]


def _undo(spark: SparkSession, path: str) -> None:
    plan = storage.read_marker(spark, f"{path}/{PLAN_MARKER}")
    for source, target in [*plan["incoming"], *plan["outgoing"]]:
        if storage.exists(spark, target) and not storage.exists(spark, source):
            storage.move(spark, target, source)
    storage.write_marker(spark, f"{path}/{CLOSED_MARKER}", {"undone": True})
