"""Commit log of a table's loads, stored as empty marker files.

``loads/NUMBER/`` holds a load's commit marker, and ``names/NAME/`` indexes the load numbers attempted under a name.
Each marker references its parent load, so queries need only a few lookups regardless of history length.
"""

from bisect import bisect_left
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from marketframe.storage import folders

APPEND, UPSERT = "append", "upsert"

_MAX_LOAD_HISTORY = 1024


class Load(NamedTuple):
    """A commit log entry, applied on top of the parent load numbered ``below``. It supersedes all loads in between."""

    number: int
    action: str
    below: int
    times_folded: int
    attempt: str
    name: str


class LoadLog:
    """Commit log for the table at ``path``. Loads are numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._latest = 0
        self.numbered = lru_cache(_MAX_LOAD_HISTORY)(self._read)

    def latest(self) -> int:
        """Return the latest load number, or 0 if the log is empty, using exponential search from the last known one."""
        low, step = self._latest, 1
        while self._markers(low + step):
            low, step = low + step, 2 * step
        self._latest = low + bisect_left(
            range(low + 1, low + step), True, key=lambda n: not self._markers(n)
        )
        return self._latest

    def named(self, name: str) -> Load | None:
        """Return the committed load with the given name, or None if there is none."""
        attempted_numbers = map(
            int, folders.list_names(self._spark, self._name_folder(name))
        )
        committed_loads = (
            self.numbered(number)
            for number in attempted_numbers
            if number <= self.latest()
        )
        return next((load for load in committed_loads if load.name == name), None)

    def stack(self, number: int) -> list[Load]:
        """Return the active loads as of the given load number, oldest first."""
        loads = []
        while number:
            loads.append(self.numbered(number))
            number = loads[-1].below
        return loads[::-1]

    def commit(self, load: Load) -> None:
        """Atomically commit a load whose rows are already written, making it visible to readers."""
        if self.latest() != load.number - 1:
            raise RuntimeError(
                f"another writer changed {self._path} during the load {load.name!r}; run it again"
            )
        folders.make_folder(
            self._spark, f"{self._name_folder(load.name)}/{load.number}"
        )
        marker = f"{load.action}.{load.below}.{load.times_folded}.{load.attempt}.{quote(load.name, safe='')}"
        folders.create_marker(
            self._spark, f"{self._path}/loads/{load.number:010d}/{marker}"
        )

    def _name_folder(self, name: str) -> str:
        return f"{self._path}/names/name={quote(name, safe='')}"

    def _markers(self, number: int) -> list[str]:
        return folders.list_names(self._spark, f"{self._path}/loads/{number:010d}")

    def _read(self, number: int) -> Load:
        action, parent_number, compaction_level, attempt_id, name = self._markers(
            number
        )[0].split(".", 4)
        return Load(
            number,
            action,
            int(parent_number),
            int(compaction_level),
            attempt_id,
            unquote(name),
        )
