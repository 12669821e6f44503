"""The commit log of a versioned output directory.

Jobs never modify or delete files. Each write goes to a new directory under ``data/`` and becomes
visible only once a small log entry under ``versions/`` references it. Readers therefore see either
the old or the new version, never a mix, and a job that fails midway leaves the old version intact.
"""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from thermofleet.sources.storage import Storage


class VersionLog:
    """The commit log of one output. Only one job may write to an output at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._storage = Storage(spark, self.path)
        self.next_number = self._first_free_number()
        self.current: dict | None = None
        if self.next_number > 1:
            self.current = json.loads(
                self._storage.read_text(self._entry(self.next_number - 1))
            )

    def new_folder(self) -> str:
        """Generate a unique data directory name for the next version."""
        return f"{self.next_number:010d}-{uuid.uuid4().hex[:12]}"

    def locate(self, folder: str) -> str:
        """Return the full path of a data directory."""
        return f"{self.path}/data/{folder}"

    def commit(self, entry: dict) -> None:
        """Commit ``entry``, whose ``folders`` hold the data, as the current version.

        Raises ``FileExistsError`` if another writer has committed since this log was opened.
        """
        temp_path = f"{self.path}/versions/{uuid.uuid4().hex}.draft"
        self._storage.create_text(
            self._entry(self.next_number), json.dumps(entry), temp_path
        )
        self.next_number += 1
        self.current = entry

    def current_entry(self) -> dict:
        """Return the current version's entry, or raise ``FileNotFoundError`` if there is none."""
        if self.current is None:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return self.current

    def current_folders(self) -> list[str]:
        """Return the current version's data directories, for tools that read the files directly."""
        return [self.locate(folder) for folder in self.current_entry()["folders"]]

    def obsolete_folders(self) -> list[str]:
        """Return the directories of old versions and aborted runs that a retention job may delete."""
        active_folders = {
            folder.split("/")[0] for folder in (self.current or {}).get("folders", [])
        }
        next_version = f"{self.next_number:010d}"
        all_folders = self._storage.matches(self.locate("*"))
        return [
            self.locate(name)
            for name in all_folders
            if name not in active_folders and name < next_version
        ]

    def _entry(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _first_free_number(self) -> int:
        """Find the next version by exponential search, not listing; versions are contiguous from 1."""

        def is_unused(version: int) -> bool:
            return not self._storage.exists(self._entry(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
        )
