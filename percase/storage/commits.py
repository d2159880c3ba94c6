"""A file-based commit log for atomic table updates."""

from __future__ import annotations

import json
from bisect import bisect_left

from percase.storage.folders import Location

_LOG = "_commits"


class CommitLog:
    """A table's commits, stored as immutable JSON objects and versioned from 0.

    A writer first writes unreferenced data files, then publishes a single commit. If two writers
    start from the same version, the second to commit fails.
    """

    def __init__(self, table: Location) -> None:
        self._folder = table / _LOG
        self._count = self._find_end()

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, version: int) -> dict:
        return json.loads(
            (self._folder / _name(range(self._count)[version])).read_text()
        )

    def last(self) -> dict:
        """Return the latest commit, or an empty dict if there are no commits."""
        return self[-1] if self._count else {}

    def append(self, commit: dict) -> None:
        """Publish the next commit."""
        self._folder.publish(_name(self._count), json.dumps(commit))
        self._count += 1

    def _find_end(self) -> int:
        """Count the commits. Versions are contiguous, so binary search avoids a folder listing."""

        def is_missing(version: int) -> bool:
            return not (self._folder / _name(version)).exists()

        if is_missing(0):
            if any(name.endswith(".json") for name in self._folder.names()):
                raise ValueError(
                    f"{self._folder.path} lacks its first commit; rebuild in a new folder"
                )
            return 0
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing)


def _name(version: int) -> str:
    return f"{version:08d}.json"
