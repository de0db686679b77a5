"""Versioned manifests for atomically committing a landed run or an entity's tables.

Spark cannot replace the contents of a plain directory atomically: an overwrite deletes before it
writes. Jobs therefore write only to new directories, then publish a small JSON manifest that
lists the active ones. A job that fails before publishing makes no visible changes.
"""

import json
from collections.abc import Callable
from functools import lru_cache
from threading import Lock

from quayline.errors import CommitConflictError
from quayline.sources.locations import Location

_MAX_ATTEMPTS = 100
# A local rename overwrites its destination, so serialize threads publishing to the same directory.
_LOCKS = [Lock() for _ in range(64)]


class Manifest:
    """A versioned JSON object, updated by publishing sequentially numbered files.

    File ``n`` stores only the diff from version ``n & (n - 1)``, so most files are small and
    reconstructing the object reads one file per set bit of ``n``.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._known_version = 0
        self._load = lru_cache(
            lambda version: json.loads(self._file(version).read_text())
        )

    def read(self) -> dict:
        """Return the latest state, or an empty dict before the first update."""
        return self._at(self._version())

    def update(self, update_fn: Callable[[dict], dict]) -> None:
        """Apply ``update_fn`` to the latest state and publish it, retrying on write conflicts."""
        with _LOCKS[hash(self._folder.path) % len(_LOCKS)]:
            for _ in range(_MAX_ATTEMPTS):
                version = self._version()
                new, base = update_fn(self._at(version)), self._at(
                    version & (version + 1)
                )
                diff = {
                    key: new.get(key)
                    for key in base | new
                    if base.get(key) != new.get(key)
                }
                if self._file(version + 1).publish_text(json.dumps(diff)):
                    return
        raise CommitConflictError(
            f"could not publish a manifest in {self._folder.path}"
        )

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:012}.json"

    def _at(self, version: int) -> dict:
        merged = (
            self._at(version & (version - 1)) | self._load(version) if version else {}
        )
        return {key: value for key, value in merged.items() if value is not None}

    def _version(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without listing files.
        version, step = self._known_version, 1
        while step:
            if self._file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version
