"""Versioned directories that become visible to readers only after an atomic commit."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from motionsift.sources import storage

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class VersionStore:
    """Stores the versions of a model or table, or the output batches of a stream.

    Each write attempt uses its own ``<version>/<attempt_id>`` directory. It commits by using a rename to
    create the version's single commit marker, which records the attempt ID. A crash or write conflict leaves
    at most an uncommitted directory that readers ignore, and nothing is ever overwritten or deleted.
    """

    spark: SparkSession
    path: str

    def find(self, version: int) -> str | None:
        """Return a version's directory, or None if uncommitted. The cost is independent of the number of versions."""
        attempt_ids = [
            name
            for name in storage.names_in(
                self.spark, self._folder(version, _COMMIT_MARKER)
            )
            if name.isalnum()
        ]
        return self._folder(version, attempt_ids[0]) if attempt_ids else None

    def committed(self, after: int = -1) -> dict[int, str]:
        """Map each committed version greater than ``after`` to its directory, in ascending order."""
        version_dirs = {
            version: self.find(version)
            for version in self._attempted()
            if version > after
        }
        return {
            version: version_dir
            for version, version_dir in version_dirs.items()
            if version_dir
        }

    def latest_number(self) -> int | None:
        return next(
            (version for version in reversed(self._attempted()) if self.find(version)),
            None,
        )

    def latest(self) -> str | None:
        version = self.latest_number()
        return None if version is None else self.find(version)

    @contextmanager
    def attempt(self, version: int | None = None) -> Iterator[str]:
        """Yield a new directory to write to, and commit it on success as ``version`` (by default, the next one)."""
        if version is None:
            version = (self.latest_number() or 0) + 1
        attempt_id = uuid.uuid4().hex[:12]
        yield self._folder(version, attempt_id)
        temp_marker_dir = self._folder(version, f"_claim-{attempt_id}")
        storage.touch(self.spark, f"{temp_marker_dir}/{attempt_id}")
        if not storage.move_folder(
            self.spark, temp_marker_dir, self._folder(version, _COMMIT_MARKER)
        ):
            raise FileExistsError(
                f"another writer has meanwhile committed version {version} of {self.path}"
            )

    def publish(
        self, write_fn: Callable[[str], object], version: int | None = None
    ) -> str:
        """Call ``write_fn`` with a new attempt directory, commit the directory and return its path."""
        with self.attempt(version) as attempt_dir:
            write_fn(attempt_dir)
        return attempt_dir

    def _folder(self, version: int, subdir: str) -> str:
        return f"{self.path}/{version:010d}/{subdir}"

    def _attempted(self) -> list[int]:
        return [
            int(name)
            for name in storage.names_in(self.spark, self.path)
            if name.isdecimal()
        ]
