"""Versioned storage for outputs that are always rebuilt in full, such as reports and indexes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from snapweave.folders import Folder
from snapweave.sources.warehouse import MissingPartition

_COMMIT_MARKER = "_finished"


class VersionedFolder:
    """Numbered version folders. The latest committed one is current; older ones may be expired."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @contextmanager
    def new(self) -> Iterator[Folder]:
        """Yield the path for a new version and commit it only if the block succeeds."""
        version_dir = self.folder / str(max(self._numbers(), default=0) + 1)
        yield version_dir
        (version_dir / _COMMIT_MARKER).create()

    def exists(self) -> bool:
        return any(self._finished())

    def latest(self) -> Folder:
        if (version_dir := next(self._finished(), None)) is None:
            raise MissingPartition(f"{self.folder.path} has not been built")
        return version_dir

    def _numbers(self) -> list[int]:
        return [int(name) for name in self.folder.names() if name.isdigit()]

    def _finished(self) -> Iterator[Folder]:
        version_dirs = (
            self.folder / str(version)
            for version in sorted(self._numbers(), reverse=True)
        )
        return (
            version_dir
            for version_dir in version_dirs
            if (version_dir / _COMMIT_MARKER).exists()
        )
