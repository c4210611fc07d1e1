"""Versions of a stored table that stay only while someone needs them.

A version is needed while it is the newest or a reader has it open. All others
are deleted, as soon as a newer version is complete or their last reader closes
them. Versions never change, so readers see the same rows until they are done.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from larder.workspace import discard, finished, run_folder


class RetainedVersions:
    """Numbered versions in one folder of this run; one writer, any number of readers."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.newest = 0
        self._readers: Counter[int] = Counter()

    def path(self, version: int) -> str:
        return f"{self.folder}/v{version}"

    def add(self, write: Callable[[str], object]) -> int:
        """Let ``write`` write a table to the path it is given; returns the version's number.

        Older versions without a reader go once the new one is complete. If
        ``write`` fails, they stay, and the next version takes its place.
        """
        write(self.path(self.newest + 1))
        self.newest += 1
        self._release()
        return self.newest

    def open(self, version: int) -> str:
        """Keep a stored version until ``close``; returns its path."""
        if version not in self.stored():
            raise FileNotFoundError(f"version {version} is not stored")
        self._readers[version] += 1
        return self.path(version)

    def close(self, version: int) -> None:
        """Give up one reader's hold of a version."""
        if not self._readers[version]:
            raise ValueError(f"version {version} is not open")
        self._readers[version] -= 1
        self._release()

    @contextmanager
    def reading(self, version: int) -> Iterator[str]:
        """The path of a version, kept for the length of a block."""
        path = self.open(version)
        try:
            yield path
        finally:
            self.close(version)

    def stored(self) -> list[int]:
        """Complete versions found in storage, oldest first."""
        return [v for v in range(1, self.newest + 1) if finished(self.spark, self.path(v))]

    def _release(self) -> None:
        for version in self.stored():
            if version != self.newest and not self._readers[version]:
                discard(self.spark, self.path(version))
