"""Replace outputs atomically by writing a new version alongside the old one, then publishing it.

A version is committed once its marker file exists. Readers therefore see either the complete old
output or the complete new one, interrupted writes are harmless, and no file is ever overwritten or
deleted. Each location supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from stockwright.storage.files import create_marker, list_directory

_MARKER = ".published"
_DATE_PREFIX = "run_date="


@dataclass(frozen=True)
class Version:
    """A write-once directory. ``label`` identifies the batch or run it contains."""

    number: int
    label: str
    path: str


@dataclass(frozen=True)
class VersionStore:
    """A store of numbered versions under a root directory."""

    spark: SparkSession
    root: str

    def published(self) -> list[Version]:
        """Return the published versions, oldest first."""
        versions = []
        for entry in list_directory(self.spark, self.root):
            if entry.endswith(_MARKER):
                name = entry.removesuffix(_MARKER)
                number, _, label = name.split("-", 2)
                versions.append(
                    Version(int(number), unquote(label), f"{self.root}/{name}")
                )
        return sorted(versions, key=lambda version: version.number)

    @contextmanager
    def publish(self, label: str) -> Iterator[Version]:
        """Yield the next version to write to, and publish it if the block exits without error."""
        number = 1 + max((version.number for version in self.published()), default=0)
        name = f"{number:06d}-{uuid.uuid4().hex[:8]}-{quote(label, safe='')}"
        version = Version(number, label, f"{self.root}/{name}")
        yield version
        create_marker(self.spark, version.path + _MARKER)

    def folders(self) -> list[str]:
        """List all version directories, including unpublished ones."""
        names = [
            name for name in list_directory(self.spark, self.root) if name[0].isdigit()
        ]
        return [f"{self.root}/{name}" for name in names if not name.endswith(_MARKER)]


@dataclass(frozen=True)
class DatedOutputs:
    """A job's outputs by run date. Each date's latest published version supersedes earlier ones."""

    spark: SparkSession
    root: str

    def _versions(self, run_date: date) -> VersionStore:
        return VersionStore(self.spark, f"{self.root}/{_DATE_PREFIX}{run_date}")

    def _dates(self) -> list[date]:
        names = [
            n
            for n in list_directory(self.spark, self.root)
            if n.startswith(_DATE_PREFIX)
        ]
        return [date.fromisoformat(name.removeprefix(_DATE_PREFIX)) for name in names]

    def replace(self, run_date: date) -> AbstractContextManager[Version]:
        """Open a new version that atomically replaces the output for ``run_date`` on success."""
        return self._versions(run_date).publish("run")

    def current(self) -> dict[date, str]:
        """Map each completed run date to its current output directory, oldest date first."""
        published = {day: self._versions(day).published() for day in self._dates()}
        return {
            day: versions[-1].path for day, versions in published.items() if versions
        }

    def obsolete(self) -> list[str]:
        """List superseded and uncommitted directories a retention job can delete between runs."""
        current_paths = set(self.current().values())
        paths = [
            path for day in self._dates() for path in self._versions(day).folders()
        ]
        return [path for path in paths if path not in current_paths]
