"""Versioned outputs that are written to a staging directory and published atomically as the next edition."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from docklake.sources import files

_EDITION_PREFIX = "edition="


@dataclass(frozen=True)
class EditionStore:
    """Manages ``<root>/edition=<number>`` directories. They are immutable, so a failed build never affects readers."""

    spark: SparkSession
    root: str

    def path(self, edition: int) -> str:
        return f"{self.root}/{_EDITION_PREFIX}{edition:06d}"

    def newest_number(self) -> int:
        """Return the latest edition number, or 0 if nothing has been published."""
        names = (
            name
            for name in files.list_names(self.spark, self.root)
            if name.startswith(_EDITION_PREFIX)
        )
        return max(
            (int(name.removeprefix(_EDITION_PREFIX)) for name in names), default=0
        )

    def newest(self) -> str:
        edition = self.newest_number()
        if not edition:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return self.path(edition)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a hidden staging directory, then publish it as the next edition on success or remove it on failure."""
        target_path = self.path(self.newest_number() + 1)
        staging_dir = files.ManagedDirectory(self.spark, self.root, "_draft")
        try:
            yield staging_dir.path
        except Exception:
            staging_dir.remove()
            raise
        files.publish(self.spark, staging_dir.path, target_path)
