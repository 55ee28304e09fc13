"""Versioned output locations with atomic commits.

Each write goes to a new version folder (``v000001``, ``v000002``, ...) and becomes visible only
once its commit marker exists. A rerun therefore supersedes an output without deleting it, a failed
job leaves the previous version readable, and a restarted job can tell which writes completed. Each
location supports one writer at a time. Old versions are left to the owner's retention policy.

A pointer file references a recent version so that the latest can be found without a directory
listing. It is only a hint: readers probe for later versions, and fall back to listing the location
if the pointer is missing or invalid.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tokenloom.filesystem import HadoopPath

COMMIT_MARKER_FILE = "_COMMIT.json"
LATEST_POINTER_FILE = "_LATEST"
# Number of similarly sized writes that triggers compaction, which keeps reads cheap.
COMPACTION_THRESHOLD = 8

_VERSION_PATTERN = re.compile(r"v([0-9]{6,})")


@dataclass(frozen=True)
class Commit:
    """A version folder and the metadata stored in its commit marker."""

    number: int
    folder: HadoopPath
    info: dict[str, Any]

    def path(self, name: str = "data") -> str:
        return f"{self.folder}/{name}"


class CommitLog:
    """Log of the committed writes to one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.root = HadoopPath(spark, location)

    def folder(self, version: int) -> HadoopPath:
        return self.root / _name(version)

    def paths(self, versions: Iterable[int], name: str = "data") -> list[str]:
        """Return ``Commit.path`` for each version without reading the commit markers."""
        root = str(self.root)
        return [f"{root}/{_name(version)}/{name}" for version in versions]

    def get(self, version: int) -> Commit | None:
        """Return the commit for ``version``, or ``None`` if it is missing or incomplete."""
        folder = self.folder(version)
        marker = folder / COMMIT_MARKER_FILE
        return (
            Commit(version, folder, json.loads(marker.read_bytes()))
            if marker.exists()
            else None
        )

    def newest_first(self) -> Iterator[Commit]:
        """Iterate over commits from newest to oldest, reading their markers lazily."""
        return filter(None, map(self.get, range(self._last_number(), 0, -1)))

    def latest(self) -> Commit | None:
        return next(self.newest_first(), None)

    @contextmanager
    def commit(self, **metadata: Any) -> Iterator[Commit]:
        """Create a new version folder and commit it with ``metadata`` if the block succeeds."""
        version = self._last_number() + 1
        commit = Commit(version, self.root.create_folder(_name(version)), metadata)
        yield commit
        (commit.folder / COMMIT_MARKER_FILE).write_bytes(
            json.dumps(commit.info).encode()
        )
        (self.root / LATEST_POINTER_FILE).overwrite(_name(version).encode())

    def _last_number(self) -> int:
        """Return the highest version number, committed or not, or 0 if there is none."""
        matches = map(
            _VERSION_PATTERN.fullmatch, self._pointed_at() or self.root.child_names()
        )
        version = max((int(match[1]) for match in matches if match), default=0)
        while self.folder(version + 1).exists():
            version += 1
        return version

    def _pointed_at(self) -> list[str]:
        try:
            name = (self.root / LATEST_POINTER_FILE).read_bytes().decode()
        except Py4JJavaError:
            return []
        return (
            [name]
            if _VERSION_PATTERN.fullmatch(name) and (self.root / name).exists()
            else []
        )


def _name(version: int) -> str:
    return f"v{version:06d}"


def count_writes_to_compact(
    row_counts: Sequence[int], threshold: int = COMPACTION_THRESHOLD
) -> int:
    """Return how many of the most recent writes to compact, given each write's row count.

    Compaction is size-tiered: an older write is included only once the newer writes total at least
    half its size. The number of live writes and the write amplification therefore grow
    logarithmically with the total row count, and small changes never rewrite a large table.
    """
    n_writes = min(len(row_counts), 1)
    while n_writes < len(row_counts) and row_counts[-n_writes - 1] <= 2 * sum(
        row_counts[-n_writes:]
    ):
        n_writes += 1
    return n_writes if n_writes >= threshold else 0


def commit_overwrite(
    df: DataFrame,
    location: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Commit ``df`` as the current version of ``location`` and read it back."""
    spark = df.sparkSession
    with CommitLog(spark, location).commit(format=file_format) as commit:
        writer = df.write.option("ignoreNullFields", False)
        writer.save(commit.path(), file_format, partitionBy=partition_by)
    return spark.read.load(commit.path(), file_format, df.schema).select(*df.columns)


def resolve_current_path(spark: SparkSession, location: str, name: str = "data") -> str:
    """Return the path to ``name`` in the latest commit, or ``location`` if there are no commits."""
    latest = CommitLog(spark, location).latest()
    return latest.path(name) if latest else location
