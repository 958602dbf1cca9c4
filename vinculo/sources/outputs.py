"""Versioned outputs with atomic overwrite and append, so readers never see a partial write.

An output is a directory of numbered versions, each holding ordinary Spark files::

    release/v000001/part-*.parquet, _COMMITTED
    release/v000002-append/part-*.parquet, _COMMITTED

A version is committed once its marker exists, and the latest marker lists all live versions. Data
files are never overwritten, so a job can read the table it is replacing, and an interrupted job
leaves the previous content intact. Concurrent writers are not supported.

CSV outputs are meant for external consumers, so they also have a ``MANIFEST.txt`` that lists the
current files, one per line, in read order and relative to the manifest.
"""

from __future__ import annotations

import json
import re
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from vinculo.operators.aggregates import union_by_name
from vinculo.runtime.filesystem import FileSystem
from vinculo.sources.csv_files import read_csv, write_csv

MANIFEST_FILE = "MANIFEST.txt"

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)(-append)?")
# Spark part file names contain the task's partition ID, then a file counter within that task.
_PART_NAME_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\..*")

CommitMetadata = Mapping[str, Any]


class Version(NamedTuple):
    """A numbered version directory; ``tier`` is how many times its rows have been compacted."""

    number: int
    appends: bool
    tier: int = 0

    @property
    def name(self) -> str:
        return f"v{self.number:06d}{'-append' if self.appends else ''}"


class Commit(NamedTuple):
    """The contents of a commit marker: writer metadata and the live versions, oldest first."""

    note: CommitMetadata
    live: list[Version]


class Output:
    """A versioned dataset: a Parquet table, CSV files, or any files written via ``new_version``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.files = FileSystem(spark, folder)
        self._last_written: Version | None = None

    def exists(self) -> bool:
        return bool(self._commit().live)

    def path(self) -> str:
        """Return the directory of the latest committed version."""
        return self._path_of(self._published().live[-1])

    def note(self) -> CommitMetadata:
        """Return the latest commit's metadata, which is empty if nothing has been committed."""
        return self._commit().note

    def live_paths(self) -> list[str]:
        """Return the directories of the live versions, oldest first."""
        return list(map(self._path_of, self._commit().live))

    def live_numbers(self) -> list[int]:
        """Return the live version numbers, which identify the content regardless of path format."""
        return [version.number for version in self._commit().live]

    def stale_paths(self) -> list[str]:
        """Return superseded and uncommitted version paths, for retention cleanup between runs."""
        live_paths = set(self.live_paths())
        return [
            path
            for path in map(self._path_of, self._listed())
            if path not in live_paths
        ]

    @contextmanager
    def new_version(
        self,
        metadata: CommitMetadata | None = None,
        *,
        append: bool = False,
        merges: int = 0,
    ) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without an error.

        An appended version replaces the last ``merges`` live versions. ``metadata`` is only read at
        commit time, so the block may add to it.
        """
        base_versions = self._commit().live if append else []
        number = 1 + max((version.number for version in self._recent()), default=0)
        version = Version(number, append, base_versions[-1].tier + 1 if merges else 0)
        yield self._path_of(version)
        commit = Commit(
            dict(metadata or {}),
            [*base_versions[: len(base_versions) - merges], version],
        )
        self.files.create_text(
            f"{self._path_of(version)}/{_COMMIT_MARKER}", json.dumps(commit._asdict())
        )
        self._last_written = version

    def new_table(
        self,
        schema: StructType,
        metadata: CommitMetadata | None = None,
        *,
        append: bool = False,
        split_by: str | None = None,
    ) -> AbstractContextManager[str]:
        """Open a ``new_version`` for Parquet files with this schema, allowing multiple writes."""
        table_metadata = {"schema": schema.jsonValue(), "split_by": split_by}
        return self.new_version(
            ChainMap(table_metadata, {} if metadata is None else metadata),
            append=append,
        )

    def write(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        *,
        append: bool = False,
        split_by: str | None = None,
    ) -> Output:
        """Overwrite or append to the table.

        With ``split_by``, a single pass writes one partition per value of that column, each of
        which is read as a separate table.
        """
        schema = (df.drop(split_by) if split_by else df).schema
        with self.new_table(schema, metadata, append=append, split_by=split_by) as path:
            df.write.parquet(path, partitionBy=split_by)
        return self

    def write_csv(
        self,
        df: DataFrame,
        separator: str = ",",
        compression: str = "none",
        ranks: Mapping[int, int] | None = None,
    ) -> Output:
        """Overwrite the output with CSV files, then update the manifest.

        The manifest orders files by partition ID, or by the ``ranks`` of the non-empty partitions.
        """

        def sort_key(match: re.Match[str]) -> tuple[int, int, int]:
            return (ranks or {}).get(int(match[1]), 0), int(match[1]), int(match[2])

        metadata = {"schema": df.schema.jsonValue(), "separator": separator}
        with self.new_version(metadata) as path:
            write_csv(df, path, separator=separator, compression=compression)
        part_matches = filter(
            None, map(_PART_NAME_PATTERN.fullmatch, self.files.names_in(path))
        )
        sorted_matches = sorted(part_matches, key=sort_key)
        manifest = "".join(
            f"{self._last_written.name}/{match[0]}\n" for match in sorted_matches
        )
        self.files.write_text(f"{self.folder}/{MANIFEST_FILE}", manifest)
        return self

    def compact(self, fan_in: int = 16) -> None:
        """Merge the latest appended versions whenever ``fan_in`` of them are in the same tier.

        The live version count and write amplification grow logarithmically with the append count.
        """
        while True:
            metadata, live_versions = self._commit()
            candidates = [
                v
                for v in live_versions[-fan_in:]
                if v.appends and v.tier == live_versions[-1].tier
            ]
            if len(candidates) < fan_in:
                return
            with self.new_version(metadata, append=True, merges=fan_in) as path:
                merged_df = self._read_whole(metadata, candidates).hint("rebalance")
                merged_df.write.parquet(path, partitionBy=metadata["split_by"])

    def read(self, part: str | None = None) -> DataFrame:
        """Read a snapshot unaffected by later writes; ``part`` selects a ``split_by`` partition."""
        return self._read(*self._published(), part)

    def _read(
        self, metadata: CommitMetadata, versions: Sequence[Version], part: str | None
    ) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        split_by = metadata.get("split_by")
        if (part is None) != (split_by is None):
            raise ValueError(
                f"name a part exactly if the table in {self.folder} is split"
            )
        paths = list(map(self._path_of, versions))
        if "separator" in metadata:
            return read_csv(self.spark, paths, schema, separator=metadata["separator"])
        if split_by:
            paths = list(
                filter(self.files.exists, (f"{p}/{split_by}={part}" for p in paths))
            )
        return self.spark.read.schema(schema).parquet(*paths)

    def _read_whole(
        self, metadata: CommitMetadata, versions: Sequence[Version]
    ) -> DataFrame:
        """Read all partitions of the given versions, including the partition column."""
        if not (split_by := metadata["split_by"]):
            return self._read(metadata, versions, None)
        names = (
            name
            for version in versions
            for name in self.files.names_in(self._path_of(version))
        )
        partitions = {name.partition("=")[2] for name in names}
        return union_by_name(
            *(
                self._read(metadata, versions, p).withColumn(split_by, lit(p))
                for p in partitions
            )
        )

    def _path_of(self, version: Version) -> str:
        return f"{self.folder}/{version.name}"

    def _published(self) -> Commit:
        commit = self._commit()
        if not commit.live:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return commit

    def _commit(self) -> Commit:
        for version in reversed(self._recent()):
            marker_path = f"{self._path_of(version)}/{_COMMIT_MARKER}"
            if self.files.exists(marker_path):
                payload = json.loads(self.files.read_text(marker_path))
                return Commit(
                    payload["note"], [Version(*entry) for entry in payload["live"]]
                )
        return Commit({}, [])

    def _recent(self) -> list[Version]:
        """Return a list of versions that includes the latest commit.

        Skips the directory listing if this instance wrote the latest version.
        """
        if last_written := self._last_written:
            successors = (
                Version(last_written.number + 1, is_append)
                for is_append in (False, True)
            )
            if not any(
                self.files.exists(self._path_of(version)) for version in successors
            ):
                return [last_written]
        return self._listed()

    def _listed(self) -> list[Version]:
        matches = map(_VERSION_NAME_PATTERN.fullmatch, self.files.names_in(self.folder))
        return sorted(
            Version(int(match[1]), bool(match[2])) for match in matches if match
        )
