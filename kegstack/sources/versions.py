"""Parquet tables published atomically as numbered versions.

Each publish attempt writes to its own directory, which becomes visible only once it has a commit
marker. Readers therefore never see partial output, failed attempts leave the table intact, and no
file is renamed or deleted. Concurrent writers are not supported.

A version can *inherit* files or directories from earlier versions instead of copying them, so the
cost of a write is proportional to the data it changes.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kegstack.sources import files, small_files
from kegstack.sources.tables import read_parquet

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_VERSION_FOLDER_PATTERN = re.compile(
    rf"v(?P<number>\d+)-(?P<label>{_LABEL_PATTERN.pattern})-[0-9a-f]{{8}}"
)
_PUBLISHED_MARKER = "_PUBLISHED"
_INHERITED_MANIFEST = "_CARRIED.json"


def checked_label(label: str) -> str:
    """Validate that the label is safe to use in a directory name and return it."""
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"a label may hold letters, digits, '_', '.' and '-', not {label!r}"
        )
    return label


def list_inherited_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths inherited by the version at ``path``, relative to the table root."""
    return files.read_json(spark, files.join(path, _INHERITED_MANIFEST), default=[])


def read_with_inherited(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a plain Parquet table, or a table version including its inherited files."""
    if inherited_paths := list_inherited_paths(spark, path):
        root, name = files.split(spark, path)
        return VersionedTable(spark, root, schema).read_parts([name, *inherited_paths])
    return read_parquet(spark, path, schema)


def count_with_inherited(
    spark: SparkSession, path: str, schema: StructType | str
) -> int:
    """Return the row count of ``read_with_inherited``, recomputed from every stored file."""
    if files.local_path(spark, path) is None:
        return read_with_inherited(spark, path, schema).count()
    root, name = files.split(spark, path)
    return small_files.count_rows(
        spark, root, [name, *list_inherited_paths(spark, path)]
    )


@dataclass(frozen=True, order=True)
class Version:
    """A published table version. The label identifies the run or batch that produced it."""

    number: int
    label: str
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A table whose versions are stored under ``root`` and share the same ``schema``."""

    spark: SparkSession
    root: str
    schema: StructType | str

    def find(
        self, number: int | None = None, label: str | None = None
    ) -> Version | None:
        """Return the latest published version, optionally filtered by number and label."""
        for version in sorted(self._attempts(), reverse=True):
            is_match = number in (None, version.number) and label in (
                None,
                version.label,
            )
            if is_match and self._is_published(version):
                return version
        return None

    def read(self, number: int | None = None, label: str | None = None) -> DataFrame:
        """Read the version returned by ``find``, by default the latest published one."""
        version = self.find(number, label)
        if version is None:
            raise FileNotFoundError(
                f"{self.root} has no complete version ({number=}, {label=})"
            )
        return read_with_inherited(self.spark, version.path, self.schema)

    def parts(self, version: Version) -> list[str]:
        """Return a version's directories and files, relative to the table root."""
        return [
            version.path.rpartition("/")[2],
            *list_inherited_paths(self.spark, version.path),
        ]

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read directories and files from any versions into a single DataFrame."""
        paths = [files.escape_glob(files.join(self.root, part)) for part in parts]
        options = (
            {"basePath": self.root, "ignoreInvalidPartitionPaths": "true"}
            if parts
            else {}
        )
        return read_parquet(self.spark, paths, self.schema, **options)

    def superseded(self, keep: int = 1) -> list[str]:
        """List older directories and files not referenced by the latest ``keep`` versions.

        These are safe to delete once no reader is using an older version. The table itself
        never deletes anything.
        """
        attempts = sorted(self._attempts(), reverse=True)
        retained = list(islice(filter(self._is_published, attempts), keep))
        referenced = {part for version in retained for part in self.parts(version)}
        parent_dirs = {
            str(parent) for part in referenced for parent in PurePosixPath(part).parents
        }

        def find_unreferenced(part: str) -> Iterator[str]:
            if part in parent_dirs:
                for name in files.list_entries(self.spark, files.join(self.root, part)):
                    yield from find_unreferenced(files.join(part, name))
            elif part not in referenced:
                yield files.join(self.root, part)

        expired = [v for v in attempts if retained and v.number < retained[-1].number]
        return sorted(
            path
            for v in expired
            for path in find_unreferenced(v.path.rpartition("/")[2])
        )

    def publish(self, df: DataFrame, label: str, number: int | None = None) -> Version:
        """Publish a DataFrame, unpartitioned, as the next version."""
        return self.publish_with(df.write.parquet, label, number)

    def publish_with(
        self,
        write: Callable[[str], None],
        label: str,
        number: int | None = None,
        carry: Sequence[str] = (),
    ) -> Version:
        """Publish the output of ``write`` as the next version, inheriting the paths in ``carry``.

        ``write`` receives the version's path and may also validate its output: if it raises,
        nothing is published.
        """
        version = self.next_attempt(label, number)
        write(version.path)
        if carry:
            files.write_json(
                self.spark, files.join(version.path, _INHERITED_MANIFEST), list(carry)
            )
        files.touch(self.spark, files.join(version.path, _PUBLISHED_MARKER))
        return version

    def next_attempt(self, label: str, number: int | None = None) -> Version:
        """Allocate a number and a unique directory path for the next version.

        Writers that track version numbers themselves can pass ``number`` to skip the listing.
        """
        if number is None:
            number = latest.number + 1 if (latest := self.find()) else 1
        dir_name = f"v{number:06d}-{checked_label(label)}-{uuid4().hex[:8]}"
        return Version(number, label, files.join(self.root, dir_name))

    def _is_published(self, version: Version) -> bool:
        return files.exists(self.spark, files.join(version.path, _PUBLISHED_MARKER))

    def _attempts(self) -> Iterator[Version]:
        for name in files.list_entries(self.spark, self.root):
            if match := _VERSION_FOLDER_PATTERN.fullmatch(name):
                yield Version(
                    int(match["number"]), match["label"], files.join(self.root, name)
                )
