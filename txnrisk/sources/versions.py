"""Versioned output folders with atomic commits.

Overwriting in place leaves a partially written table when a job is interrupted, and can leave two
outputs of one job from different runs. Instead, each run writes to a new folder and then creates
an empty commit marker, which is atomic on every file system::

    <root>/0000000001-5f0c.../scores/     superseded
    <root>/0000000002-91ab.../scores/     current
    <root>/0000000003-07de.../scores/     uncommitted, never read
    <root>/_published/0000000001-5f0c...
    <root>/_published/0000000002-91ab...

Versions are never deleted, so a reader can use one for as long as it needs. See ``addresses`` for
output that external tools read from a fixed path.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnrisk.sources import files
from txnrisk.sources.tables import create_small_dataframe

_COMMIT_MARKERS_FOLDER = "_published"
_SCHEMA_FILE = "_schema.json"
_INCREMENT_SUFFIX = "-increment"
_VERSION_NAME_PATTERN = re.compile(rf"\d{{10}}-[0-9a-f]{{12}}({_INCREMENT_SUFFIX})?")


@dataclass(frozen=True)
class Version:
    """The datasets written by a single run."""

    spark: SparkSession = field(repr=False, compare=False)
    root: str
    name: str

    @property
    def number(self) -> int:
        return int(self.name.partition("-")[0])

    @property
    def is_increment(self) -> bool:
        """Whether this version adds to the previous versions instead of replacing them."""
        return self.name.endswith(_INCREMENT_SUFFIX)

    def folder(self, *dataset: str) -> str:
        """Return the path of this version, or of a dataset in it."""
        return files.join(self.root, self.name, *dataset)

    def write(
        self, dataset: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a dataset as Parquet and save its schema, so that it is readable even if empty."""
        df.write.partitionBy(*partition_by).parquet(self.folder(dataset))
        files.create_text_file(
            self.spark, self.folder(dataset, _SCHEMA_FILE), df.schema.json()
        )

    def schema(self, dataset: str) -> StructType:
        """Return the schema that a dataset was written with."""
        schema_json = files.read_text(self.spark, self.folder(dataset, _SCHEMA_FILE))
        return StructType.fromJson(json.loads(schema_json))

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset written by :meth:`write`."""
        return self.spark.read.schema(self.schema(dataset)).parquet(
            self.folder(dataset)
        )


class VersionedOutput:
    """A job's versioned output. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)

    def versions(self) -> list[Version]:
        """Return all published versions, oldest first."""
        names = files.list_names(
            self.spark, files.join(self.root, _COMMIT_MARKERS_FOLDER)
        )
        return [Version(self.spark, self.root, name) for name in names]

    def latest(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        versions = self.versions()
        return versions[-1] if versions else None

    def current(self) -> Version:
        """Return the latest published version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return version

    def live(self) -> list[Version]:
        """Return the live versions: the latest full snapshot and all subsequent increments."""
        versions = self.versions()
        snapshot_indices = [
            index for index, version in enumerate(versions) if not version.is_increment
        ]
        return versions[snapshot_indices[-1] :] if snapshot_indices else versions

    def superseded(self) -> list[Version]:
        """Return the versions that new readers no longer use and a retention policy may expire."""
        live = set(self.live())
        return [version for version in self.versions() if version not in live]

    def unpublished(self) -> list[Version]:
        """Return the uncommitted versions from in-progress or interrupted runs."""
        published = {version.name for version in self.versions()}
        names = filter(
            _VERSION_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.root)
        )
        return [
            Version(self.spark, self.root, name)
            for name in names
            if name not in published
        ]

    @contextmanager
    def publish(
        self, number: int | None = None, increment: bool = False
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 1
        name = f"{number:010d}-{uuid.uuid4().hex[:12]}{_INCREMENT_SUFFIX if increment else ''}"
        yield Version(self.spark, self.root, name)
        files.create_text_file(
            self.spark, files.join(self.root, _COMMIT_MARKERS_FOLDER, name)
        )

    def replace(self, dataset: str, df: DataFrame) -> DataFrame:
        """Publish a new version containing a single Parquet dataset and read it back."""
        with self.publish() as version:
            version.write(dataset, df)
        return version.read(dataset)

    def read_live(self, dataset: str, schema: StructType) -> DataFrame:
        """Read a dataset across all live versions. Partition columns are not read."""
        folders = [version.folder(dataset) for version in self.live()]
        if not folders:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )
