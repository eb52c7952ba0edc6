"""Publish output to fixed paths that external consumers can rely on across runs.

A run writes to a hidden staging folder. On success, all folders being replaced are archived
first, and then the staged folders are moved into place::

    <root>/predictions_csv/                    output of the last completed run only
    <root>/_replaced/<run>/predictions_csv/    output that the run replaced
    <root>/_staged/<run>/                      in progress, or left by an interrupted run

A folder may be briefly missing, but readers never see partial output or a mix of folders from
different runs. Earlier output is never deleted; set a retention policy on ``_replaced`` and
``_staged``. Folder renames are atomic on HDFS and local disks, but not on object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from txnrisk.sources import files, stores
from txnrisk.sources.tables import create_small_dataframe

_STAGED_DIR = "_staged"
_REPLACED_DIR = "_replaced"


class FixedPathPublisher:
    """Publishes staged output to fixed paths under a root. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)

    @contextmanager
    def replacing(
        self, names: Sequence[str] = (), within: str | None = None
    ) -> Iterator[str]:
        """Yield a staging folder that mirrors the root, and publish it if the block succeeds.

        Replaces the folders in ``names`` and any that the block wrote directly under ``within``.
        A named folder that the block did not write is archived without a replacement.
        """
        spark, (staging_dir, archive_dir) = self.spark, self._new_run()
        yield staging_dir
        if within:
            staged = files.list_names(spark, files.join(staging_dir, within))
            names = [
                *names,
                *(f"{within}/{name}" for name in staged if not files.is_hidden(name)),
            ]
        for source, target in ((self.root, archive_dir), (staging_dir, self.root)):
            for name in names:
                if files.exists(spark, files.join(source, name)):
                    files.rename(
                        spark, files.join(source, name), files.join(target, name)
                    )
        files.delete_scratch_folder(spark, staging_dir)

    @contextmanager
    def replacing_files(self, folders: Mapping[str, str]) -> Iterator[str]:
        """Yield a staging folder. ``folders`` maps its subfolders to destinations under the root.

        Only files directly in the destinations are replaced. Subfolders are never moved, as they
        may belong to another run or step. A folder with subfolders is updated file by file, so
        readers may see a subset of the old or the new files, but never a mix of both.
        """
        staging_dir, archive_dir = self._new_run()
        yield staging_dir
        parents_first = sorted(
            (destination, name) for name, destination in folders.items()
        )
        self._move_own_files(
            (files.join(self.root, destination), files.join(archive_dir, destination))
            for destination, _ in parents_first
        )
        self._move_own_files(
            (files.join(staging_dir, name), files.join(self.root, destination))
            for destination, name in parents_first
        )
        files.delete_scratch_folder(self.spark, staging_dir)

    def _move_own_files(self, moves: Iterable[tuple[str, str]]) -> None:
        spark, per_file_moves = self.spark, []
        for source, target in moves:
            if not files.exists(spark, source):
                continue
            if files.exists(spark, target) or files.has_subfolders(spark, source):
                per_file_moves.append(
                    (
                        files.qualify_path(spark, source),
                        files.qualify_path(spark, target),
                    )
                )
            else:
                files.rename(spark, source, target)
        if per_file_moves:
            moves_df = create_small_dataframe(
                spark, per_file_moves, "source string, target string"
            )
            stores.move_files(moves_df, self.root)

    def _new_run(self) -> tuple[str, str]:
        run = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        return files.join(self.root, _STAGED_DIR, run), files.join(
            self.root, _REPLACED_DIR, run
        )

    def _runs_in(self, name: str) -> list[str]:
        folder = files.join(self.root, name)
        return [files.join(folder, run) for run in files.list_names(self.spark, folder)]

    def superseded(self) -> list[str]:
        """List archived output folders, oldest first. A retention policy may expire them."""
        return self._runs_in(_REPLACED_DIR)

    def unpublished(self) -> list[str]:
        """List the staging folders of in-progress or interrupted runs."""
        return self._runs_in(_STAGED_DIR)
