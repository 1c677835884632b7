"""Crash-safe directory updates: write to a staging directory, then commit by rename.

Spark cannot overwrite a directory it is reading, and a write interrupted during commit leaves
partial output. New files are therefore staged in ``_NAME.changes/ID/new``. A manifest then lists
the required renames, so the next writer can complete an interrupted commit. Replaced files are
moved to ``ID/old``. This requires atomic renames and a single writer at a time.

A process deletes replaced files only if it wrote them. Regardless of how many refreshes or
micro-batches it runs, it leaves at most one old copy: the one that existed when it started.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmart.sources.paths import StoragePath

# Parquet readers skip names that start with an underscore.
_METADATA_FILE = "_description.json"
_ROOT_PARTITION = [""]

# Live data files written by this process, keyed by table. Spark file names are unique per write.
_tracked_files: dict[str, set[str]] = defaultdict(set)


def write_and_count(df: DataFrame, output_dir: StoragePath, *partition_by: str) -> int:
    """Write Parquet to a directory that must not exist yet and return the observed row count."""
    observation = Observation()
    df = df.observe(observation, F.count("*").alias("rows"))
    df.write.parquet(output_dir.path, partitionBy=list(partition_by) or None)
    return observation.get["rows"]


class SwappedFolder:
    """A data directory and its JSON metadata file, which are committed together.

    Files in an ``append_only`` directory are never replaced, so they are not tracked for cleanup.
    """

    def __init__(self, spark: SparkSession, path: str, append_only: bool = False):
        self.root = StoragePath(spark, path)
        self._append_only = append_only
        self._changes = self.root.hidden_sibling("changes")
        self._note = self._changes / "pending.json"

    def description(self) -> dict:
        """Return the latest commit's metadata, even if pending, or ``{}`` if there is none."""
        for directory in reversed(self.locations()[0]):
            if (directory / _METADATA_FILE).exists():
                return json.loads((directory / _METADATA_FILE).read_text())
        return {}

    def locations(self) -> tuple[list[StoragePath], list[str]]:
        """Return the directories holding live files, and the logically removed files in them.

        Only the root is returned unless a commit is pending.
        """
        manifest = self._pending()
        if not manifest:
            return [self.root], []
        staging_dir = self._changes / f"{manifest['id']}/new"
        if manifest["added"] == _ROOT_PARTITION:
            return [staging_dir if staging_dir.exists() else self.root], []
        return [self.root, staging_dir], manifest["retired"]

    def is_unfinished(self) -> bool:
        return self._note.exists()

    def refuse_foreign(self) -> None:
        """Raise if the path is non-empty but has no table metadata."""
        if not self.description() and self.root.names():
            raise OSError(f"{self.root} exists but is not a readable table")

    def stage(self) -> StoragePath:
        """Complete any pending commit and return a new staging path, invisible to readers."""
        self.finish()
        return self._changes / f"{uuid.uuid4().hex}/new"

    def replace(self, staging_dir: StoragePath, metadata: dict) -> None:
        """Replace the root with the staging directory using two renames."""
        self.refuse_foreign()
        self._commit(
            staging_dir,
            metadata,
            _ROOT_PARTITION if self.root.exists() else [],
            _ROOT_PARTITION,
        )

    def extend(
        self,
        staging_dir: StoragePath,
        metadata: dict,
        removed: Sequence[str] = (),
        notes: Sequence[str] = (),
    ) -> None:
        """Add staged partitions and hidden sidecar files (``notes``), and drop ``removed`` files."""
        added = []
        for name in staging_dir.names():
            is_new = not (self.root / name).exists()
            added += (
                [name]
                if is_new
                else [f"{name}/{file}" for file in (staging_dir / name).names()]
            )
        metadata_files = (
            [_METADATA_FILE] if (self.root / _METADATA_FILE).exists() else []
        )
        self._commit(
            staging_dir,
            metadata,
            [*removed, *metadata_files],
            [*added, *notes, _METADATA_FILE],
        )

    def finish(self) -> None:
        """Complete the pending commit, if any, by applying its remaining renames."""
        manifest = self._pending()
        if not manifest:
            return
        commit_dir = self._changes / manifest["id"]
        for name in manifest["retired"]:
            if not (archive_path := commit_dir / f"old/{name}").exists():
                (self.root / name).move_to(archive_path)
        for name in manifest["added"]:
            if (staged_path := commit_dir / f"new/{name}").exists():
                staged_path.move_to(self.root / name)
        self._note.move_to(commit_dir / "done.json")

    def superseded(self) -> list[str]:
        """List completed commit directories. They are unused, so a retention job may delete them."""
        commit_dirs = (self._changes / name for name in self._changes.names())
        return [
            commit_dir.path
            for commit_dir in commit_dirs
            if "done.json" in commit_dir.names()
        ]

    def _pending(self) -> dict | None:
        return json.loads(self._note.read_text()) if self._note.exists() else None

    def _commit(
        self,
        staging_dir: StoragePath,
        metadata: dict,
        removed: list[str],
        added: list[str],
    ) -> None:
        commit_id = staging_dir.path.split("/")[-2]
        owned_files = _tracked_files[self._changes.path]
        if not self._append_only:
            owned_files.update(staging_dir.data_files())
        (staging_dir / _METADATA_FILE).create_text(
            json.dumps({**metadata, "version": commit_id})
        )
        self._note.create_text(
            json.dumps({"id": commit_id, "retired": removed, "added": added})
        )
        self.finish()
        archive_dir = self._changes / f"{commit_id}/old"
        for name in owned_files.intersection(archive_dir.data_files()):
            (archive_dir / name).remove_file()
            owned_files.remove(name)
