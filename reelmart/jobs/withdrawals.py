"""Permanently roll back bad loads from a silver table, while bronze retains them as history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.merge import retract, find_replacement_rows
from reelmart.schemas import INGESTION_TIME
from reelmart.session import checkpoint
from reelmart.sources.paths import StoragePath
from reelmart.sources.stored import StoredTable

RESTORED = "restored"
REMOVED = "removed"

_LOAD = "load"
_REPAIRED_MARKER = "_repaired"


class Withdrawals:
    """Tracks the loads withdrawn from a silver table in a sibling ``_NAME.withdrawn`` directory.

    A load is excluded as soon as its directory exists. The change log is written before the table
    is modified, and a marker file afterwards, so a repair can safely be interrupted at any point.
    """

    def __init__(self, silver: StoredTable):
        self._silver = silver
        self._root = StoragePath(silver.spark, silver.path).hidden_sibling("withdrawn")

    def record(self, stamp: int) -> None:
        """Exclude the load from future merges. The next ``repair`` removes its existing rows."""
        self._folder(stamp).create_folder()

    def admitted(self, loads_df: DataFrame) -> DataFrame:
        """Filter out bronze rows that belong to withdrawn loads."""
        timestamps = self._stamps()
        return (
            loads_df.where(~F.col(INGESTION_TIME).isin(timestamps))
            if timestamps
            else loads_df
        )

    def outstanding(self) -> list[int]:
        """Return the timestamps of withdrawn loads whose rows may still be in the table."""
        return [
            stamp
            for stamp in self._stamps()
            if not (self._folder(stamp) / _REPAIRED_MARKER).exists()
        ]

    def repair(
        self,
        stamp: int,
        loads_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> None:
        """Revert each of the load's rows to its latest non-withdrawn version, or delete it if none."""
        is_withdrawn = F.col(INGESTION_TIME) == stamp
        table_info = self._silver.prepare()
        if table_info.version:
            withdrawn_df = checkpoint(self._silver.read().where(is_withdrawn))
            history_df = self.admitted(loads_df)
            restored_df = checkpoint(
                find_replacement_rows(self._silver, withdrawn_df, history_df, order_by)
            )
            self._keep_first(
                stamp,
                describe_changes(withdrawn_df, restored_df, table_info.origin["keys"]),
            )
            retract(self._silver, is_withdrawn, restored_df)
        else:
            self._keep_first(stamp, create_empty_changes(loads_df, keys))
        (self._folder(stamp) / _REPAIRED_MARKER).create_text("")

    def changes(self, stamp: int) -> DataFrame:
        """Return the change log for the load's repair; see ``describe_changes``."""
        return self._changes(stamp).read()

    def _keep_first(self, stamp: int, changes_df: DataFrame) -> None:
        """Write the change log only once, since a retry may see an already repaired table."""
        if not self._changes(stamp).prepare().version:
            self._changes(stamp).replace(changes_df)

    def _stamps(self) -> list[int]:
        return sorted(self._root.partitions(_LOAD))

    def _folder(self, stamp: int) -> StoragePath:
        return self._root / f"{_LOAD}={stamp:d}"

    def _changes(self, stamp: int) -> StoredTable:
        return StoredTable(self._silver.spark, f"{self._folder(stamp)}/changes")


def describe_changes(
    withdrawn_df: DataFrame, restored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``action``, old values (``withdrawn_*``) and new values for each withdrawn key.

    A key counts as restored even if its values are unchanged. A removed key's new values are null.
    """
    rename_map = {
        name: f"withdrawn_{name}" for name in withdrawn_df.columns if name not in keys
    }
    new_df = restored_df.withColumn("_key", F.struct(*keys)).drop(*keys)
    action = F.when(F.isnull("_key"), REMOVED).otherwise(RESTORED)
    return (
        withdrawn_df.withColumnsRenamed(rename_map)
        .join(new_df, F.struct(*keys) == F.col("_key"), "left")
        .select(*keys, action.alias("action"), *rename_map.values(), *new_df.columns)
        .drop("_key")
    )


def create_empty_changes(loads_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return an empty change log with a schema derived from ``loads_df``."""
    return describe_changes(loads_df.limit(0), loads_df.limit(0), keys)
