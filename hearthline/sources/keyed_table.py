"""Idempotent upserts on plain Parquet directories."""

import json
import re
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthline.errors import InputError, MissingInputError
from hearthline.operators.coercion import union_history
from hearthline.operators.versions import get_latest_per_key
from hearthline.sources import filesystem


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per non-null key.

    Each upsert writes a new directory, ``<version>.<full|changes>.<delivery>``, which is committed
    once the manifest ``_versions/<version>`` lists it. An interrupted upsert therefore leaves the
    previous version readable, and a retry is detected by its delivery ID. After ``max_change_sets``
    change sets, the table is compacted into a full snapshot to keep reads fast. Manifests are
    looked up by name and never listed, so the cost of an upsert depends on the size of its changes
    rather than the length of the table's history.
    """

    spark: SparkSession
    folder: str
    keys: tuple[str, ...]
    max_change_sets: int = 16

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._has_version(1)

    def deliveries(self) -> list[str]:
        """Return the delivery IDs of all committed upserts, oldest first. Reads every manifest."""
        versions = range(1, self._last_number() + 1)
        return list(
            dict.fromkeys(self._version(version)["delivery"] for version in versions)
        )

    def has_delivery(self, delivery: str) -> bool:
        """Return whether an upsert with this delivery ID has been committed."""
        if not re.fullmatch(r"[\w-]+", delivery):
            raise InputError(
                f"A delivery is named by letters, digits, _ and -, not {delivery!r}"
            )
        attempts = filesystem.glob_paths(
            self.spark, f"{self.folder}/_deliveries/{delivery}", "*"
        )
        versions = filter(
            self._has_version, (int(path.rpartition("/")[2]) for path in attempts)
        )
        return any(
            self._version(version)["delivery"] == delivery for version in versions
        )

    def current_folders(self) -> list[str]:
        """Return the latest snapshot and later change sets. Other directories can be expired."""
        version = self._last_number()
        return self._version(version)["folders"] if version else []

    def read(self) -> DataFrame:
        """Read the current version. Later upserts do not affect the returned DataFrame."""
        paths = [f"{self.folder}/{name}" for name in self.current_folders()]
        if not paths:
            raise MissingInputError(f"No table has been stored in {self.folder}")
        schema = self.spark.read.parquet(paths[0]).schema
        snapshot_df, *change_sets = (
            self.spark.read.schema(schema).parquet(path) for path in paths
        )
        if not change_sets:
            return snapshot_df
        changes_df = self._newest(change_sets)
        return changes_df.unionByName(
            snapshot_df.join(changes_df, list(self.keys), "left_anti")
        )

    def upsert(self, rows: DataFrame, delivery: str) -> bool:
        """Insert ``rows``, which must be unique by key, replacing existing rows with the same key.

        Returns:
            False if this delivery was already applied, in which case nothing is written.
        """
        if self.has_delivery(delivery):
            return False
        base_folders = self.current_folders()
        self._add_version(rows, delivery, base_folders)
        if len(base_folders) >= self.max_change_sets:
            self._add_version(self.read(), delivery, [])
        return True

    def _newest(self, change_sets: list[DataFrame]) -> DataFrame:
        """Return the latest row for each key across the change sets."""
        if len(change_sets) == 1:
            return change_sets[0]
        indexed_dfs = (
            df.withColumn("_set", lit(index)) for index, df in enumerate(change_sets)
        )
        return get_latest_per_key(union_history(indexed_dfs), self.keys, ["_set"]).drop(
            "_set"
        )

    def _add_version(
        self, rows: DataFrame, delivery: str, base_folders: list[str]
    ) -> None:
        version = self._last_number() + 1
        name = f"{version:08d}.{'changes' if base_folders else 'full'}.{delivery}"
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}")
        filesystem.mark(
            self.spark, f"{self.folder}/_deliveries/{delivery}", str(version)
        )
        manifest = json.dumps({"delivery": delivery, "folders": [*base_folders, name]})
        filesystem.write_text_atomically(self.spark, self._note(version), manifest)

    def _last_number(self) -> int:
        """Find the latest version by exponential search. Versions start at 1 and have no gaps."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        versions = range(upper_bound)
        return (
            bisect_left(
                versions,
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._has_version(n),
            )
            - 1
        )

    def _has_version(self, version: int) -> bool:
        return filesystem.exists(self.spark, self._note(version))

    def _version(self, version: int) -> dict:
        return json.loads(filesystem.read_text(self.spark, self._note(version)))

    def _note(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:08d}"
