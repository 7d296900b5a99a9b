"""Versioned Parquet tables that incremental and streaming jobs update in numbered batches."""

import posixpath
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, isnull, lit, max_by, struct
from pyspark.sql.types import StructType

from defect_curves.operators.joins import KeySet, skew_safe_join
from defect_curves.sources.versions import (
    Version,
    new_version,
    iter_versions_newest_first,
)
from defect_curves.sources.workspace import get_file_system

_BROADCAST_CHANGES_BYTES = 8 << 20


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table that applies each batch atomically and at most once.

    Writing an already committed batch is a no-op, so jobs can be rerun safely.
    """

    spark: SparkSession
    path: str
    schema: str
    _written: list[Version] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def last_batch(self) -> int | None:
        """Return the latest committed batch number, or None if there is none."""
        return next(
            (
                version.number
                for version in iter_versions_newest_first(self.spark, self.path)
            ),
            None,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`."""
        return self._scan(
            [version.folder for version in self._versions(before)], self.schema
        )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._write(batch_id, df.to(self._columns), full=True)

    @cached_property
    def _columns(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _versions(self, before: int | None) -> list[Version]:
        """Return the latest full snapshot and the deltas written after it, newest first."""
        versions = []
        for version in iter_versions_newest_first(self.spark, self.path):
            if before is None or version.number < before:
                versions.append(version)
                if version.full:
                    break
        return versions

    def _scan(self, paths: list[str], schema: str) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        return df if paths else df.limit(0)

    def _save(self, df: DataFrame, version_dir: str) -> None:
        df.write.parquet(version_dir)

    def _write(self, batch_id: int, df: DataFrame, full: bool) -> None:
        last_batch_id = self.last_batch()
        if batch_id > (-1 if last_batch_id is None else last_batch_id):
            with new_version(self.spark, self.path, batch_id, full) as version_dir:
                self._save(df, version_dir)
            if full:
                self._remove_own_outdated()
            self._written.append(Version(batch_id, full, version_dir))
        elif all(
            version.number != batch_id
            for version in iter_versions_newest_first(self.spark, self.path)
        ):
            raise ValueError(
                f"Batch {batch_id} is out of order: {self.path} is at batch {last_batch_id}."
            )

    def _remove_own_outdated(self) -> None:
        """Delete obsolete versions written by this instance, to bound storage during long runs.

        Versions from earlier runs are never deleted. The previous snapshot and its deltas are
        retained for concurrent readers and for a retry of the current batch.
        """
        snapshot_index = max(
            (i for i, version in enumerate(self._written) if version.full), default=0
        )
        for version in self._written[:snapshot_index]:
            fs, hadoop_path = get_file_system(self.spark, version.folder)
            fs.delete(hadoop_path, True)
        del self._written[:snapshot_index]


class AppendOnlyTable(StoredTable):
    """A stored table to which each batch appends rows."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._write(batch_id, df.to(self._columns), full=False)


@dataclass(frozen=True)
class KeyedTable(StoredTable):
    """A merge-on-read stored table that supports upserts and deletes by key.

    An upsert writes only the changed rows as a delta, and reads merge the deltas into the latest
    snapshot. After `compact_after` consecutive deltas, the next upsert writes a new snapshot. Files
    are sorted by key and partitioned by `partition`, an integer SQL expression over the key.
    If `unique` is false, the key must be one column and snapshots may hold null or duplicate keys.
    """

    key: Sequence[str]
    compact_after: int = 20
    partition: str | None = None
    unique: bool = True

    def read(
        self,
        before: int | None = None,
        keys: KeySet | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`.

        If given, `keys` and `partitions` restrict which rows are read.
        """

        def scan(versions: list[Version]) -> DataFrame:
            schema = f"{self.schema}, _batch bigint, _live boolean"
            df = self._scan(self._folders(versions, partitions), schema)
            return df if keys is None else keys.select(df)

        versions = self._versions(before)
        column_names = self._columns.names
        deltas = [version for version in versions if not version.full]
        if not deltas:
            return scan(versions).select(column_names)
        if self.unique:
            return self._newest(scan(versions))
        return self._overlay(
            scan(versions[len(deltas) :]).select(column_names), scan(deltas)
        )

    def read_with_replaced(self, before: int | None = None) -> DataFrame:
        """Read current rows plus some superseded ones. Unlike `read`, this is a plain scan."""
        return super().read(before)

    def upsert(
        self, batch_id: int, df: DataFrame, retire: DataFrame | None = None
    ) -> None:
        """Upsert `df`, leaving one row per upserted key, and delete any other keys in `retire`.

        Upserted and deleted keys must not be null.
        """
        changes = df.to(self._columns).withColumn("_live", lit(True))
        if retire is not None:
            tombstones = retire.select(*self.key, lit(False).alias("_live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_batch", lit(batch_id).cast("long"))
        if (
            sum(not version.full for version in self._versions(batch_id))
            < self.compact_after
        ):
            self._write(batch_id, changes, full=False)
        else:
            self._write(batch_id, self._overlay(self.read(), changes), full=True)

    def _save(self, df: DataFrame, version_dir: str) -> None:
        if self.partition is None:
            df.sortWithinPartitions(*self.key).write.parquet(version_dir)
        else:
            partitioned = df.withColumn("part", expr(self.partition))
            partitioned.sortWithinPartitions("part", *self.key).write.parquet(
                version_dir, partitionBy="part"
            )

    def _folders(
        self, versions: list[Version], partitions: Collection[int] | None
    ) -> list[str]:
        if partitions is None:
            return [version.folder for version in versions]
        fs, root = get_file_system(self.spark, self.path)
        return [
            f"{version.folder}/part={partition}"
            for version in versions
            for partition in partitions
            if fs.exists(
                root.suffix(f"/{posixpath.basename(version.folder)}/part={partition}")
            )
        ]

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key, excluding deleted keys. Snapshot rows have no batch."""
        value_cols = [name for name in self._columns.names if name not in self.key]
        latest = max_by(struct(*value_cols, "_live"), struct("_batch", "_live")).alias(
            "newest"
        )
        live_rows = (
            df.groupBy(*self.key).agg(latest).filter("newest._live IS NOT FALSE")
        )
        return live_rows.select(*self.key, "newest.*").select(self._columns.names)

    def _overlay(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        if self.unique:
            return self._newest(snapshot.unionByName(changes, allowMissingColumns=True))
        (key,) = self.key
        keyed_rows = snapshot.filter(isnotnull(key))
        null_key_rows = snapshot.filter(isnull(key))
        unchanged_rows = skew_safe_join(
            keyed_rows,
            changes.select(key),
            key,
            "left_anti",
            broadcast_bytes=_BROADCAST_CHANGES_BYTES,
        )
        return (
            self._newest(changes).unionByName(unchanged_rows).unionByName(null_key_rows)
        )
