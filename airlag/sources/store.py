"""A Parquet table store with atomic multi-table commits.

An interrupted overwrite of plain Parquet leaves neither the old table nor the new one. To avoid
this, each partition version is written to a unique path, and a small manifest lists the current
versions. Writing the next manifest commits the changes.

    FOLDER/_commits/0000000007.json      manifest: partition versions and job metadata (`notes`)
    FOLDER/_versions/TABLE/UNIQUE_NAME   data files, partitioned by key range

The underscore prefix prevents a plain Parquet read from mixing versions. Nothing is deleted, so
readers of an earlier commit keep a consistent snapshot. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlag.operators.joins import within_broadcast_limit
from airlag.sources.filesystem import FileSystem, escape_glob

# IDs are sequential and most updates affect recent ones, so an update touches few key ranges. Past
# the partition limit, ranges wrap around and share partitions.
KEYS_PER_RANGE = 2**20
MAX_PARTITIONS = 2**15


class NotStoredError(LookupError):
    """Raised when a table or model does not exist in the store's latest commit."""


class TableStore:
    """The tables and job metadata (`notes`) in a folder, as of its latest commit.

    Changes are visible to this instance immediately, and to other readers after `commit`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._disk = FileSystem(spark, self.folder)
        latest_commit = self._disk.last_match(
            f"{escape_glob(self.folder)}/_commits/*.json"
        )
        manifest = (
            json.loads(self._disk.read_text(self.path(f"_commits/{latest_commit}")))
            if latest_commit
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def path(self, relative_path: str) -> str:
        return f"{self.folder}/{relative_path}"

    def fresh_name(self, prefix: str) -> str:
        """Return a unique path under `prefix`, relative to the store folder."""
        return f"{prefix}/{uuid.uuid4().hex}"

    def commit(self, **notes: Any) -> None:
        """Commit pending changes, merging the JSON-serializable `notes` into the job metadata."""
        version = self.version + 1
        notes = self.notes | notes
        manifest = json.dumps(
            {"version": version, "notes": notes, "tables": self._tables}
        )
        self._disk.publish_text(self.path(f"_commits/{version:010d}.json"), manifest)
        self.version, self.notes = version, notes

    def read(self, table: str) -> DataFrame:
        return self._scan(table, self._entry(table)["parts"])

    def matching(self, table: str, keys: DataFrame) -> DataFrame:
        """Return the rows of a keyed table whose key is in `keys`, pruning other partitions."""
        affected_partitions, distinct_keys = self._touched(table, keys)
        return self._scan(table, affected_partitions).join(
            distinct_keys, distinct_keys.columns, "semi"
        )

    def overwrite(
        self, table: str, rows: DataFrame, key: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return the stored rows. An integer `key` column enables upserts."""
        partitions = self._write(table, rows, key)
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "key": key,
            "parts": partitions,
        }
        return self.read(table)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to an unkeyed table as a new partition, creating the table if needed."""
        if table in self:
            self._entry(table)["parts"] |= self._write(
                table, self._fitting(table, rows), None
            )
        else:
            self.overwrite(table, rows)

    def replace(self, table: str, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the rows matching `keys` and insert `rows`, whose keys must all be in `keys`."""
        entry = self._entry(table)
        affected_partitions, distinct_keys = self._touched(table, keys)
        unchanged_df = self._scan(table, affected_partitions).join(
            distinct_keys, distinct_keys.columns, "anti"
        )
        new_partitions = self._write(
            table, unchanged_df.unionByName(self._fitting(table, rows)), entry["key"]
        )
        entry["parts"] = {
            part: path
            for part, path in entry["parts"].items()
            if part not in affected_partitions
        }
        entry["parts"] |= new_partitions

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise NotStoredError(f"{self.folder} holds no table {table}")
        return self._tables[table]

    def _fitting(self, table: str, rows: DataFrame) -> DataFrame:
        if dict(rows.dtypes) != (expected_dtypes := dict(self._scan(table, ()).dtypes)):
            raise ValueError(
                f"table {table} has the columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        return rows

    def _touched(self, table: str, keys: DataFrame) -> tuple[set[str], DataFrame]:
        key = self._entry(table)["key"]
        key_df = keys.select(key)
        partition_ids, can_broadcast = key_df.agg(
            F.collect_set(_partition_for_key(key)), within_broadcast_limit(key_df)
        ).first()
        distinct_keys = (
            F.broadcast(key_df.distinct()) if can_broadcast else key_df.distinct()
        )
        return {f"part={part}" for part in partition_ids}, distinct_keys

    def _scan(self, table: str, partitions: Iterable[str]) -> DataFrame:
        entry = self._entry(table)
        paths = (
            self.path(entry["parts"][part])
            for part in partitions
            if part in entry["parts"]
        )
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        return reader.parquet(*map(escape_glob, paths))

    def _write(self, table: str, rows: DataFrame, key: str | None) -> dict[str, str]:
        version_path = self.fresh_name(f"_versions/{table}")
        if key is None:
            rows.write.parquet(self.path(version_path))
            return {version_path: version_path}
        rebalanced_df = rows.withColumn("part", _partition_for_key(key)).hint(
            "rebalance", "part"
        )
        rebalanced_df.write.partitionBy("part").parquet(self.path(version_path))
        partition_paths = self._disk.paths(
            f"{escape_glob(self.path(version_path))}/part=*"
        )
        return {
            part: f"{version_path}/{part}"
            for part in map(posixpath.basename, partition_paths)
        }


def _partition_for_key(key: str) -> Column:
    return F.expr(f"coalesce(pmod({key} div {KEYS_PER_RANGE}, {MAX_PARTITIONS}), 0)")


def store_table(rows: DataFrame, folder: str, table: str) -> DataFrame:
    """Overwrite a table in a single commit and return the stored rows."""
    store = TableStore(rows.sparkSession, folder)
    stored_df = store.overwrite(table, rows)
    store.commit()
    return stored_df
