"""Parquet tables with atomic writes, for clusters without a transactional table format.

Each write goes to a new folder and becomes visible once a numbered entry in the `_commits` log
lists it. The latest entry lists every folder in the table, so readers never see partial writes and
do not need to list the table's history. Files are never modified or deleted. Each table supports
one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, rank

from ledgermend.operators.joins import filter_to_batch_keys
from ledgermend.schemas import TableSchema, to_ddl
from ledgermend.storage.files import StoragePath

_VERSION, _PARTITION = "_version", "partition_no"
# Version 0.1 had no commit log. Its response logs must not be mistaken for empty tables.
_UNTRACKED_COMMIT_GLOB = "*-{full,delta}-" + "?" * 12


def empty_table(spark: SparkSession, schema: TableSchema) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    columns = (
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    )
    return spark.range(0).selectExpr(*columns).limit(0)


class Commit(NamedTuple):
    """A committed data folder. `appends` is its approximate append count, or 0 for an overwrite."""

    version: int
    folder: str
    appends: int
    partitions: list[int] | None = None


class VersionedTable:
    """A table that supports full overwrites (snapshots) and appends (logs).

    A write may specify a `version`, such as a micro-batch ID. The write is skipped if the table has
    already reached that version, which makes batch replays idempotent.

    `partition` is an integer SQL expression that `near` uses for partition pruning; it must not
    change over the table's lifetime. Whenever `merge_after` folders have the same append count they
    are compacted into one, so n appends leave O(log n) folders to read.
    """

    # Whether to rebalance by partition before writing, which produces fewer files.
    gathers_partitions = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        partition: str | None = None,
        merge_after: int | None = 8,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.layout = schema
        self.partition = partition and f"zeroifnull({partition})"
        self.merge_after = merge_after

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.commits())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the table as it was prior to version `before`."""
        return self._scan([commit.folder for commit in self.commits(before)])

    def near(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but pruned to the partitions that the rows of `df` map to."""
        commits = self.commits(before)
        if not commits or any(commit.partitions is None for commit in commits):
            return self._scan([commit.folder for commit in commits])
        partition_ids = {
            value for (value,) in df.selectExpr(self.partition).distinct().collect()
        }
        return self._scan(
            [
                f"{commit.folder}/{_PARTITION}={partition_id}"
                for commit in commits
                for partition_id in partition_ids.intersection(commit.partitions)
            ]
        )

    def append(self, df: DataFrame, version: int | None = None) -> None:
        commits = self.commits()
        if new_commit := self._write_next(commits, df, version, appends=1):
            self._record([*commits, new_commit])
            self._merge([*commits, new_commit])

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        if new_commit := self._write_next(self.commits(), df, version, appends=0):
            self._record([new_commit])

    def next_version(self) -> int:
        return _next_version(self.commits())

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the commits that make up the table, oldest first."""
        num_entries = self._count_records()
        if not num_entries and StoragePath(self.spark, self.path).find(
            _UNTRACKED_COMMIT_GLOB
        ):
            raise ValueError(
                f"{self.path} was written by version 0.1; copy it to a new table"
            )
        for index in reversed(range(num_entries)):
            commits = [
                Commit(**fields)
                for fields in json.loads(self._record_file(index).read_text())
            ]
            if before is None or commits[-1].version < before:
                return commits
        return []

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.layout)
        reader = self.spark.read.schema(to_ddl(self.layout)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _write_next(
        self, commits: list[Commit], df: DataFrame, version: int | None, appends: int
    ) -> Commit | None:
        next_version = _next_version(commits)
        version = next_version if version is None else version
        return self._write(df, version, appends) if version >= next_version else None

    def _write(self, df: DataFrame, version: int, appends: int) -> Commit:
        commit_type = {0: "full", 1: "delta"}.get(appends, "merged")
        folder = f"{version:012d}-{commit_type}-{uuid.uuid4().hex}"
        target_path = f"{self.path}/{folder}"
        df = df.select(*self.layout)
        if self.partition is None:
            df.write.parquet(target_path)
            return Commit(version, folder, appends)
        partitioned_df = df.withColumn(_PARTITION, expr(self.partition))
        if self.gathers_partitions or commit_type == "merged":
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION)
        partitioned_df.write.parquet(target_path, partitionBy=_PARTITION)
        partition_paths = StoragePath(self.spark, target_path).find(f"{_PARTITION}=*")
        return Commit(
            version,
            folder,
            appends,
            [int(path.rpartition("=")[2]) for path in partition_paths],
        )

    def _merge(self, commits: list[Commit]) -> None:
        """Compact the latest commits while enough share an append count. The data is unchanged."""
        while self.merge_after:
            latest = commits[-1]
            tier_folders = [
                commit.folder for commit in commits if commit.appends == latest.appends
            ]
            if len(tier_folders) < self.merge_after:
                return
            df = (
                self._scan(tier_folders)
                if self.partition
                else self._scan(tier_folders).hint("rebalance")
            )
            compacted = self._write(
                df, latest.version, latest.appends * self.merge_after
            )
            commits = [
                *(commit for commit in commits if commit.folder not in tier_folders),
                compacted,
            ]
            self._record(commits)

    def _record(self, commits: list[Commit]) -> None:
        log_entry = json.dumps([commit._asdict() for commit in commits])
        self._record_file(self._count_records()).create_text(log_entry)

    def _record_file(self, index: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/_commits/{index:012d}.json")

    def _count_records(self) -> int:
        """Count commit log entries by exponential search, relying on their consecutive numbering."""

        def is_missing(index: int) -> bool:
            return not self._record_file(index).exists()

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
        )


def _next_version(commits: list[Commit]) -> int:
    return commits[-1].version + 1 if commits else 0


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for the keys it contains.

    An upsert stores only its own rows, so its cost scales with the batch rather than the table.
    Reads keep the latest version of each key, and the table is compacted every `compact_after`
    writes. `partition` works as in `VersionedTable` and must be derived from the lookup keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        keys: Sequence[str],
        compact_after: int = 100,
        partition: str | None = None,
    ) -> None:
        self.layout = schema
        self.keys = list(keys)
        self._compact_after = compact_after
        versioned_schema = {**schema, _VERSION: "bigint"}
        self._versions = VersionedTable(spark, path, versioned_schema, partition)

    def read(self) -> DataFrame:
        return self._newest(self._versions.read())

    def lookup(
        self, keys_df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return stored rows that match `keys_df` on the full key, or on the subset in `keys`."""
        if not self._versions.exists():
            return self.read()
        return self._newest(
            filter_to_batch_keys(
                self._versions.near(keys_df), keys_df, keys or self.keys
            )
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        version = self._versions.next_version() if version is None else version
        versioned_df = df.select(
            *self.layout, lit(version).cast("bigint").alias(_VERSION)
        )
        if self._writes() < self._compact_after:
            self._versions.append(versioned_df, version)
        else:
            all_versions_df = self._versions.read().unionByName(versioned_df)
            self._versions.replace(self._newest_versions(all_versions_df), version)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Apply `combine` to the new rows and stored rows with the same keys, and upsert the result."""
        self.upsert(combine(df.unionByName(self.lookup(df))), version)

    def _writes(self) -> int:
        return sum(commit.appends or 1 for commit in self._versions.commits())

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        if self._writes() > 1:
            versions_df = self._newest_versions(versions_df)
        return versions_df.select(*self.layout)

    def _newest_versions(self, versions_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc(_VERSION))
        )
        return (
            versions_df.withColumn("_age", version_rank).where("_age = 1").drop("_age")
        )
