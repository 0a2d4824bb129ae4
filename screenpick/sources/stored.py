"""Versioned Parquet tables that stay consistent if a job fails at any point.

Each change is written as a numbered version in its own folder, and is committed once Spark writes its
``_SUCCESS`` marker. Writing an existing version is a no-op, which makes streaming batch retries
idempotent. Folders are never overwritten, and a table instance deletes only superseded
folders that it wrote itself.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from screenpick.operators.grouping import reduce_by_key
from screenpick.operators.joins import is_broadcastable, hint_shuffle_join
from screenpick.sources import files
from screenpick.sources.buckets import Buckets, list_buckets, scan_parquet
from screenpick.sources.scratch import short_lived_scratch

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-(added|whole|patch)-[\w-]+")


class _Commit(NamedTuple):
    """A snapshot if ``whole`` is set, otherwise a delta. A patch is a snapshot that reuses unchanged buckets."""

    version: int
    whole: bool
    path: str
    is_patch: bool


@dataclass(frozen=True)
class StoredTable:
    """A versioned table that supports full replacement and batch appends.

    ``merge`` defines how appended rows combine with existing ones, such as by summing counts. It is applied
    on read, so the cost of an append depends only on the batch size. The table is compacted after
    ``compact_after`` appends; use None for an append-only log.

    With ``by_user``, snapshots use :mod:`screenpick.sources.buckets`, and ``merge`` must not combine different users.
    A lookup of a few users then reads only their pages and the recent deltas, and compaction rewrites only the
    buckets affected by the deltas.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int | None = 32
    by_user: bool = False
    _own: dict[str, Callable[..., object]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _complete: set[_Commit] = field(
        default_factory=set, init=False, repr=False, compare=False
    )
    _listed: dict[str, dict[int, str]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def versions(self) -> list[int]:
        return sorted({commit.version for commit in self._commits()})

    def replace(self, rows: DataFrame, version: int | None = None) -> int:
        """Replace the table's contents with ``rows``. Readers see the old version until the new one is committed."""
        return self._commit(rows, version, "whole")

    def add(self, rows: DataFrame, version: int | None = None) -> int:
        """Append a batch of rows as ``version`` (the next version by default) and return that version."""
        version = self._commit(rows, version, "added")
        if self.compact_after and len(self._live()) > self.compact_after:
            self.compact()
        return version

    def compact(self) -> None:
        """Merge the deltas into a new snapshot, so that reads are plain scans again."""
        live_commits = self._live()
        if len(live_commits) > 1:
            buckets = self._buckets(live_commits[0])
            affected = (
                buckets.holding(self._additions(live_commits))
                if self.by_user
                else set(buckets.folders)
            )
            # A patch must contain at least one bucket, even if the deltas are empty.
            affected = affected or set(sorted(buckets.folders)[:1])
            commit_type = "whole" if len(affected) == len(buckets.folders) else "patch"
            self._write(
                self._merged(buckets.read(affected), live_commits),
                live_commits[-1].version,
                commit_type,
                buckets,
                replaced=affected,
            )

    def copy_without(
        self, users: DataFrame, target: Self, version: int | None = None
    ) -> None:
        """Copy this table as of ``version`` (the latest by default) into the empty ``target``, excluding ``users``.

        ``users`` must be materialized and distinct. Buckets without recent deltas are copied without a shuffle.
        """
        if not (live_commits := self._live(version)):
            return
        if not (self.by_user and is_broadcastable(users, users.count())):
            rows = self.read(version)
            target.replace(
                rows.join(hint_shuffle_join(users), "user_id", "left_anti").select(
                    rows.columns
                ),
                live_commits[-1].version,
            )
            return
        buckets = self._buckets(live_commits[0])
        affected = (
            buckets.holding(self._additions(live_commits))
            if len(live_commits) > 1
            else set()
        )
        merged, passthrough = (
            rows.join(broadcast(users), "user_id", "left_anti").select(rows.columns)
            for rows in (
                self._merged(buckets.read(affected), live_commits),
                buckets.read(buckets.folders.keys() - affected),
            )
        )
        target_buckets = buckets.not_named_after(users)
        target._write(
            merged,
            live_commits[-1].version,
            "whole",
            target_buckets,
            replaced=target_buckets.folders,
            in_place=passthrough,
        )

    def forget_before(self, version: int) -> None:
        """Expire versions before ``version``, deleting only data that this instance wrote and no later read needs."""
        commits = self._commits()
        live_commits = self._live(version)
        if not live_commits:
            return
        snapshot_chain = self._chain(live_commits[0])
        referenced_paths = set(self._buckets(live_commits[0]).folders.values())
        for commit in (
            commit
            for commit in commits[: commits.index(live_commits[0])]
            if commit.path in self._own
        ):
            bucket_paths = self._listed.get(commit.path, {})
            if commit not in snapshot_chain or (
                commit.is_patch and referenced_paths.isdisjoint(bucket_paths.values())
            ):
                self._own.pop(commit.path)()
                continue
            for bound in [
                bound
                for bound, folder in bucket_paths.items()
                if folder not in referenced_paths
            ]:
                self._own[commit.path](bucket_paths.pop(bound).rpartition("/")[2])

    def added(self, *versions: int) -> DataFrame:
        """Return the rows originally written by the given versions, without merging."""
        original_commits = {
            commit.version: commit for commit in reversed(self._commits())
        }
        return scan_parquet(
            self.spark,
            self.schema,
            [
                original_commits[version].path
                for version in versions
                if version in original_commits
            ],
        )

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (the latest by default).

        ``only`` is a DataFrame of key columns. Rows with other keys are filtered out before merging.
        """
        live_commits = self._live(version)
        buckets = self._buckets(live_commits[0] if live_commits else None)
        can_prune = self.by_user and only is not None and "user_id" in only.columns
        return self._merged(
            buckets.read_around(only) if can_prune else buckets.read(),
            live_commits,
            only,
        )

    def _merged(
        self,
        snapshot: DataFrame,
        live_commits: list[_Commit],
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Merge rows from the latest snapshot with the deltas committed after it."""
        if all(commit.whole for commit in live_commits):
            return _filter_by_keys(snapshot, only)
        rows = _filter_by_keys(snapshot.union(self._additions(live_commits)), only)
        if self.merge and self.by_user and only is None:
            return reduce_by_key(rows, ["user_id"], self.merge)
        return self.merge(rows) if self.merge else rows

    def _additions(self, commits: list[_Commit]) -> DataFrame:
        return scan_parquet(
            self.spark,
            self.schema,
            [commit.path for commit in commits if not commit.whole],
        )

    def _commits(self) -> list[_Commit]:
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                files.list_names(self.spark, self.path),
            ),
        )
        attempts = {
            _Commit(int(m[1]), m[2] != "added", f"{self.path}/{m[0]}", m[2] == "patch")
            for m in matches
        }
        unverified = attempts - self._complete
        self._complete.update(
            commit
            for commit in unverified
            if files.exists(self.spark, f"{commit.path}/_SUCCESS")
        )
        # Deduplicate commits so that a version counts only once, even if an abandoned attempt later succeeds.
        return list(
            {
                (commit.version, commit.whole): commit
                for commit in sorted(attempts & self._complete)
            }.values()
        )

    def _live(self, version: int | None = None) -> list[_Commit]:
        """Return the latest snapshot commit and its subsequent deltas, as of ``version``."""
        commits = [
            commit
            for commit in self._commits()
            if version is None or commit.version <= version
        ]
        snapshot_index = max(
            (index for index, commit in enumerate(commits) if commit.whole), default=0
        )
        return commits[snapshot_index:]

    def _chain(self, last_commit: _Commit | None) -> list[_Commit]:
        """Return the full snapshot and subsequent patches that make up the table as of ``last_commit``."""
        commits = [
            commit
            for commit in self._commits()
            if commit.whole and last_commit and commit <= last_commit
        ]
        return commits[
            max(
                (index for index, commit in enumerate(commits) if not commit.is_patch),
                default=0,
            ) :
        ]

    def _buckets(self, last_commit: _Commit | None) -> Buckets:
        folders = {}
        for commit in self._chain(last_commit):
            if commit.path not in self._listed:
                self._listed[commit.path] = list_buckets(self.spark, commit.path)
            folders |= self._listed[commit.path]
        return Buckets(self.spark, self.schema, folders)

    def _commit(self, rows: DataFrame, version: int | None, commit_type: str) -> int:
        versions = self.versions()
        if version is None:
            version = max(versions, default=-1) + 1
        if version not in versions:
            if versions and version < versions[-1]:
                raise ValueError(
                    f"{self.path} is at version {versions[-1]} and cannot take version {version}"
                )
            self._write(rows, version, commit_type)
        return version

    def _write(
        self,
        rows: DataFrame,
        version: int,
        commit_type: str,
        base_buckets: Buckets | None = None,
        **write_kwargs: Any,
    ) -> None:
        path, cleanup = files.allocate_path(
            self.spark, f"{self.path}/v{version:08d}-{commit_type}-"
        )
        self._own[path] = cleanup
        if self.by_user and commit_type != "added":
            with short_lived_scratch(self.spark):
                (base_buckets or Buckets(self.spark, self.schema, {})).write(
                    rows, path, **write_kwargs
                )
        else:
            rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(path)


@dataclass(frozen=True)
class UserTable(StoredTable):
    """A table in which each batch replaces all rows for the users it contains."""

    by_user: bool = True

    def replace_users(
        self, users: DataFrame, rows: DataFrame, version: int | None = None
    ) -> int:
        """Replace all rows for the distinct ``users`` with ``rows``. Users without new rows are deleted."""
        # A row containing only the user ID is a tombstone for that user's rows in earlier versions.
        return self.add(
            rows.unionByName(users.select("user_id"), allowMissingColumns=True), version
        )

    def _merged(
        self,
        snapshot: DataFrame,
        live_commits: list[_Commit],
        only: DataFrame | None = None,
    ) -> DataFrame:
        base_rows = _filter_by_keys(snapshot, only)
        delta_commits = [commit for commit in live_commits if not commit.whole]
        batches = [
            self._additions([commit]).withColumn("version", lit(commit.version))
            for commit in delta_commits
        ]
        if not batches:
            return base_rows
        changes = _filter_by_keys(reduce(DataFrame.union, batches), only)
        latest_rows = (
            changes.withColumn(
                "newest", F.max("version").over(Window.partitionBy("user_id"))
            )
            .where("version = newest")
            .select(base_rows.columns)
            .dropna(thresh=2)
        )
        return base_rows.join(
            changes.select("user_id").distinct(), "user_id", "left_anti"
        ).unionByName(latest_rows)


def _filter_by_keys(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    return (
        rows
        if keys is None
        else rows.join(keys.distinct(), keys.columns, "left_semi").select(rows.columns)
    )
