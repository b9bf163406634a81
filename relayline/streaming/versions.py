"""Keyed tables that streams keep up to date, one immutable version after the other.

Of all rows a key was ever given, the greatest stands, compared column by
column from the first one after the key. Rows can therefore arrive in any
order, in any batches and repeatedly, and the table comes out the same.

A version holds either the whole table or, mostly, only the rows that changed
since the version before; readers merge these with the last whole one. When
the changes have grown to a share of the table, the next version is written
whole again, so each row is rewritten a bounded number of times as the table
grows. A version counts once its manifest is complete, which is a single
marker file: readers see a version entirely or not at all, and no file that
they may be reading is ever changed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.streaming.runner import batch_path, committed, finished_attempts, newest_batch, write_once

# A version is written whole when the changes since the last whole one exceed
# this share of it, or when there are this many sets of them.
CHANGED_SHARE = 0.5
CHANGE_SETS = 50


class Manifest(NamedTuple):
    """``whole``: the version holding the last whole table, of ``rows`` rows;
    ``changed``: rows written since; ``tag``: what the version was written for."""

    whole: int
    rows: int
    changed: int
    tag: str


def greatest_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's greatest row, comparing the other columns in their order (NULL is least).

    A partial aggregate, so a key with very many rows is reduced on every task.
    """
    rest = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_row")).select(*keys, "_row.*")


class VersionedTable:
    """A table under ``root`` with one row for each value of ``keys``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), keys
        self._newest: int | None = None
        self._manifests: dict[int, Manifest] = {}

    def newest(self) -> int | None:
        """The number of the newest version, from 0; None before the first."""
        if self._newest is None:
            self._newest = newest_batch(self.spark, f"{self.root}/versions")
        following = 0 if self._newest is None else self._newest + 1
        while committed(self.spark, batch_path(f"{self.root}/versions", following)):
            self._newest, following = following, following + 1
        return self._newest

    def manifest(self, version: int) -> Manifest:
        if version not in self._manifests:
            (folder,) = finished_attempts(self.spark, f"{self.root}/versions", version)
            self._manifests[version] = Manifest(*self.spark.read.parquet(folder).select(*Manifest._fields).first())
        return self._manifests[version]

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of a version, by default the newest."""
        version = self.newest() if version is None else version
        rows = self.history(version)
        return rows if self.manifest(version).whole == version else greatest_rows(rows, self.keys)

    def history(self, version: int) -> DataFrame:
        """The last whole table up to a version and all changes since; each key's greatest row stands."""
        whole = self.manifest(version).whole
        folders = finished_attempts(self.spark, f"{self.root}/whole", whole)
        for changed in range(whole + 1, version + 1):
            folders += finished_attempts(self.spark, f"{self.root}/changes", changed)
        return self.spark.read.parquet(*folders)

    def changes(self, version: int) -> DataFrame:
        """The rows that ``upsert`` was given for a version, the greatest of each key."""
        return self.spark.read.parquet(*finished_attempts(self.spark, f"{self.root}/changes", version))

    def create(self, rows: DataFrame) -> None:
        """Write the first version, unless the table exists already."""
        if self.newest() is None:
            self._write_whole(greatest_rows(rows, self.keys), 0, "")

    def before(self, tag: str) -> int:
        """The version that ``tag``'s changes apply to, whether they were written already or not."""
        newest = self.newest()
        return newest - 1 if newest and self.manifest(newest).tag == tag else newest

    def upsert(self, rows: DataFrame, tag: str) -> int:
        """Write a version with ``rows`` added; returns its number.

        ``tag`` names the change, such as a stream's micro-batch. If the newest
        version was written for the same tag, nothing is written again.
        """
        version = self.before(tag) + 1
        if version == self.newest():
            return version
        old = self.manifest(version - 1)
        changes = batch_path(f"{self.root}/changes", version)
        write_once(greatest_rows(rows, self.keys), changes)
        changed = old.changed + self.changes(version).count()
        if changed > CHANGED_SHARE * old.rows or version - old.whole >= CHANGE_SETS:
            self._write_whole(greatest_rows(self.read(version - 1).unionByName(self.changes(version)), self.keys), version, tag)
        else:
            self._commit(version, old._replace(changed=changed, tag=tag))
        return version

    def _write_whole(self, rows: DataFrame, version: int, tag: str) -> None:
        write_once(rows, batch_path(f"{self.root}/whole", version))
        count = self.spark.read.parquet(*finished_attempts(self.spark, f"{self.root}/whole", version)).count()
        self._commit(version, Manifest(version, count, 0, tag))

    def _commit(self, version: int, manifest: Manifest) -> None:
        row = self.spark.range(1).select(*[F.lit(value).alias(name) for name, value in manifest._asdict().items()])
        write_once(row, batch_path(f"{self.root}/versions", version))
        self._newest = version
