"""Keyed tables that take in changes without being rewritten.

A table is a base and the changes of later versions. A change holds all rows
of the keys it touches, so a version costs what has changed, not what the
table holds. Readers take each key from the newest version that touches it.
``fold`` writes what readers see as a new base once changes have piled up.

Folders are never overwritten. A version becomes visible when its record is
appended to the table's log, so a stopped write leaves no trace, and a
version that is written again replaces the first attempt.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.operators.merge import with_keys, without_keys
from casemart.sources.store import PUBLICATIONS, publish, write_table

_WIDTH = 12


class KeyedTable:
    """A table under ``root`` whose rows are replaced by key. A key may have several rows.

    An instance knows the versions that were there when it first looked, and
    its own. Readers open a new one to see later versions.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)
        self._log: list[tuple[str, str, str]] | None = None

    def _records(self) -> list[tuple[str, str, str]]:
        """Id, kind and folder of each version, in order."""
        if self._log is None:
            try:
                log = self.spark.read.parquet(f"{self.root}/{PUBLICATIONS}/*")
                self._log = [tuple(r) for r in log.select("snapshot_id", "kind", "location").collect()]
            except AnalysisException:
                self._log = []
        return sorted(self._log)

    def _versions(self, before: int | None) -> tuple[tuple[int, str] | None, dict[int, str]]:
        """The newest base and the changes after it, by version."""
        base, changes = None, {}
        for name, kind, location in self._records():
            version = int(name[:_WIDTH])
            if before is not None and version >= before:
                break
            if kind == "base":
                base = version, location
            else:
                changes[version] = location
        return base, {v: x for v, x in changes.items() if base and v > base[0]}

    def version(self) -> int | None:
        """The newest version, None if there is none."""
        base, changes = self._versions(None)
        return max([base[0], *changes]) if base else None

    def read(self, before: int | None = None) -> DataFrame:
        """The table as it stands, or as it stood before a version."""
        return self._read(before, lambda rows: rows)

    def find(self, found: DataFrame, on: Sequence[str], before: int | None = None, columns: Sequence[str | Column] = ("*",)) -> DataFrame:
        """``columns`` of the rows whose ``on`` columns occur in ``found``.

        Rows are picked from the base before changes are laid over it, and
        ``columns``, which must include the keys, are taken before that. So the
        whole table is compared only once, and no wider than needed.
        """
        return self._read(before, lambda rows: with_keys(rows.select(*columns), found, on))

    def _read(self, before: int | None, pick: Callable[[DataFrame], DataFrame]) -> DataFrame:
        base, changes = self._versions(before)
        if base is None:
            raise ValueError(f"{self.root} has no version{'' if before is None else f' before {before}'}")
        whole = self.spark.read.parquet(base[1])
        if not changes:
            return pick(whole)
        changed = self.spark.read.parquet(*changes.values())
        if len(changes) > 1:  # else all rows are of the newest version, and need no ranking
            newest = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            changed = changed.withColumn("_place", F.rank().over(newest)).where(F.col("_place") == 1)
        return without_keys(pick(whole), changed, self.keys).unionByName(pick(changed.where(~F.col("_deleted")).select(*whole.columns)))

    def _add(self, df: DataFrame, version: int, kind: str) -> DataFrame:
        name = f"{version:0{_WIDTH}d}-{uuid.uuid4().hex[:8]}"
        path = write_table(df, f"{self.root}/versions/{name}")
        self._records()
        publish(self.spark, self.root, name, path, kind=kind)
        self._log.append((name, kind, path))
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame, version: int = 0) -> DataFrame:
        """Make ``df`` the whole table."""
        return self._add(df, version, "base")

    def change(self, rows: DataFrame, version: int, deleted: DataFrame | None = None) -> DataFrame:
        """Let each key of ``rows`` have exactly its rows there, and drop the keys of ``deleted`` that have none.

        Returns the changed rows as stored.
        """
        changed = rows.withColumns({"_version": F.lit(version), "_deleted": F.lit(False)})
        if deleted is not None:
            gone = deleted.select(*self.keys).withColumns({"_version": F.lit(version), "_deleted": F.lit(True)})
            changed = changed.unionByName(gone, allowMissingColumns=True)
        return self._add(changed, version, "changes").where(~F.col("_deleted")).select(*rows.columns)

    def fold(self, after: int = 32) -> None:
        """Write a new base if there are more than ``after`` changes since the last."""
        _, changes = self._versions(None)
        if len(changes) > after:
            self.replace(self.read(), max(changes))
