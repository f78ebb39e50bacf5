"""A Parquet table with one row per key and atomic commits.

Overwriting partitions in place loses data if the job fails midway. Instead, every write goes to a
new folder, and a small commit file then records which folders are current. An interrupted write
leaves the table unchanged, and readers never see partial writes.

Large updates rewrite the affected partitions (copy-on-write). Small streaming batches are stored
as change sets, which are merged on read and periodically compacted into the partitions.

Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.literals import create_empty_df
from dockcast.operators.ordered import get_first_per_key
from dockcast.storage.files import Folder, generate_unique_name
from dockcast.storage.frames import write_partitioned


@dataclass(frozen=True)
class Commit:
    """A table snapshot: the last batch per run, the folder per partition, and pending changes."""

    number: int = 0
    batches: dict[str, str] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)


def _commit_file_path(commit_number: int) -> str:
    return f"commits/{commit_number:010d}.json"


def _parse_run_name(batch: str) -> str:
    return batch.rpartition("-")[0]


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A keyed table stored at ``path``, with columns defined by the DDL string ``schema``.

    ``partition`` must be derived from the key and never be null. It evaluates to a low-cardinality
    date or integer, such as a day or a hash bucket. Compaction is triggered when more than
    ``max_changes`` change sets are pending.
    """

    path: str
    schema: str
    key: Sequence[str]
    partition_name: str
    partition: Column
    max_changes: int = 30
    _newest: dict[str, Commit] = field(default_factory=dict, init=False, repr=False)

    def current(self, spark: SparkSession) -> Commit:
        """Return the latest commit, or an empty commit if the table has never been written.

        The result is cached. Commit files are listed again only if a newer commit exists.
        """
        folder = Folder(spark, self.path)
        commit = self._newest.get("commit")
        if commit is None or folder.exists(_commit_file_path(commit.number + 1)):
            commit_file = folder.find_last("commits/*.json")
            commit = (
                Commit(**json.loads(folder.read_text(commit_file)))
                if commit_file
                else Commit()
            )
            self._newest["commit"] = commit
        return commit

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table has at least one commit."""
        return self.current(spark).number > 0

    def read(
        self, spark: SparkSession, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        if partitions is None:
            return self._read(spark, lambda value: True, F.lit(True))
        values = set(partitions)
        return self._read(
            spark, values.__contains__, self.partition.cast("string").isin(*values)
        )

    def read_from(self, spark: SparkSession, start: int) -> DataFrame:
        """Read the current rows of integer partitions greater than or equal to ``start``."""
        return self._read(
            spark, lambda value: int(value) >= start, self.partition >= start
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df`` as sorted strings."""
        values = df.select(self.partition.alias("value")).distinct()
        return sorted(
            row[0] for row in values.select(values["value"].cast("string")).collect()
        )

    def has_applied(self, spark: SparkSession, batch: str) -> bool:
        """Return whether this batch, or a later one from the same run, is already committed."""
        return batch <= self.current(spark).batches.get(_parse_run_name(batch), "")

    def upsert(self, df: DataFrame, batch: str = "") -> None:
        """Upsert ``df`` by key, rewriting the affected partitions. Usable as a sink."""
        spark = df.sparkSession
        if batch and self.has_applied(spark, batch):
            return
        self.compact(spark)
        if self.exists(spark):
            existing_df = self.read(spark, self.partitions_of(df))
            df = self._overlay(existing_df, df.withColumn("removed", F.lit(False)))
        self.replace_partitions(df, batch)

    def amend(self, df: DataFrame, batch: str) -> None:
        """Like :meth:`upsert`, but write ``df`` as a change set instead of rewriting partitions.

        If ``df`` has a ``removed`` column, keys for which it is true are deleted from the table.
        """
        spark = df.sparkSession
        if self.has_applied(spark, batch):
            return
        if "removed" not in df.columns:
            df = df.withColumn("removed", F.lit(False))
        if not self.exists(spark):
            self.replace_partitions(df.filter("NOT removed").drop("removed"), batch)
            return
        changes_path = f"data/{generate_unique_name()}/changes"
        previous = self.current(spark)
        df.hint("rebalance").write.parquet(Folder(spark, self.path).join(changes_path))
        self._commit(spark, batch, changes=[*previous.changes, changes_path])
        if len(previous.changes) >= self.max_changes:
            self.compact(spark)

    def compact(self, spark: SparkSession) -> None:
        """Merge pending change sets into the affected partitions."""
        commit = self.current(spark)
        if commit.changes:
            affected = self.partitions_of(self._changes(spark, commit.changes))
            unchanged = {
                value: path
                for value, path in commit.folders.items()
                if value not in affected
            }
            self._commit(
                spark,
                folders=unchanged | self._write(self.read(spark, affected)),
                changes=[],
            )

    def replace(self, df: DataFrame, batch: str) -> None:
        """Overwrite the entire table with ``df``. Usable as a sink."""
        if not self.has_applied(df.sparkSession, batch):
            self._commit(df.sparkSession, batch, folders=self._write(df), changes=[])

    def replace_partitions(self, df: DataFrame, batch: str = "") -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        spark = df.sparkSession
        self.compact(spark)
        self._commit(
            spark, batch, folders=self.current(spark).folders | self._write(df)
        )

    def superseded(self, spark: SparkSession) -> list[str]:
        """List folders the table no longer references, for a storage retention job to expire."""
        root = Folder(spark, self.path)
        commit = self.current(spark)
        referenced = {*commit.folders.values(), *commit.changes}
        latest_path = max(referenced, default="")
        paths = root.find(f"data/*/{{{self.partition_name}=*,changes}}")
        return [
            root.join(path)
            for path in paths
            if path not in referenced and path < latest_path
        ]

    def _read(
        self,
        spark: SparkSession,
        partition_filter: Callable[[str], bool],
        change_filter: Column,
    ) -> DataFrame:
        """Read partitions matching ``partition_filter``; merge changes matching ``change_filter``."""
        commit = self.current(spark)
        paths = [
            path for value, path in commit.folders.items() if partition_filter(value)
        ]
        base_df = self._scan(spark, paths, self.schema)
        if not commit.changes:
            return base_df
        return self._overlay(
            base_df, self._changes(spark, commit.changes).filter(change_filter)
        )

    def _scan(self, spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(Folder(spark, self.path).join, sorted(paths)))

    def _changes(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Return the latest change per key from ``paths``, which must be in commit order."""
        folder = F.regexp_extract(
            "_metadata.file_path", r"(data/[^/]+/changes)/[^/]+$", 1
        )
        changes_df = self._scan(spark, paths, f"{self.schema}, removed BOOLEAN")
        ordered_df = changes_df.withColumn(
            "order", F.array_position(F.lit(paths), folder)
        )
        return get_first_per_key(ordered_df, self.key, [F.desc("order")]).drop("order")

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        keys_df = changes_df.select(F.struct(*self.key).alias("changed"))
        unchanged_df = base_df.join(
            keys_df, F.struct(*self.key) == F.col("changed"), "left_anti"
        )
        return unchanged_df.unionByName(
            changes_df.filter("NOT removed").drop("removed")
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write new versions of the partitions in ``df`` and return their folders by value."""
        root = Folder(df.sparkSession, self.path)
        version = f"data/{generate_unique_name()}"
        output_df = df.withColumn(self.partition_name, self.partition)
        write_partitioned(output_df, self.partition_name, root.join(version))
        partition_paths = root.find(f"{version}/{self.partition_name}=*")
        return {path.rpartition("=")[2]: path for path in partition_paths}

    def _commit(self, spark: SparkSession, batch: str = "", **updates) -> None:
        previous = self.current(spark)
        batches = previous.batches | ({_parse_run_name(batch): batch} if batch else {})
        commit = replace(
            previous, number=previous.number + 1, batches=batches, **updates
        )
        Folder(spark, self.path).write_text(
            _commit_file_path(commit.number), json.dumps(asdict(commit))
        )
        self._newest["commit"] = commit
