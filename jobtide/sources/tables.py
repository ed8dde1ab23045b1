"""Result tables on plain file storage, with atomic and idempotent writes.

Each write goes to its own directory under ``data/`` and becomes visible when an empty commit marker of the same
name is created under ``_commits/``. A job that fails mid-write therefore leaves the table unchanged. Upserts are
merge-on-read: only the incoming rows are written. A table supports one writer at a time.

Large writes are hash-partitioned by key into buckets of roughly equal size, with the bucket count scaling with
data volume. Key lookups scan only the matching buckets.
"""

import functools
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.operators.joins import lookup
from jobtide.sources.files import Folder

# Soft limit on the number of commits merged on read; exceeding it triggers compaction of the recent ones.
MAX_LIVE_COMMITS = 8

# Target bucket size: the amount of data a single-key lookup has to open in each commit.
BUCKET_BYTES = 32 * 1024 * 1024

_NO_LABEL = "none"


class Commit(NamedTuple):
    """A single write that covers versions ``since`` to ``version`` and supersedes earlier commits in that range."""

    version: int
    since: int
    buckets: int
    label: str
    token: str

    @property
    def name(self) -> str:
        since_and_buckets = (
            f"{self.since}-{self.buckets}" if self.buckets > 1 else self.since
        )
        return f"{self.version:010d}_{since_and_buckets}_{self.label}_{self.token}"

    @property
    def folder(self) -> str:
        return f"data/{self.name}"

    @classmethod
    def parse(cls, name: str) -> "Commit":
        version, since_and_buckets, label_and_token = name.split("_", 2)
        since, _, buckets = since_and_buckets.partition("-")
        return cls(
            int(version), int(since), int(buckets or 1), *label_and_token.rsplit("_", 1)
        )


class Table:
    """A table that supports full overwrites and appends.

    A write may include a ``label``, such as a micro-batch ID, as an idempotency key. Repeating the latest labelled
    write is a no-op, so a batch is safe to retry after a failure. An unlabelled write is discarded if it changes
    nothing, so reruns leave no redundant copies. Large writes are bucketed by the ``cluster_by`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.file_format = file_format
        self.partition_by = list(partition_by)
        self.cluster_by = list(cluster_by)
        self._written: list[Commit] = []

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. A table with no commits reads as empty if its schema was declared.

        If distinct ``keys`` are given, only the matching rows are merged and returned.
        """
        live_commits = _get_live_commits(self._commits())
        if live_commits:
            return self._combined(live_commits, keys)
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def overwrite(self, rows: DataFrame, label: str | None = None) -> "Table":
        """Replace all rows."""
        return self._write(rows, label, replace=True)

    def append(self, rows: DataFrame, label: str | None = None) -> "Table":
        return self._write(rows, label, replace=False)

    def plain_folder(self) -> str:
        """Return a directory holding the current snapshot as plain files for external tools, compacting if needed."""
        live_commits = _get_live_commits(self._commits())
        if not live_commits:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        return self.folder.child(
            (
                live_commits[0]
                if len(live_commits) == 1
                else self._rewrite(live_commits)
            ).folder
        )

    def superseded_folders(self) -> list[str]:
        """List the directories of superseded or aborted writes that new readers do not need, for storage cleanup."""
        live = _get_live_commits(self._commits())
        stored = set(map(Commit.parse, self.folder.names("data")))
        stale = [
            commit
            for commit in sorted(stored.difference(live))
            if live and commit.version <= live[-1].version
        ]
        return [self.folder.child(commit.folder) for commit in stale]

    def _combine(self, commit_dfs: list[DataFrame]) -> DataFrame:
        """Merge the DataFrames of several commits, given oldest first."""
        return functools.reduce(DataFrame.unionByName, commit_dfs)

    def _commits(self) -> list[Commit]:
        return sorted(Commit.parse(name) for name in self.folder.names("_commits"))

    def _displaced(self, staged_df: DataFrame, replace: bool) -> DataFrame | None:
        """Return the existing rows that ``staged_df`` replaces, or None for a plain append."""
        return self.read() if replace else None

    def _combined(
        self, commits: list[Commit], keys: DataFrame | None = None
    ) -> DataFrame:
        buckets = self._buckets_of(keys, commits)
        commit_dfs = [self._load(commit, buckets) for commit in commits]
        columns = commit_dfs[0].columns
        if keys is not None:
            commit_dfs = [
                lookup(df, keys, keys.columns, "left_semi") for df in commit_dfs
            ]
        return (
            commit_dfs[0] if len(commit_dfs) == 1 else self._combine(commit_dfs)
        ).select(columns)

    def _bucket(self, num_buckets: int) -> Column:
        """Compute the bucket ID. Bucket counts are powers of two, so an ID maps to any smaller count by modulo."""
        return F.pmod(F.xxhash64(*self.cluster_by), num_buckets)

    def _buckets_of(
        self, keys: DataFrame | None, commits: list[Commit]
    ) -> list[int] | None:
        """Return the bucket IDs of ``keys`` in the commit with the most buckets, or None if a full scan is needed."""
        max_buckets = max(commit.buckets for commit in commits)
        if (
            max_buckets == 1
            or keys is None
            or not self.cluster_by
            or not set(self.cluster_by) <= set(keys.columns)
        ):
            return None
        return [
            bucket
            for (bucket,) in keys.select(self._bucket(max_buckets)).distinct().collect()
        ]

    def _load(self, commit: Commit, buckets: list[int] | None = None) -> DataFrame:
        paths = [commit.folder]
        if buckets is not None and commit.buckets > 1:
            bucket_paths = {
                f"{commit.folder}/bucket={bucket % commit.buckets}"
                for bucket in buckets
            }
            # If none of the requested buckets has rows, read any bucket to give the empty result a schema.
            paths = list(filter(self.folder.exists, bucket_paths)) or [
                self._any_bucket(commit)
            ]
        df = self.spark.read.load(
            list(map(self.folder.child, paths)), self.file_format, self.schema
        )
        return df.drop("bucket") if commit.buckets > 1 else df

    def _any_bucket(self, commit: Commit) -> str:
        bucket_paths = (
            f"{commit.folder}/bucket={bucket}" for bucket in range(commit.buckets)
        )
        return next(filter(self.folder.exists, bucket_paths))

    def _write(self, rows: DataFrame, label: str | None, replace: bool) -> "Table":
        prior_commits = self._commits()
        if any(commit.label == label for commit in prior_commits):
            return self
        if self.partition_by:
            # An empty partitioned write produces no files to infer the schema from.
            self.schema = self.schema or rows.schema
        version = prior_commits[-1].version + 1 if prior_commits else 0
        commit = self._store(
            rows, version, 0 if replace else version, label or _NO_LABEL
        )
        replaced_df = (
            self._displaced(self._load(commit), replace)
            if prior_commits and label is None
            else None
        )
        if replaced_df is not None and _compute_checksum(
            replaced_df
        ) == _compute_checksum(self._load(commit)):
            self.folder.remove(commit.folder)
            return self
        self._publish(commit)
        self.schema = self.schema or rows.schema
        self._compact(
            _get_live_commits([*prior_commits, commit]), eagerly=replaced_df is not None
        )
        self._remove_own_hidden(prior_commits)
        return self

    def _store(self, rows: DataFrame, version: int, since: int, label: str) -> Commit:
        """Write a commit's data files. Size is known only after writing, so large writes are bucketed afterwards."""
        unbucketed = Commit(version, since, 1, label, uuid.uuid4().hex[:12])
        rows.write.format(self.file_format).partitionBy(self.partition_by).save(
            self.folder.child(unbucketed.folder)
        )
        if (
            not self.cluster_by
            or (size_bytes := self.folder.size(unbucketed.folder)) < BUCKET_BYTES
        ):
            return unbucketed
        bucketed = unbucketed._replace(
            buckets=2 ** (size_bytes // BUCKET_BYTES).bit_length()
        )
        df = (
            self._load(unbucketed)
            .withColumn("bucket", self._bucket(bucketed.buckets))
            .hint("rebalance", "bucket")
        )
        writer = df.sortWithinPartitions("bucket", *self.cluster_by).write.format(
            self.file_format
        )
        writer.partitionBy("bucket").save(self.folder.child(bucketed.folder))
        self.folder.remove(unbucketed.folder)
        return bucketed

    def _publish(self, commit: Commit) -> Commit:
        self.folder.touch(f"_commits/{commit.name}")
        self._written.append(commit)
        return commit

    def _rewrite(self, latest: list[Commit]) -> Commit:
        last = latest[-1]
        return self._publish(
            self._store(
                self._combined(latest), last.version + 1, latest[0].since, last.label
            )
        )

    def _compact(self, live_commits: list[Commit], eagerly: bool) -> None:
        """Run size-tiered compaction: merge recent commits, including an older one only once they approach its size.

        Each row is thus rewritten a logarithmic number of times, and a small batch never rewrites a large table.
        Unless ``eagerly`` is set, compaction runs only when ``MAX_LIVE_COMMITS`` is exceeded.
        """
        exceeds_limit = len(live_commits) > MAX_LIVE_COMMITS
        if not (exceeds_limit or eagerly):
            return
        sizes = [self.folder.size(commit.folder) for commit in live_commits]
        start = len(live_commits) - (2 if exceeds_limit else 1)
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if start < len(live_commits) - 1:
            self._rewrite(live_commits[start:])

    def _remove_own_hidden(self, commits: list[Commit]) -> None:
        """Delete this instance's superseded commits after a retention window that lets in-flight readers finish."""
        old_commits = commits[:-MAX_LIVE_COMMITS]
        for commit in (
            set(self._written)
            .intersection(old_commits)
            .difference(_get_live_commits(old_commits))
        ):
            self.folder.remove(f"_commits/{commit.name}")
            self.folder.remove(commit.folder)
            self._written.remove(commit)


class KeyedTable(Table):
    """A table where an upsert replaces all rows for the incoming keys and leaves other keys unchanged."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], **options):
        super().__init__(spark, path, **{"cluster_by": key, **options})
        self.key = list(key)

    def get(self, *key: object) -> DataFrame:
        """Look up the rows for one key, using bucket pruning and data skipping within the bucket."""
        live_commits = _get_live_commits(self._commits())
        dtypes = dict(
            (
                self._load(live_commits[-1], buckets=[])
                if live_commits
                else self.read()
            ).dtypes
        )
        key_values = {
            name: F.lit(value).cast(dtypes[name])
            for name, value in zip(self.key, key, strict=True)
        }
        df = self.read(
            self.spark.range(1).select(
                [value.alias(name) for name, value in key_values.items()]
            )
        )
        return functools.reduce(
            DataFrame.where,
            [F.col(name) == value for name, value in key_values.items()],
            df,
        )

    def upsert(self, rows: DataFrame, label: str | None = None) -> "KeyedTable":
        """Upsert ``rows`` by key. Rows with a null key column cannot be looked up and are dropped."""
        self.append(rows.dropna(subset=self.key), label)
        return self

    def _displaced(self, staged_df: DataFrame, replace: bool) -> DataFrame:
        return self.read(None if replace else staged_df.select(self.key).distinct())

    def _combine(self, commit_dfs: list[DataFrame]) -> DataFrame:
        indexed_dfs = [
            df.withColumn("_write", F.lit(index)) for index, df in enumerate(commit_dfs)
        ]
        # The oldest commit is usually most of the table. It is not shuffled as long as later commits have few keys.
        latest_write_df = (
            super()
            ._combine(indexed_dfs[1:])
            .groupBy(self.key)
            .agg(F.max("_write").alias("_newest"))
        )
        joined_df = lookup(
            super()._combine(indexed_dfs), latest_write_df, self.key, "left"
        )
        return joined_df.filter(F.col("_write") == F.coalesce("_newest", F.lit(0)))


class MergingTable(Table):
    """A table with one row per key, where an upsert is merged into the existing row column by column.

    ``merge`` maps each non-key column to an aggregate such as ``F.max`` or ``F.sum``. Since these are
    commutative and associative, an upsert never has to read the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]],
        **options,
    ):
        super().__init__(spark, path, **{"cluster_by": key, **options})
        self.key = list(key)
        self.merge = dict(merge)

    def merged(self, rows: DataFrame) -> DataFrame:
        """Aggregate ``rows`` to one row per key."""
        return rows.groupBy(self.key).agg(
            *[agg_func(name).alias(name) for name, agg_func in self.merge.items()]
        )

    def upsert(self, rows: DataFrame, label: str | None = None) -> "MergingTable":
        """Merge any number of rows per key into the table."""
        self.append(self.merged(rows), label)
        return self

    def _combine(self, commit_dfs: list[DataFrame]) -> DataFrame:
        return self.merged(super()._combine(commit_dfs))


class CounterTable(MergingTable):
    """A table of counters per key. Upserts add to the counters, and rows whose counters are all 0 are dropped."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Mapping[str, str],
        counters: Sequence[str],
        **options,
    ):
        """``key`` maps the key columns to their SQL types."""
        dtypes = {**key, **dict.fromkeys(counters, "bigint")}
        schema = ", ".join(f"{name} {sql_type}" for name, sql_type in dtypes.items())
        super().__init__(
            spark,
            path,
            list(key),
            dict.fromkeys(counters, F.sum),
            schema=schema,
            **options,
        )

    def merged(self, rows: DataFrame) -> DataFrame:
        return (
            super()
            .merged(rows)
            .filter(" OR ".join(f"{name} != 0" for name in self.merge))
        )


def _compute_checksum(rows: DataFrame) -> tuple:
    """Compute an order-independent checksum from the schema, row count and sum of row hashes."""
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    return (
        rows.dtypes,
        rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first(),
    )


def _get_live_commits(commits: list[Commit]) -> list[Commit]:
    """Return the commits that have not been superseded, oldest first."""
    live_commits: list[Commit] = []
    for commit in reversed(commits):
        if not live_commits or commit.version < live_commits[0].since:
            live_commits.insert(0, commit)
    return live_commits
