"""Parquet tables that incremental and streaming jobs update batch by batch.

Each batch is written to a new directory and becomes visible only once its commit marker exists. An
interrupted write is therefore invisible and safe to retry, nothing is overwritten, and the markers
record which batches have been committed. A table supports one writer at a time.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from loamflow.schemas import Schema, to_ddl
from loamflow.sources.folders import FileSystem

_COMMIT_MARKER = "_COMMITTED"


class AppendTable:
    """An append-only table containing the rows of all committed batches.

    With ``by_month``, each batch is partitioned by the month of ``date``, so ``read_dates`` can prune other months.

    Every ``merge_every`` batches are also compacted into one directory, and those are compacted in turn at the same
    ratio. A read therefore opens few directories however long the history is, and a row is copied only once per level.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        by_month: bool = False,
        merge_every: int = 24,
    ):
        if merge_every < 2:
            raise ValueError("merge_every must be at least 2")
        self.spark = spark
        self.path = path
        self.schema = schema
        self._by_month = by_month
        self._merge_every = merge_every
        self._files = FileSystem(spark, path)

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list(self._folders("batch"))

    def last_batch_id(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return max(self.batch_ids(), default=None)

    def next_batch_id(self) -> int:
        """Return the next batch ID, assuming IDs are sequential."""
        return max(self.batch_ids(), default=-1) + 1

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch idempotently, skipping it if its ID is already committed."""
        self._commit("batch", batch_id, self._writer(df.select(*self.schema)))
        self._merge_latest()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before batch ID ``before``."""
        return self._assemble(self._pieces(before).values())

    def read_dates(
        self, dates: Collection[date], before: int | None = None
    ) -> DataFrame:
        """Like ``read``, but filtered to the given dates."""
        months = {None, *(str(day.replace(day=1)) for day in dates)}
        partitions = [
            paths for month, paths in self._pieces(before).items() if month in months
        ]
        return self._assemble(partitions).filter(
            F.col("date").isin([F.expr(f"DATE '{day}'") for day in sorted(dates)])
        )

    def read_batches(self, batch_ids: Collection[int]) -> DataFrame:
        """Read the rows written by the given batches."""
        paths = [
            path
            for batch_id, path in self._folders("batch").items()
            if batch_id in batch_ids
        ]
        return self._scan(paths, self.schema)

    def _folders(self, prefix: str, before: int | None = None) -> dict[int, str]:
        committed_dirs = [
            path.removesuffix(f"/{_COMMIT_MARKER}")
            for path in self._files.glob(f"{self.path}/{prefix}_*/{_COMMIT_MARKER}")
        ]
        dirs_by_id = {int(path.split("_")[-2]): path for path in committed_dirs}
        return {
            batch_id: dirs_by_id[batch_id]
            for batch_id in sorted(dirs_by_id)
            if before is None or batch_id < before
        }

    def _runs(self, before: int | None = None) -> dict[int, str]:
        """Return the fewest directories that cover every batch exactly once, keyed by their last batch ID."""
        compacted_dirs = self._folders("merged", before)
        active_dirs = {}
        for batch_id, batch_dir in self._folders("batch", before).items():
            first_id = (
                int(compacted_dirs[batch_id].split("_")[-3])
                if batch_id in compacted_dirs
                else batch_id
            )
            while active_dirs and next(reversed(active_dirs)) >= first_id:
                active_dirs.popitem()
            active_dirs[batch_id] = compacted_dirs.get(batch_id, batch_dir)
        return active_dirs

    def _merge_latest(self) -> None:
        batch_ids, num_batches = self.batch_ids(), 1
        while len(batch_ids) % (num_batches * self._merge_every) == 0:
            num_batches *= self._merge_every
        if num_batches > 1:
            first_id = batch_ids[-num_batches]
            df = self._scan(
                [
                    path
                    for batch_id, path in self._runs().items()
                    if batch_id >= first_id
                ],
                self.schema,
            )
            rebalanced_df = (
                df.hint("rebalance", "date") if self._by_month else df.hint("rebalance")
            )
            self._commit(
                f"merged_{first_id}", batch_ids[-1], self._writer(rebalanced_df)
            )

    def _pieces(self, before: int | None = None) -> dict[str | None, list[str]]:
        """Map each month (None if unpartitioned) to the paths of its latest snapshot and subsequent batches."""
        batch_dirs = self._runs(before)
        snapshot_dirs = self._folders("snapshot", before)
        month_paths_by_dir = defaultdict(dict)
        for path in (
            self._files.glob(f"{self.path}/*/month=*") if self._by_month else ()
        ):
            commit_dir, _, month = path.rpartition("/month=")
            month_paths_by_dir[commit_dir][month] = path

        paths_by_month = defaultdict(list)
        for batch_id, batch_dir in batch_dirs.items():
            for commit_dir in filter(None, (batch_dir, snapshot_dirs.get(batch_id))):
                for month, path in (
                    month_paths_by_dir[commit_dir]
                    if self._by_month
                    else {None: commit_dir}
                ).items():
                    paths_by_month[month] = (
                        [*paths_by_month[month], path]
                        if commit_dir == batch_dir
                        else [path]
                    )
        return paths_by_month

    def _assemble(self, partitions: Collection[list[str]]) -> DataFrame:
        return self._scan([path for paths in partitions for path in paths], self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self._by_month:
            return df.withColumn("month", F.trunc("date", "month")).write.partitionBy(
                "month"
            )
        return df.write

    def _commit(self, prefix: str, batch_id: int, writer: DataFrameWriter) -> None:
        committed = self._folders(prefix)
        if batch_id in committed:
            return
        if committed and batch_id < max(committed):
            raise ValueError(
                f"{self.path}: batch numbers must ascend; got {batch_id} after {max(committed)}"
            )
        commit_dir = f"{self.path}/{prefix}_{batch_id}_{uuid4().hex}"
        writer.parquet(commit_dir)
        self._files.touch(f"{commit_dir}/{_COMMIT_MARKER}")

    def _scan(self, paths: Collection[str], schema: Schema) -> DataFrame:
        if paths:
            return self.spark.read.schema(to_ddl(schema)).parquet(
                *paths, recursiveFileLookup=True
            )
        null_columns = [
            F.lit(None).cast(data_type).alias(column)
            for column, data_type in schema.items()
        ]
        return self.spark.range(1).select(*null_columns).limit(0)


class UpsertTable(AppendTable):
    """A merge-on-read table in which a batch replaces all earlier rows with matching keys.

    A batch stores only its changes. After ``snapshot_every`` batches to a month partition, or to an unpartitioned
    table, its current rows are written as a snapshot so that read cost does not grow with the table's history.
    The table is partitioned by month if its keys include ``date``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Iterable[str],
        snapshot_every: int = 24,
    ):
        self.keys = list(keys)
        self._snapshot_every = snapshot_every
        super().__init__(spark, path, schema, by_month="date" in self.keys)

    def write(
        self, batch_id: int, df: DataFrame, withdraw: DataFrame | None = None
    ) -> None:
        """Upsert a batch idempotently. Earlier rows for keys in ``withdraw`` are deleted even if not replaced."""
        changes_df = df.select(*self.schema, F.lit(True).alias("_present"))
        if withdraw is not None:
            tombstones_df = withdraw.select(*self.keys, F.lit(False).alias("_present"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit_changes("batch", batch_id, changes_df)
        if fragmented_partitions := [
            paths
            for paths in self._pieces().values()
            if len(paths) > self._snapshot_every
        ]:
            snapshot_df = self._assemble(fragmented_partitions).withColumn(
                "_present", F.lit(True)
            )
            self._commit_changes("snapshot", self.last_batch_id(), snapshot_df)

    def _assemble(self, partitions: Collection[list[str]]) -> DataFrame:
        storage_schema = {**self.schema, "_present": "boolean", "_batch": "bigint"}
        changes_df = self._scan(
            [path for paths in partitions for path in paths], storage_schema
        )
        if any(len(paths) > 1 for paths in partitions):
            latest_batch_id = F.max("_batch").over(Window.partitionBy(*self.keys))
            changes_df = changes_df.withColumn("_newest", latest_batch_id).filter(
                "_batch = _newest"
            )
        return changes_df.filter("_present").select(*self.schema)

    def _commit_changes(
        self, prefix: str, batch_id: int, changes_df: DataFrame
    ) -> None:
        self._commit(
            prefix,
            batch_id,
            self._writer(
                changes_df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
            ),
        )


def _month_column() -> Column:
    return F.trunc(F.to_date("ts"), "month").alias("month")


def get_distinct_months(readings_df: DataFrame) -> set[date]:
    """Return the first day of each calendar month that has readings."""
    return {
        row.month for row in readings_df.select(_month_column()).distinct().collect()
    }


class MonthPartitionedTable(AppendTable):
    """A readings table, partitioned by the calendar month of ``ts``, in which a batch replaces whole partitions.

    Intended for tables too large to merge on read: a read is a plain scan of the latest version
    of each partition, and a batch neither reads nor writes the partitions it does not affect.
    """

    def write(self, batch_id: int, df: DataFrame) -> None:
        with_month_df = df.select(*self.schema, _month_column())
        self._commit(
            "batch",
            batch_id,
            with_month_df.write.partitionBy("month").option("compression", "zstd"),
        )

    def read(
        self, before: int | None = None, months: Collection[date] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``months``, each given as its first day."""
        latest_path_by_month = {
            date.fromisoformat(path.rpartition("=")[2]): path
            for batch_dir in self._folders("batch", before).values()
            for path in self._files.glob(f"{batch_dir}/month=*")
        }
        return self._scan(
            [
                path
                for month, path in latest_path_by_month.items()
                if months is None or month in months
            ],
            self.schema,
        )
