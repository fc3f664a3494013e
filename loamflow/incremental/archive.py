"""Deduplicated archive of the readings from all downloads."""

from pyspark.sql import DataFrame, SparkSession

from loamflow.operators.cleaning import drop_unidentified_readings
from loamflow.operators.downloads import (
    CANDIDATE_SCHEMA,
    to_candidates,
    to_merged_readings,
    resolve_conflicts,
)
from loamflow.sources.store import MonthPartitionedTable, get_distinct_months


class ReadingArchive:
    """Readings keyed by sensor and timestamp. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = MonthPartitionedTable(
            spark, f"{base_path}/readings", CANDIDATE_SCHEMA
        )

    def merge(self, download: DataFrame, primary: bool) -> None:
        """Upsert a download, rewriting only the affected month partitions. Primary values take precedence."""
        existing = self.table.read(
            months=get_distinct_months(drop_unidentified_readings(download))
        )
        self.table.write(
            self.table.next_batch_id(),
            resolve_conflicts(existing.unionByName(to_candidates(download, primary))),
        )

    def read(self) -> DataFrame:
        """Return the archived readings, each with the ``source`` it came from."""
        return to_merged_readings(self.table.read())
