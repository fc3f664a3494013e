"""Index of the dates stored for each series, so that a batch can find adjacent days without scanning history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.schemas import Schema
from loamflow.sources.store import AppendTable, UpsertTable


def _run_boundaries(offset: int) -> Column:
    """Return the starts (``offset=-1``) or ends (``offset=1``) of the contiguous ranges in the sorted ``dates``."""
    return F.filter(
        "dates",
        lambda day, index: ~F.get("dates", index + offset).eqNullSafe(
            F.date_add(day, offset)
        ),
    )


class DateRangeIndex:
    """Stores one row per series with the start and end dates of its contiguous date ranges."""

    def __init__(self, spark: SparkSession, path: str, keys: Schema):
        self.keys = list(keys)
        self.table = UpsertTable(
            spark, path, {**keys, "firsts": "array<date>", "lasts": "array<date>"}, keys
        )

    def read(self) -> DataFrame:
        """Return each series with its ``dates`` in ascending order."""
        dates = F.flatten(
            F.zip_with("firsts", "lasts", lambda start, end: F.sequence(start, end))
        )
        return self.table.read().select(*self.keys, dates.alias("dates"))

    def extended(self, new_days: DataFrame) -> DataFrame:
        """Return the indexed (``before``), incoming (``touched``) and merged ``dates`` per series in ``new_days``."""
        incoming = new_days.groupBy(*self.keys).agg(
            F.collect_set("date").alias("touched")
        )
        existing_dates = F.coalesce("dates", F.array())
        date_columns = {
            "before": existing_dates,
            "dates": F.sort_array(F.array_union(existing_dates, "touched")),
        }
        return incoming.join(self.read(), self.keys, "left").withColumns(date_columns)

    def follow(self, source_table: AppendTable) -> None:
        """Index the new batches in ``source_table``. Only committed batches are read, so the index is never ahead."""
        last_indexed_id = self.table.last_batch_id()
        if new_ids := [
            batch_id
            for batch_id in source_table.batch_ids()
            if last_indexed_id is None or batch_id > last_indexed_id
        ]:
            boundaries = {"firsts": _run_boundaries(-1), "lasts": _run_boundaries(1)}
            self.table.write(
                new_ids[-1],
                self.extended(source_table.read_batches(new_ids)).withColumns(
                    boundaries
                ),
            )
