"""Repartitioning and concurrency helpers that improve core utilization and limit task size."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

ROWS_PER_PARTITION = 1_000_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores, for work that is compute-heavy relative to its input size.

    The partition count is explicit because adaptive query execution would otherwise coalesce the small partitions.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``n_rows`` to limit task size.

    Spark relies on a fixed partition count and compressed size, which are poor predictors of the memory needed to sort
    or aggregate. Input that fits in one partition is returned unchanged.
    """
    if n_rows <= ROWS_PER_PARTITION:
        return df
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_PARTITION),
    )
    return df.repartition(num_partitions, *keys)


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
