"""Mix sources to target weights by upsampling or downsampling their documents.

Document sizes are summed per source to derive a sampling rate, which is then applied to each document within its
partition. Further aggregations run only on the per-source table and shuffle no document text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamflow.llm.frames import (
    left_join_lookup,
    with_row_index,
    uniform,
    unique_column_name,
)
from loamflow.sources.folders import stage

WEIGHT_CYCLE = (3.0, 1.0, 2.0)
BUDGET_RATIO = 1.5
MAX_RATE = 2.0


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` into ``source_size`` for each ``source``, including the null source. Null sizes count as 0."""
    return docs.groupBy("source").agg(
        F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
    )


def assign_cyclic_weights(
    sources: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each source a ``weight`` round-robin from ``cycle``, ordering sources by code point with nulls last."""
    ranked = with_row_index(stage(sources), F.col("source").asc_nulls_last(), "weight")
    return ranked.withColumn(
        "weight",
        F.lit([float(weight) for weight in cycle])[F.col("weight") % len(cycle)],
    )


def compute_sampling_rates(
    sources: DataFrame, budget_share: float = BUDGET_RATIO, max_rate: float = MAX_RATE
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``target`` and ``rate``, given its size and ``weight``.

    A budget of ``budget_share`` times the total size is allocated by weight. Each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed until no target exceeds its cap. If all sources are capped,
    the remaining budget is unused. A source of size 0, or without a positive weight, gets a target and rate of 0.
    """
    if budget_share < 0 or max_rate < 0:
        raise ValueError("budget_share and max_rate cannot be negative")
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = stage(sources.select("source", "source_size", weight.alias("weight")))
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_rate)

    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight > cap
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        size_per_weight = max(
            (budget_share * total_size - (capped_size or 0)) / uncapped_weight,
            size_per_weight,
        )
        prev_n_capped = n_capped

    targets = sources.select(
        "source", "source_size", F.least(weight * size_per_weight, cap).alias("target")
    )
    return targets.withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )


def _copies(rate_col: str, seed: int) -> Column:
    """Stochastically round the rate: take its floor and add one with probability equal to its fractional part."""
    base_copies = F.floor(rate_col)
    has_extra_copy = (
        uniform(F.lit(seed), F.col("doc_id").cast("bigint"))
        < F.col(rate_col) - base_copies
    )
    return F.coalesce(base_copies + has_extra_copy.cast("bigint"), F.lit(0))


def with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add the ``rates`` columns and the number of ``copies`` that ``mix`` emits, replacing same-named columns."""
    return left_join_lookup(docs, rates, ["source"], "doc_id").withColumn(
        "copies", _copies("rate", seed)
    )


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.

    Sampling uses a hash of ``seed`` and ``doc_id``, so it is deterministic across reruns and retries. Rows with the
    same id (including null) get the same random value but are not deduplicated. Copies keep their id and all other
    columns, regardless of name. Text is not inspected, so null, empty and long texts need no special handling. Sources
    without a rate are dropped, and empty input returns no rows.
    """
    rate_col = unique_column_name(docs, "rate")
    docs_with_rate = left_join_lookup(
        docs,
        rates.select("source", F.col("rate").alias(rate_col)),
        ["source"],
        "doc_id",
    )
    return docs_with_rate.withColumn(
        rate_col,
        F.explode(F.array_repeat(F.lit(0), _copies(rate_col, seed).cast("int"))),
    ).drop(rate_col)
