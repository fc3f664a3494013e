"""Tests for source mixing targets and per-document copy counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loamflow.llm import jobs, mixing
from loamflow.llm.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    read_rows,
    with_colliding_columns,
)


@pytest.mark.parametrize(
    ("sizes", "budget_share"),
    [
        (
            {
                "a": 10,
                "B": 5000,
                "é": 300,
                "": 0,
                None: 900,
                "\uffff": 2000,
                "😀": 1300,
                "z": 40,
            },
            1.5,
        ),
        ({"a": 10, "b": 30}, 5.0),
        ({"a": 0, None: 0}, 1.5),
    ],
    ids=["reshared", "all full", "no words"],
)
def test_targets_match_iterative_redistribution(spark, sizes, budget_share):
    sources_df = mixing.assign_cyclic_weights(
        create_literal_df(
            spark, list(sizes.items()), "source string, source_size bigint"
        )
    )
    rates_df = mixing.compute_sampling_rates(sources_df, budget_share)
    assert dict(rates_df.select("source", "target").collect()) == pytest.approx(
        brute_force.compute_mix_targets(sizes, budget_share)
    )


def test_source_without_positive_weight_has_zero_rate(spark):
    rows = [("a", 100, 1.0), ("b", 10, None), ("c", 10, -1.0), ("d", 10, math.nan)]
    rates_df = mixing.compute_sampling_rates(
        create_literal_df(
            spark, rows, "source string, source_size bigint, weight double"
        ),
        1.0,
    )
    assert dict(rates_df.select("source", "rate").collect()) == pytest.approx(
        {"a": 1.3, "b": 0, "c": 0, "d": 0}
    )


def test_copy_counts_match_rate_regardless_of_partitioning(spark, either_plan):
    rates = {"0": 0.25, "1": 1.6, "2": 2.0}
    docs_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source")
    )
    rates_df = create_literal_df(
        spark, list(rates.items()), "source string, rate double"
    )
    copy_counts = Counter(map(tuple, mixing.mix(docs_df, rates_df).collect()))
    for source, rate in rates.items():
        counts = [
            copy_counts[doc_id, source] for doc_id in range(int(source), 30_000, 3)
        ]
        assert set(counts) == {math.floor(rate), math.ceil(rate)}
        assert sum(counts) / len(counts) == pytest.approx(rate, abs=0.02)
    copy_counts_df = mixing.with_copy_counts(docs_df.repartition(5), rates_df).filter(
        "copies > 0"
    )
    assert {
        (row.doc_id, row.source): row.copies for row in copy_counts_df.collect()
    } == copy_counts
    assert (
        Counter(map(tuple, mixing.mix(docs_df, rates_df, seed=1).collect()))
        != copy_counts
    )


def test_mix_preserves_all_columns_of_edge_case_rows(spark):
    rates_df = create_literal_df(
        spark, [("web", 2.0), (None, 1.0)], "source string, rate double"
    )
    mixed_df = mixing.mix(
        with_colliding_columns(
            documents(spark, [*make_edge_case_rows(), (1, "x", "en", "unrated")])
        ),
        rates_df,
    )
    expected = [
        (*row, *COLLIDING_COLUMN_NAMES)
        for row in make_edge_case_rows()
        for _ in range(2 if row[3] else 1)
    ]
    assert to_sorted_tuples(mixed_df) == to_sorted_tuples(expected)


def test_source_mix_job_meets_targets_within_tolerance(spark, sample_dir):
    doc_stats = {
        row[0]: (len(brute_force.words(row[1])), row[3])
        for row in read_rows(sample_dir, "documents")
    }
    source_sizes = Counter()
    sampled_words = Counter()
    variance = Counter()
    for size, source in doc_stats.values():
        source_sizes[source] += size
    targets = brute_force.compute_mix_targets(source_sizes)
    rows = jobs.source_mix(spark, sample_dir).collect()
    for row in rows:
        assert (row.size, row.source) == doc_stats[row.doc_id]
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
        variance[row.source] += row.size**2 * (row.rate % 1) * (1 - row.rate % 1)
    assert len(rows) == len(doc_stats)
    assert all(
        abs(sampled_words[source] - targets[source]) <= 4 * math.sqrt(variance[source])
        for source in targets
    )
