"""Tests for text statistics, quantile sketches and filtering of low-quality documents."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loamflow.llm import jobs, quality
from tests.llm import brute_force
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_colliding_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_text_stats_match_brute_force(spark):
    rng = Random(1)
    fragments = ["a", "a", "b", "é#", " ", " ", " ", "\n", "\t", "\u00a0"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(400)))) for n in range(150)
    ]
    rows += [(200 + n, " ".join(rng.choices("ab", k=n))) for n in range(60)]
    # An n-gram must not cross document boundaries or count as repeated because it appears in another document.
    rows += [(300 + n, "a b c d e f g h") for n in range(3)] + make_edge_case_rows()
    stats_df = quality.compute_text_stats(documents(spark, rows)).select(
        "key.doc_id", *COUNT_COLUMNS
    )
    assert to_sorted_tuples(stats_df) == to_sorted_tuples(
        (row[0], *brute_force.quality_counts(row[1])) for row in rows
    )


def test_merged_sketches_approximate_global_quartiles(spark):
    lengths = np.random.default_rng(2).lognormal(6, 1, 4001).astype(int) + 1
    rows = [(n % 3, int(length), 100) for n, length in enumerate(lengths)]
    stats_df = spark.createDataFrame(rows, "part int, word_chars int, n_words int")
    sketches_df = quality.sketch(stats_df, ["part"], quality.SIGNALS[:1])
    n_docs, quartiles = quality.quartiles(
        quality.merge_sketches(sketches_df, []), []
    ).first()
    assert n_docs == 4001
    assert quartiles["word_length"] == pytest.approx(
        np.quantile(lengths / 100, [0.25, 0.75]), rel=quality.SKETCH_ERROR
    )


def test_thresholds_adapt_to_language_and_source(spark, either_plan):
    def generate_symbol_heavy_text(seed):
        return generate_text(seed, 80).replace(" ", "** ")

    rows = [(n, generate_text(n, 80), "en", "web") for n in range(120)]
    rows += [
        (200 + n, generate_text(n, 80, syllables=7), "fi", "web") for n in range(60)
    ]
    rows += [(300 + n, generate_symbol_heavy_text(n), "en", "code") for n in range(55)]
    # A text can be typical in one group and an outlier in another. The last two groups use a broader group's thresholds.
    rows += [
        (1001, generate_text(1, 80, syllables=7), "en", "web"),
        (1002, generate_symbol_heavy_text(2), "en", "web"),
    ]
    rows += [
        (1003, generate_text(3, 80), "fi", "web"),
        (1004, generate_text(4, 80).upper(), "en", "web"),
    ]
    rows += [
        (1005, generate_text(5, 80), "fi", "rare"),
        (6, generate_text(6, 80, syllables=7), "fi", "rare"),
    ]
    rows += [
        (1007, generate_text(7, 80).upper(), None, None),
        (8, generate_text(8, 80), None, None),
    ]
    rejected_df = (
        quality.evaluate_quality(documents(spark, rows))
        .filter(~F.col("kept"))
        .select("doc_id", "outliers")
    )
    assert dict(rejected_df.collect()) == {
        1001: ["word_length"],
        1002: ["symbols"],
        1003: ["word_length"],
        1004: ["shouting"],
        1005: ["word_length"],
        1007: ["shouting"],
    }


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_words, n_repeated=0):
        unique_words = [f"w{n}" for n in range(n_words - n_repeated // 2)]
        return " ".join(unique_words + unique_words[: n_repeated // 2])

    rows = [
        (1, make_text(19)),
        (2, make_text(20)),
        (3, make_text(100, 30)),
        (4, make_text(99, 30)),
    ]
    result_df = quality.evaluate_quality(documents(spark, rows)).select(
        "doc_id", "base_failed"
    )
    assert dict(result_df.collect()) == {1: True, 2: False, 3: False, 4: True}


def test_filter_preserves_rows_with_edge_case_ids_and_colliding_columns(
    spark, either_plan
):
    rows = [
        *make_edge_case_rows(),
        (9100, "too short under a good document's id", "en", "web"),
        (None, None, None, None),
    ]
    filtered_df = quality.filter_quality(with_colliding_columns(documents(spark, rows)))
    counts = [brute_force.quality_counts(row[1]) for row in rows]
    expected = [
        (*row, *COLLIDING_COLUMN_NAMES)
        for row, count in zip(rows, counts)
        if count[0] >= 20 and not count[4]
    ]
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(expected)


def test_quality_verdicts_job_agrees_with_labels(spark, sample_dir):
    results_by_doc = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text, *_ in read_rows(sample_dir, "documents"):
        assert tuple(
            results_by_doc[doc_id][name] for name in COUNT_COLUMNS
        ) == brute_force.quality_counts(text)
    labels = read_rows(sample_dir, "labels")
    passed_base_rules = [
        (results_by_doc[doc_id].kept, is_good)
        for doc_id, is_good, _ in labels
        if not results_by_doc[doc_id].base_failed
    ]
    assert (
        np.mean([is_kept for is_kept, is_good in passed_base_rules if is_good]) > 0.99
    )
    assert (
        np.mean([is_kept for is_kept, is_good in passed_base_rules if not is_good])
        < 0.1
    )
