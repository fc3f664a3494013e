"""Tests for the pipeline stages against brute-force references, and for jobs on empty and edge-case tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pytest

import corpus_pipeline
from loamflow.llm import jobs
from loamflow.plans.catalog import find_module_jobs
from loamflow.sources.folders import stage
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    read_rows,
    with_colliding_columns,
    write_corpus,
)

JOBS = list(find_module_jobs(jobs, "spark", "data_dir").values())


def collect_stage_results(spark, docs_df, data_dir) -> list[list[tuple]]:
    results = [to_sorted_tuples(docs_df)]
    for name, transform in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = stage(transform(spark, docs_df, data_dir))
        assert name == "token_output" or docs_df.dtypes == input_dtypes
        results.append(to_sorted_tuples(docs_df))
    return results


def test_each_stage_processes_full_output_of_previous_stage(spark, sample_dir):
    results = collect_stage_results(
        spark, jobs.read_table(spark, sample_dir, "documents"), sample_dir
    )
    _, filtered, deduplicated, decontaminated, mixed, token_index = results
    assert all(
        set(stage_output) < set(stage_input)
        for stage_input, stage_output in pairwise(results[:4])
    )
    assert all(len(brute_force.words(row[1])) >= 20 for row in filtered)

    sorted_rows = sorted(filtered)
    cluster_roots = set(
        brute_force.hamming_groups(
            [brute_force.fingerprint(row[1]) for row in sorted_rows]
        )
    )
    assert deduplicated == to_sorted_tuples(sorted_rows[root] for root in cluster_roots)

    overlaps = brute_force.find_overlaps(
        [row[1] for row in deduplicated], read_rows(sample_dir, "benchmark")
    )
    assert decontaminated == [
        row
        for row, (_, n_hit, _) in zip(deduplicated, overlaps, strict=True)
        if not n_hit
    ]

    source_sizes = Counter()
    copy_counts = Counter(mixed)
    for row in decontaminated:
        source_sizes[row[3]] += len(brute_force.words(row[1]))
    targets = brute_force.compute_mix_targets(source_sizes)
    assert all(
        abs(copy_counts[row] - targets[row[3]] / source_sizes[row[3]]) < 1
        for row in decontaminated
    )
    assert token_index == to_sorted_tuples(brute_force.build_token_index(mixed))


def test_all_stages_handle_edge_case_rows_and_colliding_columns(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=make_edge_case_rows(),
        benchmark=[(None, None), (1, make_edge_case_rows()[-1][1])],
    )
    results = collect_stage_results(
        spark, with_colliding_columns(documents(spark, make_edge_case_rows())), data_dir
    )
    assert [len(rows) for rows in results[:4]] == [16, 8, 7, 6]
    assert (
        to_sorted_tuples(corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")))
        == results[-1]
    )
    assert (tmp_path / "out" / "tokens" / "code").exists()


@pytest.mark.parametrize("n_rows", [0, 1], ids=["empty", "all null"])
def test_all_jobs_handle_empty_and_all_null_tables(spark, tmp_path, n_rows):
    column_counts = {"documents": 4, "benchmark": 2, "labels": 3, "pages": 3}
    data_dir = write_corpus(
        tmp_path,
        **{
            name: [(None,) * n_columns] * n_rows
            for name, n_columns in column_counts.items()
        }
    )
    with ThreadPoolExecutor(4) as pool:
        row_counts = list(
            pool.map(
                lambda job: len(job(spark, data_dir).collect()),
                [corpus_pipeline.run, *JOBS],
            )
        )
    assert row_counts == [0] + [n_rows] * 10
