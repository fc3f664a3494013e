"""Tests for SimHash fingerprints and vantage-point tree search against brute-force references."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loamflow.llm import jobs, simhash, vantage
from loamflow.llm.frames import create_literal_df
from loamflow.models.graph import local_connected_components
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


def generate_clustered_fingerprints(n_seeds: int, n_dense: int) -> np.ndarray:
    """Generate distinct fingerprints: random seeds, a chain of 1- to 5-bit flips from each, and dense clusters."""
    rng = np.random.default_rng(3)

    def flip_random_bits(values, max_flips, n_bits=64):
        flips = [
            rng.choice(n_bits, rng.integers(1, max_flips + 1), replace=False).tolist()
            for _ in values
        ]
        return values ^ np.array(
            [sum(1 << bit for bit in bits) for bits in flips], np.uint64
        )

    chains = [rng.integers(2**64, size=n_seeds, dtype=np.uint64)]
    for _ in range(3):
        chains.append(flip_random_bits(chains[-1], 5))
    dense = [
        flip_random_bits(np.repeat(chains[0][seed], n_dense), 8, n_bits)
        for seed, n_bits in ((0, 64), (1, 30))
    ]
    return np.unique(np.concatenate(chains + dense).view(np.int64))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_combined_tree_searches_match_brute_force(max_distance):
    fingerprints = generate_clustered_fingerprints(2000, 1500)
    representatives = [
        vantage.search_shard(fingerprints, half, max_distance) for half in (0, 1)
    ]
    groups = local_connected_components(
        len(fingerprints),
        np.tile(np.arange(len(fingerprints)), 2),
        np.concatenate(representatives),
    )
    assert groups.tolist() == brute_force.hamming_groups(
        fingerprints.tolist(), max_distance
    )


def test_shards_are_balanced_with_low_overlap():
    points = np.random.default_rng(4).integers(2**32, size=400_000, dtype=np.uint32)
    leaves = np.concatenate(
        [leaf for _, leaf in vantage.Router.grow(points[:3200], reach=1).route(points)]
    )
    assert len(leaves) < 3.5 * len(points)
    assert np.bincount(leaves).max() < 0.05 * len(points)


@pytest.mark.parametrize("max_sample", [vantage.MAX_SAMPLE, 0], ids=["routed", "tiled"])
def test_sharded_spanning_edges_match_brute_force_groups(spark, max_sample):
    fingerprints = generate_clustered_fingerprints(500, 400)
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in fingerprints.tolist()], "fingerprint bigint"
    )
    edges = vantage.find_spanning_edges(
        fingerprints_df, 3, shard_size=300, max_sample=max_sample
    ).toArrow()
    groups = local_connected_components(
        len(fingerprints),
        *[
            np.searchsorted(fingerprints, endpoints.to_numpy())
            for endpoints in edges.columns
        ],
    )
    assert groups.tolist() == brute_force.hamming_groups(fingerprints.tolist())


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [brute_force.fingerprint(row[1]) for row in rows]
    groups = brute_force.hamming_groups(fingerprints)
    min_doc_ids = {}
    for group, row in zip(groups, rows, strict=True):
        if row[0] is not None:
            min_doc_ids[group] = min(min_doc_ids.get(group, row[0]), row[0])
    return [
        (row[0], f"{fingerprint:016x}", min_doc_ids.get(group))
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    ]


def test_edge_case_groups_match_brute_force(spark):
    rows = [*make_edge_case_rows(), (None, "ONE", "en", "web")]
    groups_df = simhash.find_near_duplicate_groups(
        with_colliding_columns(documents(spark, rows))
    )
    actual_df = groups_df.select(
        "doc_id", F.format_string("%016x", "fingerprint"), "component_id"
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark, either_plan):
    text = generate_text(1, 3000)
    unique_rows = [
        (2, text),
        (7, generate_text(2, 50)),
        (7, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (20, None),
    ]
    duplicate_rows = [
        (5, text + " appendix"),
        (None, text),
        (2, text),
        (21, " "),
        *[(100 + n, text) for n in range(50)],
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_colliding_columns(documents(spark, duplicate_rows + unique_rows))
    )
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        (*row, "en", "web", *COLLIDING_COLUMN_NAMES) for row in unique_rows
    )


def test_simhash_job_matches_brute_force(spark, sample_dir):
    expected = expected_groups(read_rows(sample_dir, "documents"))
    assert to_sorted_tuples(jobs.simhash_groups(spark, sample_dir)) == to_sorted_tuples(
        expected
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
