"""Tests for jump consistent hashing and the invariants of shard and slot assignment."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from loamflow.llm import jobs, sharding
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
from tests.support import configured


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_published_algorithm(spark):
    rng = Random(9)
    shard_counts = [1, 2, 24, 25, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *[rng.getrandbits(64) - 2**63 for _ in range(500)],
    ]
    keys_df = create_literal_df(spark, [(key,) for key in keys], "k bigint")
    result_df = keys_df.select(
        "k", *[sharding.jump_hash(F.col("k"), n_shards) for n_shards in shard_counts]
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (key, *[brute_force.jump_hash(key, n) for n in shard_counts]) for key in keys
    )
    with pytest.raises(ValueError, match="positive"):
        sharding.jump_hash(F.col("k"), 0)


def test_adding_shards_moves_proportional_share_only_to_new_shards(spark):
    reassigned_rows = sharding.find_reassigned_rows(
        spark.range(30_000).toDF("doc_id"), 24, 30
    ).collect()
    assert {row.grown_shard for row in reassigned_rows} == set(range(24, 30))
    assert len(reassigned_rows) == pytest.approx(30_000 * 6 / 30, rel=0.05)


def test_slot_assignment_for_hot_key_is_parallel_and_deterministic(spark):
    docs_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("one host").alias("host")
    )
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "12"},
    ):
        rows = (
            sharding.assign_shards(docs_df, 2, key="host")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_contiguous_slots(rows)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4
    assert to_sorted_tuples(
        sharding.assign_shards(docs_df, 2, key="host")
    ) == to_sorted_tuples(row[:-1] for row in rows)


def test_slot_assignment_for_hot_ids_and_duplicate_rows_is_parallel(spark, monkeypatch):
    docs_df = spark.range(12_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS doc_id",
        "IF(id % 3 = 0, 'copy', string(id)) AS text",
    )
    expected = to_sorted_tuples(
        sharding.assign_shards(with_colliding_columns(docs_df), 3)
    )
    monkeypatch.setattr(sharding, "ROWS_PER_TASK", 100)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        sharded_df = sharding.assign_shards(with_colliding_columns(docs_df), 3)
        rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert to_sorted_tuples(row[:-1] for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs_df = with_colliding_columns(
        documents(spark, make_edge_case_rows())
    ).withColumn("slot", F.lit("stale"))
    sharding.write_shards(docs_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_slots(written_df.collect())
    assert to_sorted_tuples(written_df.drop("shard", "slot")) == to_sorted_tuples(
        (*row, *COLLIDING_COLUMN_NAMES) for row in make_edge_case_rows()
    )


def test_shard_assignment_job_assigns_every_document(spark, sample_dir):
    rows = jobs.shard_assignment(spark, sample_dir).collect()
    encoded_docs = [
        (row[0], row[1].encode()) for row in read_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, len(text_bytes) + 8, zlib.crc32(text_bytes), "key")
        for doc_id, text_bytes in encoded_docs
    ]
    assert to_sorted_tuples(row[:4] for row in rows) == to_sorted_tuples(expected)
    assert {row.shard for row in rows} == set(range(24))
    assert all(row.grown_shard in (row.shard, 24) for row in rows)
    assert_contiguous_slots(rows)
