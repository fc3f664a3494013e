"""Tests for the factorization machine's scoring formula and its accuracy on held-out data."""

import math
import zlib
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loamflow.llm import jobs, toxicity
from loamflow.llm.frames import create_literal_df
from loamflow.llm.toxicity import FactorizationMachine, TrainingConfig
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_score_sums_pairwise_interactions_of_known_terms():
    rng = np.random.default_rng(7)
    weights = rng.normal(size=4)
    vectors = rng.normal(size=(3, 4))
    model = FactorizationMachine(
        np.array([-1.0]), np.array([-5, 2, 8, 30]), weights, vectors
    )
    rows = [[30, -5, 8, 999], [], [2], [8, 2]]
    probabilities, _ = model.predict(
        *model.entries(pa.array(rows, pa.list_(pa.int32()))), len(rows)
    )
    for row, probability in zip(rows, probabilities, strict=True):
        term_indices = np.flatnonzero(np.isin(model.terms, row))
        interaction_sum = sum(
            model.vectors[:, a] @ model.vectors[:, b]
            for a, b in combinations(term_indices, 2)
        )
        assert probability == pytest.approx(
            1 / (1 + math.exp(1 - model.weights[term_indices].sum() - interaction_sum))
        )


def test_learns_interactions_that_linear_model_cannot(spark):
    # Synthetic words and groups: each word is toxic when paired with one group and harmless with the other.
    rng, rows, labels = Random(8), [], []
    for doc_id in range(1500):
        word, group = rng.randrange(2), rng.randrange(2)
        filler = " ".join(rng.sample([f"w{n}" for n in range(40)], 8))
        rows.append(
            (
                doc_id,
                f"{('Grelks', 'Snorves')[group]} {filler} are {('blarg', 'zint')[word]}!",
            )
        )
        labels.append((doc_id, int(word == group)))

    def compute_held_out_accuracy(config):
        model = toxicity.train_toxicity(
            documents(spark, rows),
            create_literal_df(spark, labels[300:], LABEL_SCHEMA),
            config,
        )
        scored_rows = toxicity.score_toxicity(
            documents(spark, rows[:300]), model
        ).collect()
        return np.mean([row.predicted == labels[row.doc_id][1] for row in scored_rows])

    assert compute_held_out_accuracy(TrainingConfig()) > 0.97
    assert compute_held_out_accuracy(TrainingConfig(max_rows=1000)) > 0.97
    assert compute_held_out_accuracy(TrainingConfig(max_entries=4000)) > 0.97
    assert compute_held_out_accuracy(TrainingConfig(rank=0)) < 0.7


def test_learns_large_vocabulary(spark):
    # Synthetic words: each is the full text of three documents, and half of the words are labeled toxic.
    word_id = F.col("id") % 60_000
    labeled_df = spark.range(180_000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("w"), word_id).alias("text"),
        (word_id % 2).alias("toxic"),
    )
    scored_df = toxicity.score_toxicity(
        labeled_df, toxicity.train_toxicity(labeled_df, labeled_df)
    )
    assert scored_df.filter("predicted = toxic").count() > 0.97 * 180_000


def test_sample_batches_include_every_row_without_splitting(spark):
    rows = [(n / 40, n % 2 == 0, list(range(n))) for n in range(40)]
    sample_df = create_literal_df(
        spark, rows[::-1], "draw double, toxic boolean, terms array<int>"
    )
    batches = list(toxicity._sample_batches(sample_df, TrainingConfig(max_entries=200)))
    assert len(batches) == 4
    assert pa.concat_tables(batches).to_pylist() == [
        {"toxic": toxic, "terms": terms} for _, toxic, terms in rows
    ]


def test_model_saved_without_mask_uses_full_hashes(spark, tmp_path):
    schema = "bias double, terms array<int>, weights array<double>, vectors array<array<double>>"
    create_literal_df(spark, [(0.0, [-5], [1.0], [[0.0]])], schema).write.parquet(
        str(tmp_path / "model")
    )
    model = toxicity.load_model(spark, str(tmp_path / "model"))
    assert model.entries(
        pa.array([[toxicity.NUM_HASH_BUCKETS - 5], [-5]], pa.list_(pa.int32()))
    )[0].tolist() == [1]


def test_saved_model_scores_edge_case_rows(spark, tmp_path, either_plan):
    rows = [(n, generate_text(n, 30) + " blarg" * (n % 4 == 0)) for n in range(200)]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (4, 0),
        (9000, 0),
        (9100, 0),
        (777, 1),
    ]
    rows += [*make_edge_case_rows(), (-1, f"{generate_text(1, 70_000)} BLARG.")]
    docs_df = with_colliding_columns(documents(spark, rows))
    model = toxicity.train_toxicity(
        docs_df, with_colliding_columns(create_literal_df(spark, labels, LABEL_SCHEMA))
    )
    toxicity.save_model(spark, model, str(tmp_path / "model"))
    scored_rows = toxicity.score_toxicity(
        docs_df, toxicity.load_model(spark, str(tmp_path / "model"))
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and list(row[4:-2]) == COLLIDING_COLUMN_NAMES
        for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.predicted} == {
        -1,
        *range(0, 200, 4),
    }


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = documents(spark, [(1, "words"), (2, None)])
    scored_df = toxicity.score_toxicity(
        docs_df,
        toxicity.train_toxicity(docs_df, create_literal_df(spark, [], LABEL_SCHEMA)),
    )
    assert [tuple(row) for row in scored_df.select("score", "predicted").collect()] == [
        (pytest.approx(1 / 3), 0)
    ] * 2


def test_toxicity_job_has_high_held_out_recall_and_precision(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_by_id = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    labels = read_rows(data_dir, "labels")
    held_out = [
        (scored_by_id[doc_id].predicted, toxic)
        for doc_id, _, toxic in labels
        if scored_by_id[doc_id].held_out
    ]
    assert np.mean([predicted for predicted, toxic in held_out if toxic]) > 0.9
    assert np.mean([toxic for predicted, toxic in held_out if predicted]) > 0.9
