"""Toxicity classification with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and every pair of terms in a document adds the dot product of their
vectors to its score. The model can therefore learn that an insult and a mention of a group are toxic together but not
separately, which a linear model cannot. Pairs are never enumerated: their total is derived from the sum of the vectors.

All terms are hashed into a fixed-size table, with no up-front feature selection. The model is trained on a bounded
sample of the training rows, and documents are scored without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.llm.frames import prefiltered_join, row_key, create_literal_df, uniform
from loamflow.llm.texts import text_or_empty
from loamflow.sources.folders import publishing, stage, staged

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
NUM_HASH_BUCKETS = 1 << 20
_MODEL_SCHEMA = "bias double, terms array<int>, weights array<double>, vectors array<array<double>>, mask int"
_BATCH_SCHEMA = pa.schema({"toxic": pa.float64(), "terms": pa.list_(pa.int32())})
# Rows with more terms are down-weighted in the vector gradients; otherwise the many pairs in long texts would dominate.
_FULL_WEIGHT_MAX_TERMS = 30
# The vector of a term that occurs in this many rows gets half the learning rate, so that rare terms do not overfit.
_HALF_LEARNING_RATE_ROWS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses all terms of up to ``max_rows`` labelled rows, sampled by hash. The sample is split into mini-batches
    of about ``max_entries`` term occurrences, one per step. Step counts are raised if needed to cover every batch.

    The linear weights are trained alone for ``weight_steps``, so that in the following ``vector_steps`` the vectors
    learn only what the weights cannot. Each step drops a ``dropout`` fraction of occurrences to prevent co-adaptation.
    """

    rank: int = 8
    max_rows: int = 200_000
    max_entries: int = 1_500_000
    weight_steps: int = 300
    vector_steps: int = 50
    learning_rate: float = 0.2
    dropout: float = 0.25
    sparsity: float = 0.1
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Model parameters: a ``bias``, plus a weight and a column of ``vectors`` for each of the sorted hashed ``terms``.

    Terms are looked up by hash bucket (``hash & mask``). Buckets missing from ``terms`` are implicitly zero.
    """

    bias: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    mask: int = -1

    def entries(self, term_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and the index into ``terms`` for each occurrence of a known term."""
        buckets = pa.array(term_lists.flatten().to_numpy() & self.mask)
        term_idx = pc.index_in(buckets, pa.array(self.terms, pa.int32()))
        return (
            pc.list_parent_indices(term_lists).filter(term_idx.is_valid()).to_numpy(),
            term_idx.drop_null().to_numpy(),
        )

    def predict(
        self, row_idx: np.ndarray, term_idx: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's probability and, for each latent factor, the row's sum over its term vectors."""
        factor_sums = [
            np.bincount(row_idx, factor[term_idx], n_rows) for factor in self.vectors
        ]
        adjusted_weights = self.weights - (self.vectors**2).sum(axis=0) / 2
        logit = (
            self.bias
            + np.bincount(row_idx, adjusted_weights[term_idx], n_rows)
            + sum(total**2 for total in factor_sums) / 2
        )
        return (1 + np.tanh(logit / 2)) / 2, factor_sums


def save_model(spark: SparkSession, model: FactorizationMachine, path: str) -> None:
    """Save the model as a single-row Parquet table."""
    row = (
        model.bias.item(),
        model.terms.tolist(),
        model.weights.tolist(),
        model.vectors.tolist(),
        model.mask,
    )
    with publishing(spark, path) as tmp_path:
        create_literal_df(spark, [row], _MODEL_SCHEMA).write.parquet(tmp_path)


def load_model(spark: SparkSession, path: str) -> FactorizationMachine:
    """Load a model written by ``save_model``. If it has no mask, terms are looked up by their full hash."""
    *arrays, mask = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    bias, terms, weights, vectors = map(np.array, arrays)
    vectors = vectors.reshape(len(vectors), len(terms))
    return FactorizationMachine(
        bias.reshape(1),
        terms.astype(np.int32),
        weights,
        vectors,
        -1 if mask is None else mask,
    )


def hashed_terms() -> Column:
    """Return the distinct 32-bit hashes of the lowercased alphanumeric terms in the full ``text`` column."""
    terms = F.regexp_extract_all(text_or_empty(), F.lit(TERM_PATTERN), 0)
    return F.array_distinct(F.transform(terms, lambda term: F.hash(F.lower(term))))


def _sample_batches(examples: DataFrame, config: TrainingConfig) -> Iterator[pa.Table]:
    """Sample the examples and yield them one batch at a time, ordered by ``draw``."""
    fraction = min(config.max_rows / max(examples.count(), 1), 1.0)
    remaining_rows = config.max_rows
    # Sorting the files lets each batch's range filter skip the Parquet pages of other batches.
    with staged(
        examples.filter(F.col("draw") < fraction).sortWithinPartitions("draw")
    ) as sample_df:
        n_entries = sample_df.agg(F.sum(F.size("terms"))).first()[0] or 1
        for low, high in pairwise(
            np.linspace(0, fraction, ceil(n_entries / config.max_entries) + 1).tolist()
        ):
            batch = (
                sample_df.filter((F.col("draw") >= low) & (F.col("draw") < high))
                .orderBy("draw")
                .limit(remaining_rows)
                .toArrow()
            )
            remaining_rows -= len(batch)
            if len(batch):
                yield batch.select(_BATCH_SCHEMA.names).cast(
                    _BATCH_SCHEMA
                ).combine_chunks()


def _batch_to_sparse(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each term occurrence, and the label of each row."""
    buckets = batch["terms"].flatten().to_numpy() & (NUM_HASH_BUCKETS - 1)
    return (
        pc.list_parent_indices(batch["terms"]).to_numpy(),
        buckets,
        batch["toxic"].to_numpy(),
    )


def _compute_gradients(
    model: FactorizationMachine,
    row_idx: np.ndarray,
    term_idx: np.ndarray,
    labels: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray | int]:
    """Compute the gradients of the L2-regularized logistic loss with respect to the bias, weights and vectors.

    Long rows are down-weighted in the vector gradients. Also returns the noise in each term's weight gradient and
    vector gradient: the magnitude each would have if the row errors had random signs.
    """

    def sum_by_term(row_values: np.ndarray) -> np.ndarray:
        return np.bincount(term_idx, row_values[row_idx], len(model.terms)).astype(
            np.float32
        )

    probability, factor_sums = model.predict(row_idx, term_idx, len(labels))
    error = probability - labels
    linear_grads = [error.sum(keepdims=True), sum_by_term(error) + 0.01 * model.weights]
    weight_noise = np.sqrt(sum_by_term(error**2))
    if not factor_sums:
        return [*linear_grads, np.zeros_like(model.vectors)], weight_noise, 0
    error *= _FULL_WEIGHT_MAX_TERMS / np.maximum(
        np.bincount(row_idx, minlength=len(labels)), _FULL_WEIGHT_MAX_TERMS
    )
    interaction_grads = np.array([sum_by_term(error * total) for total in factor_sums])
    vector_noise = np.sqrt(sum_by_term(error**2 * np.square(factor_sums).mean(axis=0)))
    return (
        [*linear_grads, interaction_grads + (1 - sum_by_term(error)) * model.vectors],
        weight_noise,
        vector_noise,
    )


def _term_association_strengths(
    doc_freq: np.ndarray, toxic_doc_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score each term's association with the label, from near 0 to 1, by its absolute smoothed log-likelihood ratio."""
    log_ratio = np.log(
        (toxic_doc_freq / base_rate + 4)
        / ((doc_freq - toxic_doc_freq) / (1 - base_rate) + 4)
    )
    return np.clip(np.abs(log_ratio) / 4, 0.02, 1).astype(np.float32)


def _fit(
    reader: pa.RecordBatchFileReader, config: TrainingConfig
) -> FactorizationMachine:
    """Train with Adam (Kingma and Ba, 2015), soft-thresholding the parameters after each step.

    Parameters with noisy gradients are penalized most. So are the weights, but not the vectors, of terms that are
    only weakly associated with the label on their own.
    """
    n_batches, (doc_freq, toxic_doc_freq), n_rows, n_toxic_rows = (
        reader.num_record_batches,
        np.zeros((2, NUM_HASH_BUCKETS)),
        0,
        0,
    )
    for row_idx, buckets, labels in map(
        _batch_to_sparse, map(reader.get_batch, range(n_batches))
    ):
        doc_freq += np.bincount(buckets, minlength=NUM_HASH_BUCKETS)
        toxic_doc_freq += np.bincount(buckets, labels[row_idx], NUM_HASH_BUCKETS)
        n_rows = n_rows + len(labels)
        n_toxic_rows = n_toxic_rows + labels.sum()
    terms = np.flatnonzero(doc_freq)
    bucket_to_idx = np.cumsum(doc_freq > 0) - 1
    rng = np.random.default_rng(config.seed)
    prior = np.log([(n_toxic_rows + 1) / (n_rows - n_toxic_rows + 2)])
    weights = np.zeros(len(terms), np.float32)
    model = FactorizationMachine(
        prior, terms, weights, np.zeros((0, len(terms))), NUM_HASH_BUCKETS - 1
    )
    if not len(terms) or n_toxic_rows in (0, n_rows):
        return _prune_model(model)

    strength = _term_association_strengths(
        doc_freq[terms], toxic_doc_freq[terms], n_toxic_rows / n_rows
    )
    support = (doc_freq[terms] / (doc_freq[terms] + _HALF_LEARNING_RATE_ROWS)).astype(
        np.float32
    )
    lr_scales = 1, strength, 0.3 * support
    for rank, min_steps in (
        (0, config.weight_steps),
        (config.rank, config.vector_steps),
    ):
        model.vectors = (
            rng.normal(0, 0.02, (rank, len(terms))).astype(np.float32) * support
        )
        params, n_steps = (model.bias, model.weights, model.vectors), max(
            min_steps, n_batches
        )
        moments = [np.zeros((2, *param.shape), param.dtype) for param in params]
        for step in range(1, n_steps + 1):
            row_idx, buckets, labels = _batch_to_sparse(
                reader.get_batch(step % n_batches)
            )
            keep_idx = np.flatnonzero(
                rng.random(len(row_idx), np.float32) >= config.dropout
            )
            grads, weight_noise, vector_noise = _compute_gradients(
                model, row_idx[keep_idx], bucket_to_idx[buckets[keep_idx]], labels
            )
            weight_penalty = (
                config.sparsity / strength + (1 - strength) ** 2 * weight_noise
            )
            penalties = 0, weight_penalty, config.sparsity + vector_noise
            decayed_lr = config.learning_rate * min(1, 4 * (1 - step / (n_steps + 1)))
            for param, grad, (exp_avg, exp_avg_sq), lr_scale, penalty in zip(
                params, grads, moments, lr_scales, penalties
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.05 * (grad**2 - exp_avg_sq)
                step_size = (
                    lr_scale
                    * decayed_lr
                    / (np.sqrt(exp_avg_sq / (1 - 0.95**step)) + penalty + 1e-8)
                )
                param -= step_size * exp_avg / (1 - 0.9**step)
                param -= np.clip(param, -step_size * penalty, step_size * penalty)
    return _prune_model(model)


def _prune_model(model: FactorizationMachine) -> FactorizationMachine:
    """Return an equivalent float64 model without the buckets whose parameters are all zero."""
    is_nonzero = (model.weights != 0) | model.vectors.any(axis=0)
    weights = model.weights[is_nonzero].astype(float)
    vectors = model.vectors[:, is_nonzero].astype(float)
    return FactorizationMachine(
        model.bias,
        model.terms[is_nonzero].astype(np.int32),
        weights,
        vectors,
        model.mask,
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1. Text is the only feature.

    Null ids and null labels are ignored. Multiple labels for an id are resolved by majority vote, with ties counted as
    toxic. Documents are not deduplicated. If either class is missing or there are no terms, the model predicts the
    smoothed toxic base rate for every text, which is 1/3 for empty input. Other columns are ignored.

    The sample is spilled to a temporary file, at four bytes per term occurrence, so only one batch is held in memory.
    """
    majority_labels = labels.groupBy("doc_id").agg(
        (F.avg(F.col("toxic").cast("double")) >= 0.5).alias("toxic")
    )
    labelled_df = prefiltered_join(
        docs.select("doc_id", "text"), stage(majority_labels.dropna()), "doc_id"
    )
    examples = labelled_df.select(
        uniform(row_key("text")).alias("draw"), "toxic", hashed_terms().alias("terms")
    )
    with TemporaryFile() as spill_file:
        with staged(examples) as staged_df, pa.ipc.new_file(
            spill_file, _BATCH_SCHEMA
        ) as writer:
            for batch in _sample_batches(staged_df, config):
                writer.write_table(batch)
        return _fit(pa.ipc.open_file(pa.PythonFile(spill_file, "r")), config)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted``: 1 if ``score >= 0.5``, else 0.

    Existing columns with these names are overwritten; all others are preserved. Text that is null, empty or has no
    known terms is scored by the bias alone. Identical texts get identical scores, and empty input returns no rows.
    """

    @F.arrow_udf("double")
    def predict_probability(term_lists: pa.Array) -> pa.Array:
        return pa.array(model.predict(*model.entries(term_lists), len(term_lists))[0])

    scored_df = docs.withColumn("score", predict_probability(hashed_terms()))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
