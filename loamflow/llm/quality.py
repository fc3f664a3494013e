"""Document quality filters with adaptive thresholds per language and source.

Text statistics are computed once per document and summarized in quantile sketches with logarithmic buckets (DDSketch;
Masson et al., 2019). Sketches merge by summing counts, so the result does not depend on partitioning. Outlier bounds
are derived from each group's interquartile range (IQR), and documents outside them are rejected. Unlike a percentile
cutoff, these bounds reject nothing from a clean group.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamflow.llm.frames import anti_join_by_key, left_join_lookup, row_key
from loamflow.llm.texts import WORD_PATTERN, map_slices, split_words, text_or_empty
from loamflow.sources.folders import stage

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
COUNT_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_shouted n_letterless".split()

SKETCH_ERROR = 0.005
_SKETCH_MIN_VALUE = 1e-6
_SKETCH_GAMMA = (1 + SKETCH_ERROR) / (1 - SKETCH_ERROR)


class QualitySignal(NamedTuple):
    """The ratio ``part / whole`` of two count columns. ``least_spread`` floors the IQR, e.g. when most values are 0."""

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a document with no words."""
        return F.try_divide(self.part, self.whole)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    QualitySignal("symbols", "n_symbols", "word_chars", 0.02),
    QualitySignal("shouting", "n_shouted", "n_words", 0.1),
    QualitySignal("letterless_words", "n_letterless", "n_words", 0.08),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", 0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(left, right)`` pair as a zero-based integer id."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _repeated_window_mask(text_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text.

    Window ids are built by prefix doubling, so they cannot collide.
    """
    window_ids, width = word_ids, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        window_ids = _factorize_pairs(window_ids[:-step], window_ids[step:])
        width = width + step
    starts = np.flatnonzero(
        text_indices[: len(window_ids)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    window_ids = _factorize_pairs(text_indices[starts], window_ids[starts])
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct number of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    deduped_text_indices = np.unique(text_indices << 32 | line_ids) >> 32
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        deduped_text_indices, minlength=len(texts)
    )


def _compute_batch_counts(piece: pa.RecordBatch) -> list[np.ndarray]:
    texts = piece["text"]
    text_indices, word_ids, vocabulary = split_words(texts)
    n_lines, n_distinct_lines = _line_counts(texts)

    def sum_per_text(word_values: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_indices, word_values, len(texts)).astype(np.int64)

    def expand_to_words(vocabulary_values: pa.Array) -> np.ndarray:
        return vocabulary_values.to_numpy(zero_copy_only=False)[word_ids]

    counts = {
        "n_words": sum_per_text(None),
        "word_chars": sum_per_text(expand_to_words(pc.utf8_length(vocabulary))),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS)
        .to_numpy()
        .astype(np.int64),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": sum_per_text(_repeated_window_mask(text_indices, word_ids)),
        "n_lines": n_lines,
        "n_shouted": sum_per_text(expand_to_words(pc.utf8_is_upper(vocabulary))),
        "n_letterless": sum_per_text(
            ~expand_to_words(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
    }
    return [counts[name] for name in COUNT_COLUMNS]


def compute_text_stats(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Return each document's ``key``, group columns and ``COUNT_COLUMNS``, computed over the full text."""
    texts = docs.select(
        row_key("text", *group_cols).alias("key"),
        *group_cols,
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    return map_slices(
        texts,
        "text",
        _compute_batch_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )


def sketch(
    stats: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Build a quantile sketch per group and ``signal``: the document count ``n`` in each of a few thousand buckets."""
    signal_map = F.create_map(
        *[expr for signal in signals for expr in (F.lit(signal.name), signal.value())]
    )
    bucket = F.ceil(
        F.log(F.greatest("value", F.lit(_SKETCH_MIN_VALUE))) / math.log(_SKETCH_GAMMA)
    )
    signal_values = stats.filter(F.col("n_words") > 0).select(
        *group_cols, F.explode(signal_map).alias("signal", "value")
    )
    return signal_values.groupBy(*group_cols, "signal", bucket.alias("bucket")).agg(
        F.count("*").alias("n")
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols``, to roll up finer groups or combine different parts of a corpus."""
    return sketches.groupBy(*group_cols, "signal", "bucket").agg(F.sum("n").alias("n"))


def quartiles(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``n_docs`` and ``quartiles`` per group, mapping each signal to its Q1 and Q3 within ``SKETCH_ERROR``."""

    def quantile(probability: float) -> Column:
        def accumulate_counts(acc: Column, entry: Column) -> Column:
            next_acc = entry.withField("n", acc["n"] + entry["n"])
            return F.when(acc["n"] >= probability * F.col("n_docs"), acc).otherwise(
                next_acc
            )

        quantile_entry = F.aggregate(
            F.slice("entries", 2, F.size("entries")),
            F.get("entries", 0),
            accumulate_counts,
        )
        return (
            2
            * F.pow(F.lit(_SKETCH_GAMMA), quantile_entry["bucket"])
            / (_SKETCH_GAMMA + 1)
        )

    entries = F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("entries")
    signal_quartiles = F.collect_list(
        F.struct("signal", F.array(quantile(0.25), quantile(0.75)))
    )
    return (
        sketches.groupBy(*group_cols, "signal")
        .agg(entries, F.sum("n").alias("n_docs"))
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(signal_quartiles).alias("quartiles"),
            F.max("n_docs").alias("n_docs"),
        )
        .select(*group_cols, "n_docs", "quartiles")
    )


def _with_quartiles(
    stats: DataFrame, sketches: DataFrame, group_cols: Sequence[str], min_docs: int
) -> DataFrame:
    """Add the quartiles of each document's finest group with at least ``min_docs``, falling back to the corpus."""

    def compute_level_quartiles(depth: int) -> DataFrame:
        level = quartiles(
            merge_sketches(sketches, group_cols[:depth]), group_cols[:depth]
        ).withColumn("depth", F.lit(depth))
        return level.filter(F.col("n_docs") >= min_docs) if depth else level

    levels = map(compute_level_quartiles, range(len(group_cols) + 1))
    levels = stage(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels)
    )
    corpus_quartiles_json = (
        levels.filter(F.col("depth") == 0).select(F.to_json("quartiles")).first()[0]
    )
    stats = stats.withColumn(
        "usual", F.from_json(F.lit(corpus_quartiles_json), "map<string, array<double>>")
    )
    for depth in range(1, len(group_cols) + 1):
        lookup = levels.filter(F.col("depth") == depth).select(
            *group_cols[:depth], "quartiles"
        )
        stats = left_join_lookup(stats, lookup, group_cols[:depth], "key").withColumn(
            "usual", F.coalesce("quartiles", "usual")
        )
    return stats


def _outlier_bounds(signal: QualitySignal, reach: float) -> dict[str, Column]:
    q1, q3 = (F.col("usual")[signal.name][index] for index in (0, 1))
    margin = reach * F.greatest(q3 - q1, F.lit(signal.least_spread))
    lower_bound = {f"min_{signal.name}": q1 - margin}
    upper_bound = {f"max_{signal.name}": q3 + margin}
    return lower_bound | upper_bound if signal.two_sided else upper_bound


def _is_outlier(signal: QualitySignal) -> Column:
    exceeds_max = signal.value() > F.col(f"max_{signal.name}")
    return (
        exceeds_max | (signal.value() < F.col(f"min_{signal.name}"))
        if signal.two_sided
        else exceeds_max
    )


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    signals: Sequence[QualitySignal] = SIGNALS,
    reach: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Evaluate each document against the base rules and its group's outlier bounds.

    Returns one row per input row with ``doc_id``, ``key``, the group columns, ``COUNT_COLUMNS``, the bounds,
    ``base_failed``, ``outliers`` and ``kept``.

    Words are delimited by ASCII whitespace. A document fails the base rules if it has fewer than ``MIN_WORDS`` words,
    or if more than ``MAX_REPEAT_PERCENT`` percent of them are in repeated windows. The bounds, ``max_<signal>`` and for
    two-sided signals ``min_<signal>``, lie ``reach`` times the IQR outside the group's quartiles, and ``outliers``
    lists the signals that are out of bounds. A document is kept if it passes the base rules and has no outliers. A
    group with fewer than ``min_docs`` documents falls back to the merged sketch of the next coarser group: its
    language, then the corpus.

    Null or empty text has all counts 0 and fails. Texts are never truncated. A null language or source forms its own
    group. Bounds are inclusive. Duplicate rows are each counted and get the same result, regardless of their ids.
    Empty input returns no rows. Other columns are ignored.
    """
    stats = stage(compute_text_stats(docs, group_cols))
    stats_with_quartiles = _with_quartiles(
        stats, stage(sketch(stats, group_cols, signals)), group_cols, min_docs
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    bounds = {
        name: bound
        for signal in signals
        for name, bound in _outlier_bounds(signal, reach).items()
    }
    outliers = F.array_compact(
        F.array(*[F.when(_is_outlier(signal), signal.name) for signal in signals])
    )
    return (
        stats_with_quartiles.withColumns(bounds)
        .select("key.doc_id", "key", *group_cols, *COUNT_COLUMNS, *bounds)
        .withColumns({"base_failed": base_failed, "outliers": outliers})
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def filter_quality(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS, **options
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all columns unchanged."""
    rejected = evaluate_quality(docs, group_cols, **options).filter(~F.col("kept"))
    return anti_join_by_key(docs, row_key("text", *group_cols), rejected.select("key"))
