"""Corpus jobs. Each applies one operator to the ``<data_dir>/<name>.parquet`` tables and returns per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.llm import (
    decontamination,
    licenses,
    mixing,
    quality,
    reputation,
    sharding,
    simhash,
    tokens,
    toxicity,
)
from loamflow.llm.reputation import UrlRule
from loamflow.llm.secret_scan import BASE_RULES, scan_secrets
from loamflow.llm.texts import text_or_empty, word_count
from loamflow.sources.folders import resolve_output_dir, stage

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
FOLDS = 5
RECORD_HEADER_BYTES = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the corpus table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(
    spark: SparkSession, data_dir: str, max_bad_rate: float = 0.5
) -> DataFrame:
    """Allow or block each page URL using ``URL_RULES``, falling back to the host's reputation.

    Reputation is computed from the labels of the documents extracted from the host's pages.
    """
    pages, docs, labels = (
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    page_labels = reputation.propagate_labels_to_pages(pages, docs, labels)
    classified = reputation.classify_urls(
        pages.select("page_id", "url"), page_labels, URL_RULES, max_bad_rate
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "n_labelled",
        "bad_rate",
        "bad_rate_low",
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, reach: float = 3.0
) -> DataFrame:
    """Keep or reject each document using adaptive thresholds for its language and source.

    Each row contains the document's counts, the signals for which it is an outlier, and the thresholds applied.
    """
    evaluated = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), reach=reach
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    outliers = F.array_join("outliers", ",").alias("outliers")
    thresholds = evaluated.colRegex("`(min|max)_.*`")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", outliers, thresholds
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known license that each document matches in full, and the license notices it contains."""
    matched = licenses.match_licenses(read_table(spark, data_dir, "documents"))
    return matched.withColumn("licenses", F.array_join("licenses", ","))


def store_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents to ``<output>/tokens``, then read back each one's offset, length and checksum."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"give tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    path = f"{resolve_output_dir(docs.sparkSession, output)}/tokens"
    encoded = tokens.tokenize(
        docs, f"{folder}/{TOKENIZER_FILE}", END_ID, tokens.LOWERCASE_FAST_PATH
    )
    tokens.write_token_files(encoded, path)
    stored = tokens.read_token_files(docs.sparkSession, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Huffman-coded token ids and return an index built by reading the files back."""
    return store_tokens(read_table(spark, data_dir, "documents"), output, tokenizer_dir)


def toxicity_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the documents from training.

    If ``output`` is set, the model is saved to ``<output>/toxicity_model``.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    model = toxicity.train_toxicity(docs, labels.filter(~is_held_out))
    if output:
        toxicity.save_model(
            spark, model, f"{resolve_output_dir(spark, output)}/toxicity_model"
        )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute how many words each document contributes when the sources are resampled to target weights.

    Source weights cycle through 3, 1, 2. The budget is 150% of the total word count, and sampling rates are capped at 2.
    """
    doc_sizes = stage(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    rates = mixing.compute_sampling_rates(
        mixing.assign_cyclic_weights(
            mixing.compute_source_sizes(doc_sizes, F.col("size"))
        )
    )
    sampling_plan = mixing.with_copy_counts(doc_sizes, rates, seed).withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return sampling_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), max_distance=max_distance
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document to a shard by id, and also report its assignment with ``shards + 1`` shards."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(records, shards).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", shards + 1)
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def secret_findings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scan each document for credentials and report them as ``kind:start:end`` spans.

    Scan state is stored in ``<output>/secret_ledger``. Rerun with the same ``output`` to scan incrementally.
    """
    findings = scan_secrets(
        read_table(spark, data_dir, "documents"),
        f"{resolve_output_dir(spark, output)}/secret_ledger",
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return findings.select(
        "doc_id",
        *[
            F.size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )
