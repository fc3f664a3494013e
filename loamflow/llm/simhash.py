"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamflow.llm.frames import (
    anti_join_by_key,
    left_join_lookup,
    select_one_per_key,
    row_key,
)
from loamflow.llm.texts import map_slices, text_or_empty
from loamflow.llm.vantage import SHARD_SIZE, find_spanning_edges
from loamflow.models.graph import connected_components
from loamflow.sources.folders import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = [words[start:] for start in range(min(shingle_words, len(words)))]
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``key`` and 64-bit SimHash ``fingerprint``.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` consecutive words joined by
    spaces, or all the words of a shorter text. A bit is set if it is set in the XXH64 hashes of more than half of the
    shingles, counting duplicates, so ties give 0. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        )
        return [np.frombuffer(packed, ">i8").astype(np.int64)]

    texts = docs.select(
        row_key("text").alias("key"), text_or_empty().cast("binary").alias("text")
    )
    return map_slices(texts, "text", fingerprint_batch, "fingerprint bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``fingerprint``, ``component_id`` and ``is_first`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component forms a group.
    ``component_id`` is the group's smallest id, and ``is_first`` marks the document with that id. Fingerprints are
    deduplicated before the search, so a large group of exact duplicates costs no more than one document.

    Null and blank texts have fingerprint 0 and are linked like any other. Texts are never truncated. Null ids sort
    last, and a hash breaks ties between different texts with the same id. Duplicate rows get identical results. Empty
    input returns no rows. Other columns are ignored.
    """
    rank = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    ranked = stage(compute_fingerprints(docs, shingle_words)).withColumn("rank", rank)
    distinct_fingerprints = stage(
        ranked.groupBy("fingerprint").agg(
            F.min("rank").alias("rank"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        find_spanning_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, shard_size
        )
    )

    labelled = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    non_singletons = labelled.filter(F.col("component").isNotNull() | (F.col("n") > 1))
    members = stage(
        non_singletons.select(
            "fingerprint",
            "rank",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_ranks = stage(members.groupBy("component").agg(F.min("rank").alias("first")))
    representatives = stage(
        left_join_lookup(members, min_ranks, ["component"], "fingerprint").select(
            "fingerprint", "first"
        )
    )

    first_rank = F.coalesce("first", "rank")
    return left_join_lookup(ranked, representatives, ["fingerprint"], "key").select(
        "key.doc_id",
        "key",
        "fingerprint",
        first_rank["key"]["doc_id"].alias("component_id"),
        (first_rank == F.col("rank")).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row for the first document of each group from ``find_near_duplicate_groups``, with columns unchanged."""
    groups = find_near_duplicate_groups(docs, **options)
    key_counts = groups.groupBy("key", "is_first").count()
    duplicate_keys = stage(key_counts.filter(~F.col("is_first") | (F.col("count") > 1)))
    unique_docs = anti_join_by_key(docs, row_key("text"), duplicate_keys.select("key"))
    repeated_first_keys = duplicate_keys.filter("is_first").select("key")
    return (
        unique_docs
        if repeated_first_keys.isEmpty()
        else unique_docs.union(
            select_one_per_key(docs, row_key("text"), repeated_first_keys)
        )
    )
