"""Tokenize text and store the token ids in Huffman-coded files.

In a DataFrame, a document's ``ids`` column is binary: little-endian uint32 values, readable with ``numpy.frombuffer``.

A token directory contains two Parquet tables, so Spark's commit protocol protects it against failed and retried tasks:

``code``
    ``id``, its code length in ``bits``, and ``block_tokens``. The lengths alone define the canonical Huffman code.
``documents``
    ``doc_id`` (sorted within and across files), ``start`` (the token count of all preceding documents), ``n_tokens``,
    ``checkpoints`` (the bit offset of each block) and the encoded ``payload``.
"""

import math
import os
from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from loamflow.llm.frames import create_literal_df, uniform
from loamflow.llm.huffman import HuffmanCode, compute_code_lengths
from loamflow.llm.texts import (
    to_binary_array,
    flatten_binary_array,
    map_slices,
    slice_batches,
    split_words,
    lengths_to_offsets,
    text_or_empty,
)
from loamflow.sources.folders import publishing, staged

MAX_CODE_BITS = 18
BLOCK_TOKENS = 256
TOKENS_PER_FILE = 128_000_000
MAX_FILES = 1 << 18
_TOKEN_ID_DTYPE = np.dtype("<u4")
_MIN_TOKENS_PER_FILE = 250_000
_SAMPLE_PER_FILE = 16
_TEXT_SLICE_BYTES = 5 << 20
_MAX_CACHE_BYTES = 28 << 20
_PIECES_PER_CALL = 256
_PLAIN_WORD = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:;=?]*)$"


class TokenizerFastPath(NamedTuple):
    """Fast-path rules for a tokenizer that discards whitespace and encodes each word independently.

    ``pieces`` splits every word in an array into the same number of independently encoded, possibly empty, pieces.
    Pieces matching the ``plain`` regex skip normalization and pre-tokenization: they are converted by ``spell`` and
    passed directly to the tokenizer's model.
    """

    pieces: Callable[[pa.Array], list[pa.Array]] = lambda words: [words]
    plain: str = "^$"
    spell: Callable[[list[str]], list[str]] = list


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
    return [pc.coalesce(pc.utf8_lower(letters), words), punctuation.fill_null("")]


def _to_byte_level_alphabet(pieces: list[str]) -> list[str]:
    normalize = normalizers.ByteLevel().normalize_str
    return [piece if piece.isascii() else normalize(piece) for piece in pieces]


# Fast path for a byte-level tokenizer that also lowercases and splits trailing punctuation from runs of letters.
LOWERCASE_FAST_PATH = TokenizerFastPath(
    _split_trailing_punctuation, "^[a-zß-öø-ÿ]+$", _to_byte_level_alphabet
)


class _Encoder:
    """Tokenizes the batch slices of one task.

    Workers reuse their copy of a broadcast value across tasks, so the tokenizer and the piece cache are stored in it.
    """

    def __init__(
        self,
        broadcast_state: Broadcast,
        end_id: int,
        fast_path: TokenizerFastPath | None,
    ):
        self._shared = broadcast_state
        self._shortcut = fast_path
        self._end = np.array([end_id], _TOKEN_ID_DTYPE).tobytes()

    @property
    def _tokenizer(self) -> Tokenizer:
        state = self._shared.value
        if "tokenizer" not in state:
            # Spark allocates one core per task, so stop the library from starting a thread for every core on the host.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
            state["tokenizer"].no_truncation()
            state["tokenizer"].no_padding()
        return state["tokenizer"]

    def _by_tokenizer(self, pieces: pa.Array) -> pa.Array:
        ids, lengths = [], []
        for chunk in batched(pieces.to_numpy(zero_copy_only=False), _PIECES_PER_CALL):
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(encoding.word_ids, minlength=len(chunk)).tolist()
        return to_binary_array(
            np.array(ids, _TOKEN_ID_DTYPE),
            lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize,
        )

    def _by_model(self, pieces: pa.Array) -> pa.Array:
        ids = []
        offsets = [0]
        model_inputs = self._shortcut.spell(
            pieces.to_numpy(zero_copy_only=False).tolist()
        )
        for tokens in map(self._tokenizer.model.tokenize, model_inputs):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return to_binary_array(
            np.array(ids, _TOKEN_ID_DTYPE), np.array(offsets) * _TOKEN_ID_DTYPE.itemsize
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, caching the first ones seen, which tend to be the most frequent."""
        state = self._shared.value
        cache = state["known"]
        positions = pc.index_in(cache["piece"], pieces)
        hits = positions.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(pieces)) == 0)
        is_plain = np.asarray(
            pc.match_substring_regex(pieces.take(misses), self._shortcut.plain)
        )
        plain_idx = misses[is_plain]
        other_idx = misses[~is_plain]
        ids = pa.concat_arrays(
            [
                self._by_model(pieces.take(plain_idx)),
                self._by_tokenizer(pieces.take(other_idx)),
            ]
        )
        new_entries = pa.record_batch(
            {"piece": pieces.take(np.r_[plain_idx, other_idx]), "ids": ids}
        )
        if cache.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES:
            state["known"] = pa.concat_batches([cache, new_entries])
        return pa.concat_arrays([cache["ids"].filter(positions.is_valid()), ids]).take(
            np.argsort(np.r_[hits, plain_idx, other_idx])
        )

    def __call__(self, batch: pa.RecordBatch) -> list[pa.Array]:
        if not self._shortcut:
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            return [
                pa.array(
                    [
                        np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes() + self._end
                        for encoding in encodings
                    ]
                )
            ]
        row_idx, word_idx, vocabulary = split_words(batch["text"])
        pieces = self._shortcut.pieces(vocabulary)
        dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        piece_ids = [
            ids.slice(i * len(vocabulary), len(vocabulary)) for i in range(len(pieces))
        ]
        ids_by_word = pa.concat_arrays(
            [pc.binary_join_element_wise(*piece_ids, b""), pa.array([self._end])]
        )
        n_words = np.bincount(row_idx, minlength=len(batch))
        encoded_words = ids_by_word.take(
            np.insert(word_idx, np.cumsum(n_words), len(vocabulary))
        )
        return [
            pc.binary_join(
                pa.LargeListArray.from_arrays(
                    lengths_to_offsets(n_words + 1), encoded_words
                ),
                b"",
            )
        ]


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    fast_path: TokenizerFastPath | None = None,
) -> DataFrame:
    """Return one row per input row with its ``doc_id`` and the token ``ids`` of its full text, ending in ``end_id``.

    ``tokenizer_file`` is the driver-local path of a ``tokenizers`` definition; no special tokens are added. Given a
    ``fast_path`` that is valid for this tokenizer, each worker encodes distinct word pieces once instead of encoding
    full texts, which produces the same ids several times faster.

    Null or empty text yields only ``end_id``, and text is never truncated. Null and duplicate ``doc_id`` values are
    preserved. Empty input returns no rows. Other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    cache = pa.record_batch({"piece": [""], "ids": [b""]})
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition, "known": cache}
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    return map_slices(
        texts,
        "text",
        _Encoder(broadcast_state, end_id, fast_path),
        "ids binary",
        slice_bytes=_TEXT_SLICE_BYTES,
    )


def _flatten_token_ids(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(flatten_binary_array(batch["ids"])[0], _TOKEN_ID_DTYPE)


def count_token_ids(tokens: DataFrame) -> DataFrame:
    """Return each token ``id`` that occurs and its count ``n`` across all documents, pre-aggregating within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in slice_batches(batches, "ids"):
            prev_counts = counts
            counts = np.bincount(_flatten_token_ids(batch), minlength=len(counts))
            counts[: len(prev_counts)] += prev_counts
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    return (
        tokens.select("ids")
        .mapInArrow(count_partition, "id bigint, n bigint")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )


def _compute_file_bounds(
    tokens: DataFrame, total_tokens: int, tokens_per_file: int
) -> np.ndarray:
    """Compute the ``doc_id`` range boundaries between files from a length-weighted sample of documents."""
    n_partitions = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_files = min(
        max(
            math.ceil(total_tokens / tokens_per_file),
            min(n_partitions, total_tokens // _MIN_TOKENS_PER_FILE),
            1,
        ),
        MAX_FILES,
    )
    sample = tokens.filter(
        uniform("doc_id") * total_tokens
        < F.col("n_tokens") * (n_files * _SAMPLE_PER_FILE)
    )
    doc_ids = np.sort(
        sample.select("doc_id").dropna().distinct().toArrow()["doc_id"].to_numpy()
    )
    return (
        np.unique(doc_ids[np.arange(1, n_files) * len(doc_ids) // n_files])
        if len(doc_ids)
        else doc_ids
    )


def _assign_file_index(doc_ids: pa.Array, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        bounds, doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy(), "right"
    ).astype(np.int32)


def _compute_file_offsets(tokens: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Return each ``file`` with ``file_start``, the token count of all preceding files (at most ``MAX_FILES`` rows)."""

    def assign_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "file": _assign_file_index(batch["doc_id"], bounds),
                    "n": batch["n_tokens"],
                }
            )

    assigned_df = tokens.select("doc_id", "n_tokens").mapInArrow(
        assign_files, "file int, n bigint"
    )
    file_sizes = (
        assigned_df.groupBy("file").agg(F.sum("n").alias("n")).toArrow().sort_by("file")
    )
    file_offsets = zip(
        file_sizes["file"].to_pylist(),
        lengths_to_offsets(file_sizes["n"].to_numpy())[:-1].tolist(),
        strict=True,
    )
    return create_literal_df(
        tokens.sparkSession, list(file_offsets), "file int, file_start bigint"
    )


def _encode_and_sort(
    tokens: DataFrame, code: HuffmanCode, bounds: np.ndarray
) -> DataFrame:
    """Huffman-encode the documents and sort them into files. Encoding first keeps the single shuffle small."""

    def encode(batch: pa.RecordBatch) -> list:
        return [
            _assign_file_index(batch["doc_id"], bounds),
            *code.encode(_flatten_token_ids(batch), batch["n_tokens"].to_numpy()),
        ]

    file_window = Window.partitionBy("file").orderBy(
        F.col("doc_id").asc_nulls_last(), "payload"
    )
    running_total = F.sum("n_tokens").over(
        file_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        map_slices(
            tokens, "ids", encode, "file int, checkpoints array<bigint>, payload binary"
        )
        .repartitionById(len(bounds) + 1, "file")
        .withColumn("start", running_total - F.col("n_tokens"))
        .join(F.broadcast(_compute_file_offsets(tokens, bounds)), "file")
        .select(
            "doc_id",
            (F.col("file_start") + F.col("start")).alias("start"),
            "n_tokens",
            "checkpoints",
            "payload",
        )
    )


def write_token_files(
    tokens: DataFrame,
    path: str,
    max_bits: int = MAX_CODE_BITS,
    block_tokens: int = BLOCK_TOKENS,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Write ``doc_id`` and ``ids`` to a token directory, using a Huffman code built from the global token counts.

    All rows are stored, including duplicates. Rows with the same ``doc_id`` are adjacent in one file, ordered by
    payload, and rows with a null ``doc_id`` come last. Null ``ids`` are treated as empty. Empty input produces a
    directory that reads back as empty.
    """
    if block_tokens < 1 or tokens_per_file < 1:
        raise ValueError("block_tokens and tokens_per_file must be positive")
    spark = tokens.sparkSession
    ids = F.coalesce("ids", F.lit(b""))
    n_tokens = (F.length(ids) / _TOKEN_ID_DTYPE.itemsize).cast("bigint")
    sized_df = tokens.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        n_tokens.alias("n_tokens"),
        ids.alias("ids"),
    )
    with staged(sized_df, compression="zstd") as tokens, publishing(
        spark, path
    ) as tmp_path:
        ids, counts = (
            column.to_numpy()
            for column in count_token_ids(tokens).toArrow().sort_by("id").columns
        )
        code = HuffmanCode(ids, compute_code_lengths(counts, max_bits), block_tokens)
        code_rows = [
            (*pair, block_tokens)
            for pair in zip(code.ids.tolist(), code.bits.tolist(), strict=True)
        ]
        create_literal_df(
            spark, code_rows, "id bigint, bits int, block_tokens int"
        ).coalesce(1).write.parquet(f"{tmp_path}/code")
        encoded_df = _encode_and_sort(
            tokens,
            code,
            _compute_file_bounds(tokens, int(counts.sum()), tokens_per_file),
        )
        encoded_df.write.parquet(f"{tmp_path}/documents")


def _read_huffman_code(spark: SparkSession, path: str) -> HuffmanCode:
    code_table = spark.read.parquet(f"{path}/code").toArrow()
    block_tokens = max(code_table["block_tokens"].to_pylist(), default=BLOCK_TOKENS)
    return HuffmanCode(
        code_table["id"].to_numpy(), code_table["bits"].to_numpy(), block_tokens
    )


def _decode_documents(documents: DataFrame, code: HuffmanCode) -> DataFrame:
    def decode(batch: pa.RecordBatch) -> list[pa.Array]:
        n_tokens = batch["n_tokens"].to_numpy()
        ids = code.decode(batch["checkpoints"], batch["payload"], n_tokens)
        return [
            to_binary_array(
                ids, lengths_to_offsets(n_tokens) * _TOKEN_ID_DTYPE.itemsize
            )
        ]

    return map_slices(documents, "payload", decode, "ids binary", drop=["checkpoints"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token directory into ``doc_id``, ``start``, ``n_tokens`` and ``ids``."""
    return _decode_documents(
        spark.read.parquet(f"{path}/documents"), _read_huffman_code(spark, path)
    )


def read_token_range(
    spark: SparkSession, path: str, range_start: int, range_end: int
) -> DataFrame:
    """Like ``read_token_files``, but for corpus offsets ``[range_start, range_end)``, e.g. to resume a training run.

    Documents are trimmed to the range, and only the blocks that overlap it are decoded.
    """
    code = _read_huffman_code(spark, path)
    block_size = code.block_tokens
    start = F.col("start")
    n_tokens = F.col("n_tokens")
    low = F.greatest(range_start - start, F.lit(0))
    high = F.least(range_end - start, n_tokens)
    start_block = F.col("block")
    end_block = F.col("beyond")
    start_byte = F.col("skipped")
    end_byte = F.coalesce(
        F.shiftright(F.get("checkpoints", end_block) + 7, 3), F.length("payload")
    )
    blocks_df = (
        spark.read.parquet(f"{path}/documents")
        .filter((start < range_end) & (low < high))
        .withColumns(
            {
                "block": F.floor(low / block_size).cast("int"),
                "beyond": F.ceil(high / block_size).cast("int"),
            }
        )
        .withColumn("skipped", F.shiftright(F.get("checkpoints", start_block), 3))
        .withColumn(
            "payload", F.substring("payload", start_byte + 1, end_byte - start_byte)
        )
        .withColumn(
            "checkpoints",
            F.slice("checkpoints", start_block + 1, end_block - start_block),
        )
        .withColumn(
            "checkpoints",
            F.transform("checkpoints", lambda bit_offset: bit_offset - 8 * start_byte),
        )
        .withColumns(
            {
                "start": start + start_block * block_size,
                "n_tokens": F.least(end_block * block_size, n_tokens)
                - start_block * block_size,
            }
        )
        .drop(start_block, end_block, start_byte)
    )
    ids = F.substring(
        "ids",
        low * _TOKEN_ID_DTYPE.itemsize + 1,
        (high - low) * _TOKEN_ID_DTYPE.itemsize,
    )
    return _decode_documents(blocks_df, code).withColumns(
        {"start": start + low, "n_tokens": high - low, "ids": ids}
    )
