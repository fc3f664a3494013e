"""Canonical, length-limited Huffman coding of token ids, vectorized over batches of documents."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from loamflow.llm.texts import to_binary_array, flatten_binary_array, lengths_to_offsets

# A code plus its offset of up to 7 bits within its first byte must fit in the decoder's 32-bit window.
MAX_CODE_LENGTH = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990)."""
    n_symbols = len(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or n_symbols > 1 << max_bits:
        raise ValueError(
            f"{n_symbols} ids cannot be coded in at most {max_bits} bits; up to {MAX_CODE_LENGTH} are allowed"
        )
    if n_symbols < 2:
        return np.ones(n_symbols, np.int64)
    rarest_first = np.argsort(counts, kind="stable")
    packages = np.zeros(0, np.int64)
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate([counts[rarest_first], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < n_symbols)
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(n_symbols, np.int64)
    n_selected = 2 * n_symbols - 2
    for is_leaf in reversed(levels):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[rarest_first[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass
class HuffmanCode:
    """A canonical Huffman code for ``ids`` with code lengths ``bits``. Codes are assigned by length, then by id.

    Each document is byte-aligned and encoded most significant bit first. A new block starts every ``block_tokens``
    tokens, and its bit offset within the document is stored as a checkpoint. Blocks are independent, so the decoder
    is vectorized across all of them.
    """

    ids: np.ndarray
    bits: np.ndarray
    block_tokens: int

    def __post_init__(self):
        order = np.lexsort((self.ids, self.bits))
        self.ids, self.bits = self.ids[order].astype(np.uint32), self.bits[
            order
        ].astype(np.int64)
        self._width = int(self.bits.max(initial=1))
        self._prefixes = 1 << (self._width - self.bits)

    @cached_property
    def _by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding tables that map each token id to its code, left-aligned in 64 bits, and its code length."""
        table_size = int(self.ids.max(initial=0)) + 1
        codes = np.zeros(table_size, np.uint64)
        code_lengths = np.zeros(table_size, np.uint8)
        codes[self.ids] = lengths_to_offsets(self._prefixes)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        code_lengths[self.ids] = self.bits
        return codes, code_lengths

    @cached_property
    def _by_prefix(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding tables that map each bit string of the longest code length to its first token id and code length."""
        columns = self.ids, self.bits.astype(np.uint8)
        return tuple(
            np.resize(np.repeat(column, self._prefixes), 1 << self._width)
            for column in columns
        )

    def _blocks(
        self, n_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-document block offsets, and each block's document index and first token index."""
        n_blocks = -(-n_tokens // self.block_tokens)
        block_offsets = lengths_to_offsets(n_blocks)
        doc_index = np.repeat(np.arange(len(n_tokens)), n_blocks)
        return (
            block_offsets,
            doc_index,
            lengths_to_offsets(n_tokens)[doc_index]
            + (np.arange(len(doc_index)) - block_offsets[doc_index])
            * self.block_tokens,
        )

    def encode(
        self, ids: np.ndarray, n_tokens: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Encode the concatenated ``ids`` of documents with lengths ``n_tokens`` into checkpoints and payloads."""
        codes, code_lengths = self._by_id
        unpadded_offsets = lengths_to_offsets(code_lengths[ids])
        doc_bit_offsets = unpadded_offsets[lengths_to_offsets(n_tokens)]
        byte_offsets = lengths_to_offsets((np.diff(doc_bit_offsets) + 7) // 8)
        bit_positions = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - doc_bit_offsets[:-1], n_tokens
        )

        # Merge codes that start in the same 32-bit word into 64 bits; the lower half carries over into the next word.
        word_index = bit_positions >> 5
        group_starts = np.flatnonzero(np.diff(word_index, prepend=-1))
        merged = np.bitwise_or.reduceat(
            codes[ids] >> (bit_positions & 31).view(np.uint64), group_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_index[group_starts]] = merged >> 32
        words[word_index[group_starts] + 1] |= merged.astype(np.uint32)

        block_offsets, doc_index, first_token = self._blocks(n_tokens)
        checkpoints = pa.ListArray.from_arrays(
            block_offsets.astype(np.int32),
            unpadded_offsets[first_token] - doc_bit_offsets[doc_index],
        )
        return checkpoints, to_binary_array(
            words.astype(">u4").view(np.uint8), byte_offsets
        )

    def decode(
        self, checkpoints: pa.Array, payloads: pa.Array, n_tokens: np.ndarray
    ) -> np.ndarray:
        """Decode documents into concatenated token ids. Raises ``ValueError`` if a block ends at the wrong offset."""
        id_table, length_table = self._by_prefix
        data, byte_offsets = flatten_binary_array(payloads)
        lookahead = np.ndarray(len(data) + 1, ">u4", data + bytes(4), strides=1).astype(
            np.uint32
        )
        block_offsets, doc_index, first_token = self._blocks(n_tokens)
        start_bits = 8 * byte_offsets[doc_index] + checkpoints.flatten().to_numpy()
        block_lengths = np.diff(first_token, append=n_tokens.sum())

        longest_first = np.argsort(-block_lengths, kind="stable")
        bit_positions = start_bits[longest_first]
        output_offsets = first_token[longest_first]
        ids = np.empty(n_tokens.sum(), "<u4")
        for step, n_finished in enumerate(np.cumsum(np.bincount(block_lengths))[:-1]):
            cursors = bit_positions[: len(bit_positions) - n_finished]
            prefix = lookahead.take(cursors >> 3, mode="clip") >> (
                32 - self._width - (cursors & 7)
            ) & ((1 << self._width) - 1)
            ids[output_offsets[: len(cursors)] + step] = id_table[prefix]
            cursors += length_table[prefix]

        is_last_block = np.arange(len(doc_index)) + 1 == block_offsets[doc_index + 1]
        padding = (
            np.where(
                is_last_block, 8 * byte_offsets[doc_index + 1], np.roll(start_bits, -1)
            )[longest_first]
            - bit_positions
        )
        if np.any((padding < 0) | (padding > 7 * is_last_block[longest_first])):
            raise ValueError(
                "damaged token file: a block does not end at the next checkpoint"
            )
        return ids
