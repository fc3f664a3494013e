"""Naive reference implementations of the operators, for a single text or a small corpus."""

import os
import re
import string
import zlib
from collections import Counter
from functools import cache

import numpy as np
import xxhash
from tokenizers import Tokenizer

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def fingerprint(text: str | None) -> int:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_MAP))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def hamming_groups(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component of near-duplicates."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    labels = np.full(len(values), -1)
    for root in range(len(values)):
        frontier = [root] if labels[root] < 0 else []
        while frontier:
            neighbors = np.flatnonzero(
                (np.bitwise_count(values ^ values[frontier.pop()]) <= max_distance)
                & (labels < 0)
            )
            labels[neighbors] = root
            frontier.extend(neighbors)
    return labels.tolist()


def benchmark_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def find_overlaps(
    texts: list[str | None], items: list[tuple]
) -> list[tuple[int, int, list[str]]]:
    """Return the word count, matched word count and matching benchmark item IDs for each text."""
    ngram_index = {}
    for item_id, text in items:
        tokens = benchmark_words(text)
        for start in range(max(len(tokens) - 9, min(len(tokens), 1))):
            ngram_index.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for tokens in map(benchmark_words, texts):
        matched_positions, item_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[start : start + size])) in ngram_index:
                    matched_positions.update(range(start, start + size))
                    item_ids |= ngram_index[ngram]
        results.append(
            (len(tokens), len(matched_positions), sorted(map(str, item_ids - {None})))
        )
    return results


def compute_mix_targets(
    sizes: dict, budget_share: float = 1.5, max_rate: float = 2.0
) -> dict:
    """Return the target word count for each source, assigning the weights 3, 1, 2 cyclically."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        per_weight = (budget_share * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * per_weight > max_rate * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = max_rate * sizes[source]
            del weights[source]
    return targets


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_token_bytes(
    text: str | None, name: str = "word_bpe_49k.json", eos_id: int = 1
) -> bytes:
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id],
        "<u4",
    ).tobytes()


def build_token_index(rows: list[tuple]) -> list[tuple]:
    """Return (ID, token offset, token count, checksum) for each (ID, text) row, ordered by ID."""
    index, offset = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        token_bytes = encode_token_bytes(text)
        index.append((doc_id, offset, len(token_bytes) // 4, zlib.crc32(token_bytes)))
        offset += len(token_bytes) // 4
    return index


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return the spans of credential assignments, access keys and long hexadecimal strings."""
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text.translate(_ASCII_LOWERCASE_MAP))
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard
