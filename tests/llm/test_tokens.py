"""Tests for Huffman code optimality against exhaustive search, and for lossless token file round trips."""

import os
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loamflow.llm import jobs, tokens
from loamflow.llm.frames import create_literal_df
from loamflow.llm.huffman import HuffmanCode, compute_code_lengths
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_colliding_columns,
)


def fitted(ids: np.ndarray, max_bits: int, block_tokens: int) -> HuffmanCode:
    unique_ids, counts = np.unique(ids, return_counts=True)
    return HuffmanCode(unique_ids, compute_code_lengths(counts, max_bits), block_tokens)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    valid_lengths = [
        bits
        for bits in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in bits) <= 1
    ]
    assert tuple(lengths) in valid_lengths
    assert lengths @ counts == (np.array(valid_lengths) @ counts).min()


def test_max_bits_caps_code_lengths_and_raises_if_too_small():
    assert compute_code_lengths(2 ** np.arange(40), 8).max() == 8
    with pytest.raises(ValueError, match="cannot be coded"):
        compute_code_lengths(np.ones(9, int), 3)


def test_canonical_codes_are_ordered_by_length_then_id():
    # Expected code for each token ID: 9 -> 0, 2 -> 10, 5 -> 110, 7 -> 111.
    code = HuffmanCode(np.array([7, 5, 2, 9]), np.array([3, 3, 2, 1]), block_tokens=2)
    checkpoints, payloads = code.encode(
        np.array([5, 9, 7, 2, 2, 7]), np.array([5, 0, 1])
    )
    assert payloads.to_pylist() == [
        bytes([0b110_0_111_1, 0b0_10_00000]),
        b"",
        bytes([0b111_00000]),
    ]
    assert checkpoints.to_pylist() == [[0, 4, 9], [], [0]]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.integers(0, 70_000) | st.integers(0, 3), max_size=60),
        min_size=1,
        max_size=6,
    ),
    st.integers(1, 9),
)
def test_arbitrary_documents_round_trip(docs, block_tokens):
    ids = np.array(sum(docs, []), np.uint32)
    n_tokens = np.array(list(map(len, docs)))
    code = fitted(ids, 12, block_tokens)
    assert code.decode(*code.encode(ids, n_tokens), n_tokens).tolist() == ids.tolist()


def test_max_length_codes_round_trip_at_every_bit_offset():
    code = HuffmanCode(
        np.arange(26), compute_code_lengths(2 ** np.arange(26), 25), block_tokens=50
    )
    ids = np.random.default_rng(5).integers(26, size=5000)
    n_tokens = np.array([5000])
    assert code.bits.max() == 25
    assert code.decode(*code.encode(ids, n_tokens), n_tokens).tolist() == ids.tolist()


def test_decode_raises_on_truncated_payload():
    ids = np.random.default_rng(6).zipf(2, 1000).clip(max=500)
    n_tokens = np.array([1000])
    code = fitted(ids, 12, 64)
    checkpoints, payloads = code.encode(ids, n_tokens)
    with pytest.raises(ValueError, match="damaged"):
        code.decode(checkpoints, pa.array([payloads[0].as_py()[:-3]]), n_tokens)


@settings(deadline=None, max_examples=2000)
@given(
    st.text("aSlLtJI\u030c\u0307Éßÿ×Þ'.,!?<|>7\u0301Σİ", max_size=8)
    | st.text(st.characters(min_codepoint=33, max_codepoint=255))
)
def test_splitting_word_into_pieces_preserves_token_ids(word):
    pieces = [
        piece[0].as_py()
        for piece in tokens.LOWERCASE_FAST_PATH.pieces(pa.array([word]))
    ]
    encoded_pieces = b"".join(
        brute_force.encode_token_bytes(piece)[:-4] for piece in pieces
    )
    assert encoded_pieces == brute_force.encode_token_bytes(word)[:-4]


@settings(deadline=None, max_examples=500)
@given(st.from_regex(tokens.LOWERCASE_FAST_PATH.plain, fullmatch=True))
def test_bpe_model_matches_full_tokenizer_on_plain_pieces(piece):
    tokenizer = brute_force.tokenizer("word_bpe_49k.json")
    model_ids = [
        token.id
        for token in tokenizer.model.tokenize(
            *tokens.LOWERCASE_FAST_PATH.spell([piece])
        )
    ]
    assert model_ids == tokenizer.encode(piece, add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "shortcut"),
    [
        ("word_bpe_49k.json", tokens.LOWERCASE_FAST_PATH),
        ("word_bpe_49k.json", tokens.TokenizerFastPath()),
        ("byte_bpe_50k.json", None),
    ],
)
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, name, shortcut):
    rows = [
        (n * 37 % 101, generate_text(n, 5 * n)) for n in range(101)
    ] + make_edge_case_rows()
    rows += [
        (500, "It's<|endoftext|>2024: <|ENDOFTEXT|> J\u030c don't  \u0301mark ΑΣ Σ. ﬁn")
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    encoded_df = tokens.tokenize(
        docs_df, f"{os.environ['TOKENIZER_DIR']}/{name}", 1, shortcut
    )
    tokens.write_token_files(
        encoded_df,
        str(tmp_path / "tokens"),
        max_bits=11,
        block_tokens=32,
        tokens_per_file=20_000,
    )

    stored_rows = (
        tokens.read_token_files(spark, str(tmp_path / "tokens"))
        .orderBy("start")
        .collect()
    )
    expected = [(row[0], brute_force.encode_token_bytes(row[1], name)) for row in rows]
    assert to_sorted_tuples(
        (row.doc_id, bytes(row.ids)) for row in stored_rows
    ) == to_sorted_tuples(expected)
    assert [row.start for row in stored_rows] == list(
        accumulate((len(row.ids) // 4 for row in stored_rows[:-1]), initial=0)
    )
    sorted_doc_ids = sorted(row[0] for row in rows if row[0] is not None) + [None, None]
    files = sorted((tmp_path / "tokens" / "documents").glob("*.parquet"))
    assert [row.doc_id for row in stored_rows] == sorted_doc_ids
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == sorted_doc_ids
    assert len(files) > 3


def test_read_token_range_decodes_arbitrary_ranges_from_checkpoints(spark, tmp_path):
    ids = np.random.default_rng(11).zipf(1.3, 1000).clip(max=2**20).astype("<u4")
    rows = [
        (doc_id, token_ids.tobytes())
        for doc_id, token_ids in enumerate(np.split(ids, [160, 160, 161, 900]))
    ]
    tokens_df = create_literal_df(
        spark, [*rows, (9, None)], "doc_id bigint, ids binary"
    )
    tokens.write_token_files(tokens_df, str(tmp_path / "tokens"), block_tokens=16)
    for start, end in [(0, 2000), (37, 38), (150, 905), (32, 64), (500, 500)]:
        actual = (
            tokens.read_token_range(spark, str(tmp_path / "tokens"), start, end)
            .orderBy("start")
            .collect()
        )
        assert b"".join(row.ids for row in actual) == ids[start:end].tobytes()
        assert all(
            row.ids == ids[row.start : row.start + row.n_tokens].tobytes()
            for row in actual
        )


def test_token_index_job_matches_full_text_tokenization(spark, sample_dir, tmp_path):
    expected = brute_force.build_token_index(read_rows(sample_dir, "documents"))
    assert to_sorted_tuples(
        jobs.token_index(spark, sample_dir, str(tmp_path))
    ) == to_sorted_tuples(expected)
    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / "tokens").rglob("*.parquet")
    )
    assert stored_bytes < 1.25 * sum(row[2] for row in expected)
