"""Text and word tokenization helpers for column expressions and Arrow batches."""

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``slice_bytes`` of ``column``, to bound the size of derived arrays."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // slice_bytes
        )
        for start, length in zip(
            *np.unique(slice_ids, return_index=True, return_counts=True)[1:],
            strict=True
        ):
            yield batch.slice(start, length)


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Sequence],
    result_ddl: str,
    drop: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch slice, replacing a non-null string or binary ``column`` with the arrays it returns.

    ``result_ddl`` is the DDL schema of those arrays.
    """
    passthrough_schema = df.drop(column, *drop).schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, slice_bytes):
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *func(batch)],
                schema=arrow_schema,
            )
        # The Python worker is reused across tasks, and its memory pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace and return each word's text index, each word's vocabulary index, and the vocabulary."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return (
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
        encoded.indices.to_numpy()[non_empty],
        encoded.dictionary,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each value, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at consecutive byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_binary_array(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated values of a binary array and their byte offsets."""
    return b"".join(column.to_pylist()), lengths_to_offsets(
        pc.binary_length(column).to_numpy()
    )
