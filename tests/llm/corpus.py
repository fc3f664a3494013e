"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.llm.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = "ka lo mi ne su ta ri po da ve ü é".split()
# Column names that the operators use internally, plus two that need quoting.
COLLIDING_COLUMN_NAMES = (
    "key words marks start width rank first count copy unwanted spans rate copies weight size order tie cell before "
    "wanted short terms ids file blob place due lines digest ruling labels n fingerprint kept _key _salt _salts "
    "Known a.b c`d"
).split()


def generate_text(seed: int, n_words: int, syllables: int = 3) -> str:
    """Generate seeded random text with twelve synthetic words per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(syllables - 1, syllables + 1)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "ÉCOLE École İstanbul ΟΔΟΣ.Β \u212a no\u00a0break em\u2003space next\x85line unit\x1fsep nul\x00byte",
    "😀 e\u0301 漢字 𝒳\r\nsame line\r\nsame line\r\n\n \n \nsame line",
    "a " * 40,
    generate_text(99, 70_000),
]


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return document rows covering each edge-case text, nulls in each column, a duplicate row and a duplicate ID."""
    rows = [
        (first_id + index, text, "en", "web")
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (first_id + 100, generate_text(50, 60), "en", "web")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 100, generate_text(51, 60), "en", "web"),
        (None, generate_text(52, 60), "en", "web"),
        (None, generate_text(53, 60), None, None),
        (-(2**63), generate_text(54, 60), None, "web"),
        (2**63 - 1, generate_text(55, 60), "en", None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (ID, text) or (ID, text, language, source) rows."""
    return create_literal_df(
        spark,
        [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows],
        DOCUMENT_SCHEMA,
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``COLLIDING_COLUMN_NAMES``, with that name as its value."""
    return df.select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES])


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows or a DataFrame to tuples, sorted by ``repr`` so that nulls are comparable."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read an input Parquet table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the four corpus tables, empty by default, and return their directory."""
    long_type, string_type = pa.int64(), pa.string()
    schemas = {
        "documents": {
            "doc_id": long_type,
            "text": string_type,
            "lang": string_type,
            "source": string_type,
        },
        "benchmark": {"item_id": long_type, "text": string_type},
        "labels": {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
        "pages": {"page_id": long_type, "url": string_type, "html": string_type},
    }
    for name, schema in schemas.items():
        rows = [dict(zip(schema, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
