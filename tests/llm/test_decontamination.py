"""Tests for detecting and removing benchmark contamination."""

from hashlib import sha256

import pytest

from loamflow.llm import decontamination, jobs
from loamflow.llm.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_colliding_columns,
)

# These benchmark items are synthetic test data.
QUESTION = "Which of the 12 moons is the largest one, and how far is it from Earth?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper()),
    (10, QUESTION),
    (3, "Élan vital"),
    (4, "zebra"),
    (None, "an item without an id"),
    (5, None),
    (6, "?!"),
    (7, generate_text(99, 70_000)[-300:]),
]
TEXTS = [
    f"Before. {QUESTION.swapcase()} After.",
    "which_of the-12 MOONS\nis...the largest one; and",
    "Which of the 12 moons is the largest one",
    "Élan VITAL zebra, then élan vital and zebras, and a zebra",
    "This is an item without an id.",
    f"{QUESTION} {QUESTION}",
    "Élan",
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_colliding_columns(
        create_literal_df(spark, items, "item_id bigint, text string")
    )


@pytest.mark.parametrize("hashes_per_scan", [decontamination.HASHES_PER_SCAN, 25])
def test_find_contamination_matches_brute_force(spark, request, hashes_per_scan):
    if hashes_per_scan == 25:
        request.getfixturevalue("nothing_fits")
    rows = [*enumerate(TEXTS), (None, "zebra"), *make_edge_case_rows()]
    docs_df = with_colliding_columns(documents(spark, rows))
    result_df = decontamination.find_contamination(
        docs_df, benchmark(spark), hashes_per_scan=hashes_per_scan
    )
    ids, texts = zip(*{row[:2] for row in rows}, strict=True)
    expected = [
        (doc_id, *overlap, overlap[1] > 0)
        for doc_id, overlap in zip(
            ids, brute_force.find_overlaps(texts, BENCHMARK_ITEMS)
        )
    ]
    result_df = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_removes_contaminated_spans_and_preserves_other_text(spark):
    docs_df = with_colliding_columns(
        documents(
            spark, [(0, TEXTS[0]), (2, TEXTS[2]), (3, f"({TEXTS[3]})"), (4, None)]
        )
    )
    expected = [
        (0, "Before. After."),
        (2, TEXTS[2]),
        (3, "(then élan vital and zebras, and a "),
        (4, None),
    ]
    cleaned_df = decontamination.remove_contaminated_spans(docs_df, benchmark(spark))
    assert to_sorted_tuples(cleaned_df) == to_sorted_tuples(
        (*row, "en", "web", *COLLIDING_COLUMN_NAMES) for row in expected
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "zebras"), (1, "zebras"), (None, "clean"), (2, None)]
    docs_df = with_colliding_columns(
        documents(spark, [*clean_rows, (1, "zebra"), (None, QUESTION)])
    )
    filtered_df = decontamination.drop_contaminated(docs_df, benchmark(spark))
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        (*row, "en", "web", *COLLIDING_COLUMN_NAMES) for row in clean_rows
    )
    assert decontamination.drop_contaminated(docs_df, benchmark(spark, [])).count() == 6


def test_benchmark_overlap_job_matches_brute_force(spark, sample_dir):
    ids, texts, *_ = zip(*read_rows(sample_dir, "documents"), strict=True)
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in zip(
            ids, brute_force.find_overlaps(texts, read_rows(sample_dir, "benchmark"))
        )
    ]
    assert to_sorted_tuples(
        jobs.benchmark_overlap(spark, sample_dir)
    ) == to_sorted_tuples(expected)
    assert any(row[-1] for row in expected)
