"""Passages of evaluation benchmarks in training documents, found and removed with built-in functions alone.

The hashes of the benchmark's word windows are broadcast as a set, and every window of every document is probed
against it where the document lies. Only the windows that hit go on, to be verified word for word.

Words are runs of ASCII letters, digits and any characters beyond ASCII, and are compared with A to Z lower-cased.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamflow.llm.frames import (
    anti_join_by_key,
    left_join_lookup,
    row_key,
    unique_column_name,
)
from loamflow.llm.texts import lower_ascii, text_or_empty
from loamflow.sources.folders import stage

WINDOW_WORDS = 10
HASHES_PER_SCAN = 8_000_000
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"


def _tokenize_and_hash(texts: DataFrame, name: Column) -> DataFrame:
    """Each text's ``words`` as written, and their ``marks``: hashes that ignore all case, which is the cheaper."""
    split = texts.select(
        name, F.regexp_extract_all(text_or_empty(), F.lit(_WORD), 0).alias("words")
    )
    return split.withColumn(
        "marks", F.transform("words", lambda word: F.xxhash64(F.lower(word)))
    )


def _explode_window_starts(last: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.greatest(last, F.lit(0))))


def _slice_window(column: str) -> Column:
    return F.slice(column, F.col("start") + 1, F.col("width"))


def _window_phrase() -> Column:
    return lower_ascii(F.array_join(_slice_window("words"), " "))


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Each distinct window of the items as a ``phrase``, with its ``hash``, ``width`` and ``item_ids``."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    return (
        _tokenize_and_hash(
            benchmark.filter(text_or_empty().rlike(_WORD)),
            F.col("item_id").cast("string").alias("item_id"),
        )
        .withColumn("width", F.least(F.size("words"), F.lit(window_words)))
        .withColumn("start", _explode_window_starts(F.size("words") - window_words))
        .groupBy(
            _window_phrase().alias("phrase"),
            F.xxhash64(_slice_window("marks")).alias("hash"),
            "width",
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _find_candidate_windows(
    docs: DataFrame, hashes: DataFrame, widths: list[int]
) -> DataFrame:
    """The windows whose hash is in the set, and for every document at least one row, if need be without a phrase."""
    known = F.broadcast(hashes.select(F.col("hash").alias("known")))
    suspect = F.col("known").isNotNull()
    return (
        _tokenize_and_hash(docs, row_key("text").alias("key"))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("start", _explode_window_starts(F.size("words") - F.col("width")))
        .join(known, F.xxhash64(_slice_window("marks")) == F.col("known"), "left")
        .filter(suspect | ((F.col("start") == 0) & (F.col("width") == widths[0])))
        .select(
            "key",
            F.size("words").alias("n_words"),
            "start",
            F.when(suspect, _window_phrase()).alias("phrase"),
        )
    )


def _scan(docs: DataFrame, windows: DataFrame, hashes_per_scan: int) -> DataFrame:
    """Probe for all windows, in as many scans as keep each broadcast to about ``hashes_per_scan`` numbers."""
    n_windows, widths = windows.agg(
        F.count("*"), F.sort_array(F.collect_set("width"))
    ).first()
    scans = max(math.ceil(n_windows / hashes_per_scan), 1)
    shares = [
        windows.filter(F.pmod("hash", F.lit(scans)) == scan).select("hash").distinct()
        for scan in range(scans)
    ]
    return reduce(
        DataFrame.union,
        [
            stage(_find_candidate_windows(docs, share, widths or [1]))
            for share in shares
        ],
    )


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Per ``key``, overlapping and touching hits as ``spans``, and all their ``item_ids``."""
    so_far = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    all_items = F.array_sort(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    ).alias("item_ids")
    return (
        hits.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(so_far))
        .groupBy("key", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "words"
            ),
            all_items,
        )
        .groupBy("key")
        .agg(F.array_sort(F.collect_list("words")).alias("spans"), all_items)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hashes_per_scan: int = HASHES_PER_SCAN,
) -> DataFrame:
    """Per document ``doc_id``, ``key``, ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item, or all of a
    shorter one. ``spans`` are the stretches of words, counted from 0 with the end excluded, that occurrences of
    windows cover, and ``n_hit`` is their length. ``item_ids`` are those of the windows that occur, as sorted strings.

    A null or wordless document is clean, and such an item has no window. An item without an id still hits, but
    is not listed. Texts of any length are scanned whole. Rows equal in id and text are reported once, and repeated
    items count once. No documents give no rows, and no items leave all clean. Other columns are ignored.
    """
    windows = stage(build_benchmark_windows(benchmark, window_words))
    scanned = _scan(docs, windows, hashes_per_scan)
    suspects = scanned.filter(F.col("phrase").isNotNull())
    verified = left_join_lookup(
        suspects, windows.drop("hash"), ["phrase"], "key"
    ).filter(F.col("width").isNotNull())
    hits = verified.select(
        "key", "start", (F.col("start") + F.col("width")).alias("end"), "item_ids"
    ).distinct()
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return (
        scanned.groupBy("key")
        .agg(F.max("n_words").cast("bigint").alias("n_words"))
        .join(_merge_hits(hits), "key", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .select(
            "key.doc_id",
            "*",
            n_hit.alias("n_hit"),
            (F.size("spans") > 0).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows in which ``find_contamination`` finds nothing, repeats included, with all their columns unchanged."""
    found = find_contamination(docs, benchmark, **options)
    return anti_join_by_key(
        docs, row_key("text"), found.filter("contaminated").select("key")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """All rows, with each hit word and the separators after it cut from ``text``.

    Clean and null texts stay as they are. Columns derived from the text, such as a length, are not updated.
    """
    key = unique_column_name(docs, "key")
    spans = unique_column_name(docs, "spans")
    found = (
        find_contamination(docs, benchmark, **options)
        .filter("contaminated")
        .select("key", "spans")
    )
    marked = left_join_lookup(
        docs.withColumn(key, row_key("text")), stage(found.toDF(key, spans)), [key], key
    )

    def is_clean(_: Column, position: Column) -> Column:
        return ~F.exists(
            spans, lambda span: (span["start"] <= position) & (position < span["end"])
        )

    pieces = F.filter(
        F.regexp_extract_all("text", F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0), is_clean
    )
    remainder = F.concat(
        F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0), F.array_join(pieces, "")
    )
    return marked.withColumn(
        "text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(remainder)
    ).drop(key, spans)
