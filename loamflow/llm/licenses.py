"""License detection by digest of the normalized text, using only built-in Spark functions.

Copies of a license differ in case, punctuation, wrapping, comment markers, list numbers, copyright lines and spelling.
Normalization removes these differences, so a hash join on SHA-256 matches the copies but not texts with modified terms.
Documents and known licenses are normalized with the same expressions.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.llm.frames import row_key
from loamflow.llm.license_catalog import EQUIVALENT_SPELLINGS, known_licenses
from loamflow.llm.texts import text_or_empty
from loamflow.operators.joins import SALTS, fits_broadcast
from loamflow.sources.folders import stage

_LEADING_PUNCTUATION = r"[^\p{L}\p{N}(©\r\n]*+"
_COPYRIGHT_LINE = r"(?:copyright\h*+:?\h*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*+(?:copyright\h|\d{4})).*+"
_RIGHTS_RESERVED = rf"(?:\R{_LEADING_PUNCTUATION}all rights reserved)?"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z])[.)](?=\h++\p{L})"
_IGNORED = (
    f"(?m)^{_LEADING_PUNCTUATION}(?:{_COPYRIGHT_LINE}{_RIGHTS_RESERVED}|{_LIST_NUMBER})"
)
# Runs of anything but letters, digits and line feeds. Single spaces are skipped, as they would be most of the matches.
_PUNCTUATION = r"[^\p{L}\p{N}\n]{2,}+|[^\p{L}\p{N}\n ]"


def _phrase_pattern(phrase: str) -> str:
    return phrase.replace(" ", r"\s+")


def _normalize_spelling(text: Column, spellings: tuple[str, str]) -> Column:
    return F.regexp_replace(
        text, rf"(?<!\S){_phrase_pattern(spellings[0])}(?!\S)", spellings[1]
    )


def _normalize_lines(df: DataFrame, key: Column) -> DataFrame:
    """Normalize each text into a ``lines`` column of lowercase words separated by single spaces."""
    stripped = F.replace(
        F.regexp_replace(F.lower(text_or_empty()), _IGNORED, ""),
        F.lit(" & "),
        F.lit(" and "),
    )
    cleaned = df.select(
        key, F.regexp_replace(stripped, _PUNCTUATION, " ").alias("lines")
    )
    variant_pattern = (
        rf"(?<!\S)(?:{'|'.join(map(_phrase_pattern, EQUIVALENT_SPELLINGS))})(?!\S)"
    )
    lines = F.col("lines")
    normalized = reduce(_normalize_spelling, EQUIVALENT_SPELLINGS.items(), lines)
    return cleaned.withColumn(
        "lines", F.when(lines.rlike(variant_pattern), normalized).otherwise(lines)
    )


def _unwrap_lines() -> Column:
    return F.regexp_replace("lines", r" ?\n[ \n]*+", " ")


def _digest(text: Column) -> Column:
    return F.sha2(F.trim(text), 256)


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog as ``license`` and ``text`` rows, which can be unioned with custom licenses."""
    catalog_json = json.dumps(
        [{"license": name, "text": text} for name, text in known_licenses()]
    )
    rows = F.from_json(
        F.lit(catalog_json), "array<struct<license: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def license_digests(catalog: DataFrame) -> DataFrame:
    """Map each normalized ``text`` in ``catalog`` to a ``digest``, keeping the first ``license`` by name per digest."""
    normalized = _normalize_lines(
        catalog.filter(F.col("license").isNotNull()), F.col("license")
    )
    digests = normalized.groupBy(_digest(_unwrap_lines()).alias("digest")).agg(
        F.min("license").alias("license")
    )
    return stage(digests).filter(F.col("digest") != _digest(F.lit("")))


def _join_license_digests(segments: DataFrame, digests: DataFrame) -> DataFrame:
    """Left-join on ``digest``: broadcast if the digests are small enough, else salt to avoid skew from common lines."""
    if fits_broadcast(digests):
        return segments.join(F.broadcast(digests), "digest", "left")
    replicated = digests.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    ).hint("shuffle_hash")
    return segments.withColumn("salt", F.pmod(F.hash("key"), F.lit(SALTS))).join(
        replicated, ["digest", "salt"], "left"
    )


def match_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each document's ``doc_id``, normalized-text ``digest``, ``license``, ``licenses`` and ``has_license``.

    ``license`` is the license that matches the full text, if any. ``licenses`` is a sorted array that also includes
    whole-line matches, such as notices within longer texts. ``catalog`` has ``license`` and ``text`` columns and
    defaults to the built-in catalog; if two of its texts are equal, the first license by name is used.

    A null text or one without words gets the digest of the empty string and never matches. Texts are not truncated.
    Rows are deduplicated by id (including null) and text. Empty input returns no rows. Other columns are ignored.
    """
    if catalog is None:
        catalog = built_in_licenses(docs.sparkSession)
    # Position 0 is the full text, followed by its individual lines.
    segments = F.posexplode(
        F.concat(F.array(_unwrap_lines()), F.split("lines", "\n"))
    ).alias("unit", "words")
    hashed = _normalize_lines(docs, row_key("text").alias("key")).select(
        "key", segments
    )
    hashed = hashed.select(
        "key",
        (F.col("unit") == 0).alias("entire"),
        _digest(F.col("words")).alias("digest"),
    )
    is_full_text = F.col("entire")
    matched_license = F.col("license")
    return (
        _join_license_digests(hashed, license_digests(catalog))
        .filter(is_full_text | matched_license.isNotNull())
        .groupBy("key")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.max(F.when(is_full_text, matched_license)).alias("license"),
            F.sort_array(F.collect_set(matched_license)).alias("licenses"),
        )
        .select(
            "key.doc_id",
            "digest",
            "license",
            "licenses",
            (F.size("licenses") > 0).alias("has_license"),
        )
    )
