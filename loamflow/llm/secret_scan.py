"""Incremental secret scanning across all file versions, with results cached in a ledger.

Each text is a blob identified by its SHA-256. The ledger records which rule versions have scanned each blob, along with
their findings. A run scans only the (blob, rule version) pairs missing from the ledger, using one copy of each blob,
and joins the findings back to every row with that blob. Duplicates and unchanged history therefore cost only a hash,
and changing a rule reruns only that rule.

Each run appends a directory of self-contained rows. An interrupted or concurrent run can leave missing or duplicate
rows, but neither affects results. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.llm.frames import prefiltered_join, left_join_lookup
from loamflow.llm.texts import map_slices, text_or_empty
from loamflow.sources.folders import FileSystem, stage, staged

_FINDINGS_SCHEMA = (
    "findings array<struct<rule_version: string, start: bigint, end: bigint>>"
)
LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one ``kind`` of secret.

    Reports the leftmost, non-overlapping matches whose capture ``group`` has at least ``min_length`` characters. The
    reported span covers that group, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield each secret's ``(start, end)`` as zero-based code point offsets, with ``end`` exclusive."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_PEM_BEGIN = r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----"
# Stop at the next BEGIN marker so that matching stays linear on texts with many of them.
_PEM_THROUGH_END = r"(?:[^-]++|(?!-----BEGIN |-----END \1-----)-)*+-----END \1-----"
# A key with no END marker extends through its header and base64 lines. Line breaks may be escaped.
_PEM_TRUNCATED = r"(?:(?:[ \t]*+(?:[\r\n]|\\[rn]))++[ \t]*+(?:[\w-]++: [^\r\n\\]*+|[A-Za-z0-9+/=]++))*+"

BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT, 2, 8, whole_match=True),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("pem", f"{_PEM_BEGIN}(?:{_PEM_THROUGH_END}|{_PEM_TRUNCATED})"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url", r"://[^\s/:@]++:([^\s/@]++)@", 1, 6),
)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the current ledger, or return an empty DataFrame if it does not exist yet."""
    if FileSystem(spark, path).exists(path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(path, recursiveFileLookup=True)
    return spark.createDataFrame([], LEDGER_SCHEMA).limit(0)


def _find_pending_blobs(
    blob_locations: DataFrame, ledger: DataFrame, rule_versions: list[str]
) -> DataFrame:
    """For each blob with pending rules, return the key of the ``copy`` to scan and those rules' indices as ``due``."""
    scanned_versions = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    missing_versions = F.array_except(
        F.lit(rule_versions), F.coalesce("seen", F.array())
    )
    pending_indices = F.transform(
        missing_versions,
        lambda version: (F.array_position(F.lit(rule_versions), version) - 1).cast(
            "smallint"
        ),
    )
    blobs = (
        blob_locations.groupBy("blob")
        .agg(F.min(F.xxhash64("place")).alias("place"))
        .join(scanned_versions, "blob", "left")
    )
    return blobs.select(
        F.xxhash64("blob", "place").alias("copy"), pending_indices.alias("due")
    ).filter(F.size("due") > 0)


def _scan(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each ``text`` with the rules indexed by ``due`` and return a ledger row for its ``blob``."""
    rule_versions = [rule.version for rule in rules]

    def scan_batch(batch: pa.RecordBatch) -> list[list]:
        pending_by_row = batch["due"].to_pylist()
        findings = [
            [
                (rule_versions[index], *span)
                for index in rule_indices
                for span in rules[index].spans(text)
            ]
            for text, rule_indices in zip(
                batch["text"].to_pylist(), pending_by_row, strict=True
            )
        ]
        return [
            [
                [rule_versions[index] for index in rule_indices]
                for rule_indices in pending_by_row
            ],
            findings,
        ]

    utf8_texts = texts.select("blob", "due", F.make_valid_utf8("text").alias("text"))
    return map_slices(
        utf8_texts,
        "text",
        scan_batch,
        f"rule_versions array<string>, {_FINDINGS_SCHEMA}",
        drop=["due"],
    )


def _spans_by_blob(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's findings for the current versions of ``rules``, omitting blobs with none."""
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    ).cast("int")
    kinds = F.lit([rule.kind for rule in rules])

    def resolve_kind(span: Column) -> Column:
        return F.struct(
            F.element_at(kinds, span["rule"]).alias("kind"),
            *[span[field].alias(field) for field in ("start", "end")],
        )

    findings = (
        ledger.select("blob", F.inline("findings"))
        .withColumn("rule", rule_position)
        .filter(F.col("rule") > 0)
    )
    sorted_spans = F.array_sort(F.collect_set(F.struct("start", "rule", "end")))
    return findings.groupBy("blob").agg(
        F.transform(sorted_spans, resolve_kind).alias("spans")
    )


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = RULES,
    place: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger at ``ledger_path`` and return the ``place`` columns, ``blob`` and ``spans`` for every row.

    ``file_versions`` has a ``text`` column and the ``place`` columns that identify its location, such as a path and a
    revision. Each entry in ``spans`` has a ``kind`` and ``start`` and ``end`` code point offsets. Entries are sorted by
    start, then by rule order. Spans from different rules may overlap.

    Null text is treated as empty and has no spans. Texts are never truncated. Rows with null or duplicate locations
    are each reported as usual. Empty input returns no rows. Other columns are ignored.
    """
    rule_versions = [rule.version for rule in rules]
    if not rule_versions or len(set(rule_versions)) < len(rule_versions):
        raise ValueError("give at least one rule, and each only once")
    spark = file_versions.sparkSession
    blob_hash = F.unhex(F.sha2(text_or_empty(), 256))
    texts = file_versions.select(
        F.struct(*place).alias("place"),
        blob_hash.alias("blob"),
        text_or_empty().alias("text"),
    )
    blob_locations = stage(texts.drop("text"))

    with staged(
        _find_pending_blobs(
            blob_locations, read_ledger(spark, ledger_path), rule_versions
        )
    ) as pending_blobs:
        if not pending_blobs.isEmpty():
            # A hash collision on this join key is harmless: it only causes a redundant scan of a blob.
            keyed_texts = texts.withColumn(
                "copy", F.xxhash64("blob", F.xxhash64("place"))
            )
            _scan(
                prefiltered_join(keyed_texts, pending_blobs, "copy"), rules
            ).write.parquet(f"{ledger_path}/run-{uuid4().hex}")

    results = left_join_lookup(
        blob_locations,
        stage(_spans_by_blob(read_ledger(spark, ledger_path), rules)),
        ["blob"],
        "place",
    )
    return results.select(
        "place.*",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
