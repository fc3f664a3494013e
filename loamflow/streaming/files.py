"""Streaming ingestion of downloaded files, where the latest copy of a file supersedes earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.sources.raw_files import FILE_KEYS, decode_files
from loamflow.sources.store import AppendTable, UpsertTable
from loamflow.streaming.job import StreamingJob

_FILE_SCHEMA = {
    "site_id": "bigint",
    "kind": "string",
    "file_name": "string",
    "file_id": "bigint",
}
_SIZE_FIELDS = {"n_bytes": "bigint", "n_lines": "bigint"}
_MANIFEST_SCHEMA = {
    **_FILE_SCHEMA,
    "n_copies": "bigint",
    "n_versions": "bigint",
    **_SIZE_FIELDS,
}
_LINES_SCHEMA = {
    **_FILE_SCHEMA,
    "header": "array<string>",
    "line_no": "bigint",
    "line": "string",
}


class StreamingFileIngest(StreamingJob):
    """Maintains a manifest of received files, plus one row per data line of each file's latest copy.

    Versions are identified by SHA-256, so counting them shuffles only digests rather than file contents.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            output_dir,
            UpsertTable(spark, f"{output_dir}/ledger", _MANIFEST_SCHEMA, FILE_KEYS),
        )
        self.copies = AppendTable(
            spark,
            f"{output_dir}/copies",
            {**_FILE_SCHEMA, **_SIZE_FIELDS, "digest": "string"},
        )
        self._lines = AppendTable(spark, f"{output_dir}/lines", _LINES_SCHEMA)

    def lines(self) -> DataFrame:
        """Return the data lines of the latest copy of each file in the manifest, with the file's ``header`` fields."""
        return self._lines.read().join(
            self.read().select("file_id"), "file_id", "left_semi"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        hashed_df = batch_df.withColumns(
            {
                "digest": F.sha2("file_bytes", 256),
                "n_bytes": F.octet_length("file_bytes").cast("bigint"),
            }
        )
        decoded_df = decode_files(hashed_df)
        self.copies.write(
            batch_id, decoded_df.withColumn("n_lines", F.size("lines").cast("bigint"))
        )

        manifest_df = (
            self.copies.read()
            .join(batch_df.select(*FILE_KEYS).distinct(), list(FILE_KEYS))
            .groupBy(*FILE_KEYS)
            .agg(
                F.max("file_id").alias("file_id"),
                F.count("*").alias("n_copies"),
                F.count_distinct("digest").alias("n_versions"),
                *[F.max_by(column, "file_id").alias(column) for column in _SIZE_FIELDS],
            )
        )
        latest_files_df = decode_files(
            batch_df.join(manifest_df.select("file_id"), "file_id", "left_semi")
        )
        lines_df = latest_files_df.select(
            "*", F.posexplode("lines").alias("index", "line")
        )
        self._lines.write(
            batch_id, lines_df.withColumn("line_no", F.col("index").cast("bigint") + 1)
        )
        self.table.write(batch_id, manifest_df)
