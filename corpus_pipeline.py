"""Pipeline from raw documents to training token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the document schema. Handling of null, empty and duplicate rows is documented on the operator that
each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession

from loamflow.cli import main
from loamflow.llm import decontamination, jobs, mixing, quality, simhash
from loamflow.llm.texts import word_count
from loamflow.sources.folders import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or outliers for their language and source."""
    return quality.filter_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (3-word SimHash, Hamming distance at most 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-gram from a benchmark item, or an entire item shorter than ten words."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source towards its target share of words. Duplicated rows keep their id."""
    source_weights = mixing.assign_cyclic_weights(
        mixing.compute_source_sizes(docs, word_count())
    )
    return mixing.mix(docs, mixing.compute_sampling_rates(source_weights))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row as Huffman-coded token ids, and return the position, length and checksum of each."""
    return jobs.store_tokens(docs, output)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, write ``<output>/tokens`` and return its index.

    Each stage's output is materialized as Parquet in the shared directory and read back, so losing an executor
    only reruns tasks of the current stage.
    """
    *transform_stages, (_, write_output) = STAGES
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, transform in transform_stages:
        docs = stage(transform(spark, docs, sf_dir))
    return stage(
        write_output(spark, docs, sf_dir, output)
        if output
        else write_output(spark, docs, sf_dir)
    )


if __name__ == "__main__":
    main(offered={"run": run})
