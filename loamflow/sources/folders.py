"""Utilities for the cluster's shared file system: scratch directories, staged tables and safe publishing."""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loamflow.parallel import run_concurrently

CHECKPOINT_DIR = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


class FileSystem:
    """Thin wrapper for the Hadoop FileSystem operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def is_local(self) -> bool:
        """Return whether this is a locally mounted file system rather than a distributed store."""
        return self._fs.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file rather than a directory."""
        return self._fs.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        )

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches ``pattern``."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file."""
        self._fs.create(self._path(path), False).close()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def new_scratch(self, parent_dir: str) -> tuple[str, Callable[[], None]]:
        """Create a scratch directory under ``parent_dir`` and return its path and a cleanup callback.

        If the callback is never called, the directory is deleted when the application exits.
        """
        scratch_dir = self._path(f"{parent_dir}/staged-{uuid4().hex}")
        self._fs.mkdirs(scratch_dir)
        self._fs.deleteOnExit(scratch_dir)

        def cleanup() -> None:
            self._fs.cancelDeleteOnExit(scratch_dir)
            self._fs.delete(scratch_dir, True)

        return scratch_dir.toString(), cleanup


@cache
def _create_local_temp_dir() -> str:
    return f"file:{Path(tempfile.mkdtemp(prefix='loamflow-')).resolve()}"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which is trusted to be shared, as a ``file:`` mount may be.

    Only a local session may leave it unset. It then gets a temporary folder, and is itself left as it is.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return _create_local_temp_dir()


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return the job's output directory: ``output`` if given, otherwise a unique path under the shared directory."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_dir(spark)}/output-{uuid4().hex}"
    )


def _stage(
    table: DataFrame, compression: str | None = None
) -> tuple[DataFrame, Callable[[], None]]:
    spark = table.sparkSession
    shared_dir = get_shared_dir(spark)
    scratch_dir, cleanup = FileSystem(spark, shared_dir).new_scratch(shared_dir)
    table.write.parquet(f"{scratch_dir}/rows", compression=compression)
    return spark.read.schema(table.schema).parquet(f"{scratch_dir}/rows"), cleanup


def stage(table: DataFrame) -> DataFrame:
    """Materialize a table in the shared directory and read it back. The files are kept until the application exits.

    Unlike a cache, the staged copy survives executor loss and gives the optimizer accurate size statistics.
    """
    return _stage(table)[0]


@contextmanager
def staged(table: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the files when the ``with`` block exits. Use this in jobs that run repeated batches."""
    staged_df, cleanup = _stage(table, compression)
    try:
        yield staged_df
    finally:
        cleanup()


def stage_concurrently(*tables: DataFrame) -> list[DataFrame]:
    """Stage independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *[partial(stage, table) for table in tables]
    )


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, and rename it to ``path`` once the write succeeds.

    Readers never see a partially written table. Existing output at ``path`` is moved to a sibling
    ``_superseded`` directory, so a rerun replaces earlier output without deleting it.
    """
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    versioned_name = f"{name}-{uuid4().hex}"
    staging_path = f"{parent_dir}{separator}_draft-{versioned_name}"
    yield staging_path
    fs = FileSystem(spark, path)
    if fs.exists(path):
        fs.move(path, f"{parent_dir}{separator}_superseded/{versioned_name}")
    fs.move(staging_path, path)
    log.info("wrote %s", path)
