"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import contextlib
import functools
import tempfile
from collections.abc import Iterator

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from chainmill.files import Files, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_spaces: dict[tuple[str, str], Files] = {}


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="chainmill-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


def create_scratch_space(spark: SparkSession) -> Files:
    """Create a scratch space in the shared folder and register it for cleanup on exit."""
    files = Files(spark, get_shared_folder(spark))
    atexit.register(_cleanup_on_exit, files)
    return files


def _get_scratch_space(spark: SparkSession) -> Files:
    key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if key not in _scratch_spaces:
        _scratch_spaces.setdefault(key, create_scratch_space(spark))
    return _scratch_spaces[key]


def _cleanup_on_exit(files: Files) -> None:
    """Delete this run's scratch folders on exit, unless the JVM has already shut down."""
    with contextlib.suppress(Py4JError, OSError):
        files.discard_all()


def new_folder(spark: SparkSession) -> str:
    """Return an unused path in the shared folder."""
    return _get_scratch_space(spark).new_folder("chainmill")


def release(spark: SparkSession) -> None:
    """Delete this run's scratch folders, invalidating any DataFrames that read from them."""
    app_id = spark.sparkContext.applicationId
    for (owner_app_id, _), files in list(_scratch_spaces.items()):
        if owner_app_id == app_id:
            files.discard_all()


class Saved:
    """A DataFrame materialized as Parquet in the shared folder.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so later joins broadcast the data only if it is small.

    If ``flag`` names a boolean column, the rows where it is true are also exposed as ``flagged``,
    with their own size statistics. ``flagged`` is None if no rows match.
    """

    def __init__(self, rows: DataFrame, flag: str | None = None):
        spark = rows.sparkSession
        self._files = _get_scratch_space(spark)
        self._folder = self._files.new_folder("chainmill")
        rows.write.parquet(self._folder, partitionBy=flag)
        self.rows = spark.read.schema(rows.schema).parquet(escape_glob(self._folder))
        self.flagged: DataFrame | None = None
        if flag and self._files.exists(partition_dir := f"{self._folder}/{flag}=true"):
            self.flagged = spark.read.schema(rows.drop(flag).schema).parquet(
                escape_glob(partition_dir)
            )

    def discard(self) -> None:
        self._files.discard(self._folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to avoid recomputing it when a plan uses it several times."""
    return Saved(rows).rows


@contextlib.contextmanager
def saved(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    materialized = Saved(rows)
    try:
        yield materialized.rows
    finally:
        materialized.discard()


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Partitions spill to disk and are recomputed if lost."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
