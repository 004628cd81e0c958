"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lidwise.folders import Folder, ManagedFolder, escape_glob
from lidwise.settings import overridden

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset, and then uses the system's temporary folder.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        path = Path(tempfile.gettempdir()).as_uri()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, removed when the application or ``scratch_scope`` ends."""
    folder = get_shared_folder(spark).new_child(f"lidwise-{purpose}")
    if (scope := _scoped_folders.get()) is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove this context's scratch folders on exit, so streaming jobs do not accumulate them."""
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def use_high_compression(spark: SparkSession) -> AbstractContextManager:
    """Write Parquet with zstd in this context. The cost is worthwhile for copies of all readings."""
    return overridden(spark, {"spark.sql.parquet.compression.codec": "zstd"})


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage.

    Like a checkpoint, a Parquet table survives executor loss. It also allows downstream column
    pruning and gives Catalyst an accurate size for choosing join strategies. Upstream shuffle files
    are released immediately rather than at the next JVM garbage collection.
    """
    return _write_and_reread(frame, create_scratch_folder(frame.sparkSession, "table"))


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and remove its intermediate scratch tables."""
    path = create_scratch_folder(spark, "table")
    with scratch_scope():
        return _write_and_reread(job(), path)


def _write_and_reread(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        frame.write.mode("append").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_cleanup)
    return spark.read.schema(frame.schema).parquet(escape_glob(path))
