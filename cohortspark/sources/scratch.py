"""Shared scratch storage for intermediate results that must survive executor loss."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cohortspark.sources.files import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SCOPE: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)
_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where nothing is set, a local session gets a temporary folder. A cluster gets an error,
    because its executors could not see that folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
                )
            checkpoint_dir = _create_temp_folder()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _create_temp_folder() -> str:
    """Create a local temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="cohortspark-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialise(frame: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so downstream steps get size statistics and pruning.

    Inside ``scratch_scope``, the table is deleted when the scope exits.
    """
    scratch = _SCOPE.get() or Scratch(frame.sparkSession)
    return scratch.materialise(frame)


class Scratch:
    """Context manager that tracks intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[tuple[Folder, str]] = []

    def materialise(self, frame: DataFrame) -> DataFrame:
        """Write a DataFrame to a new folder in the checkpoint directory and read it back."""
        root = Folder(self._spark, get_checkpoint_dir(self._spark))
        name = root.new_subfolder("table")
        self._made.append((root, name))
        frame.write.parquet(root.path(name))
        return frame.sparkSession.read.schema(frame.schema).parquet(root.path(name))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        while self._made:
            root, name = self._made.pop()
            root.remove_if_own(name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialised in this block on exit. Write out any results before then."""
    with Scratch(spark) as scratch:
        token = _SCOPE.set(scratch)
        try:
            yield
        finally:
            _SCOPE.reset(token)
