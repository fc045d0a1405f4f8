"""Shared file system access and materialization of intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="holdfast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory to truncate lineage. Unlike `materialize`, this preserves partitions."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


class FileSystem:
    """Wrapper for Hadoop FileSystem calls that PySpark doesn't expose. Supports any Hadoop URI scheme."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def empty_files(self, folder: str) -> Iterator[tuple[str, int]]:
        """Yield the path and modification time (ms) of each zero-byte file under `folder`, recursively."""
        files = self._fs.listFiles(self._path(folder), True)
        while files.hasNext():
            if (status := files.next()).getLen() == 0:
                yield status.getPath().toString(), status.getModificationTime()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.{unique_suffix()}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}")


class RunOwnedFolder(FileSystem):
    """A uniquely named directory that holds only this run's data. No other directories are ever deleted."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.folder = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, self.folder)

    def remove(self) -> None:
        self._fs.delete(self._path(self.folder), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path(self.folder))


def _new_scratch_folder(spark: SparkSession) -> RunOwnedFolder:
    return RunOwnedFolder(spark, f"{shared_folder(spark)}/holdfast/scratch/")


def _write_and_reload(
    frame: DataFrame, folder: str, **write_options: int | str
) -> DataFrame:
    frame.write.options(**write_options).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to the shared directory and reading it back.

    Unlike a cache, the copy survives executor loss, allows downstream column pruning and
    gives the optimizer accurate size statistics. It is deleted when the application exits.
    """
    scratch = _new_scratch_folder(frame.sparkSession)
    materialized_df = _write_and_reload(frame, scratch.folder)
    scratch.remove_at_exit()
    return materialized_df


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it when the context exits."""
    scratch = _new_scratch_folder(spark)
    try:
        yield scratch.folder
    finally:
        scratch.remove()


@contextmanager
def materialized(frame: DataFrame, **write_options: int | str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy when the context exits. Intended for long-running applications."""
    with scratch_folder(frame.sparkSession) as folder:
        yield _write_and_reload(frame, folder, **write_options)
