"""Shared storage access through Hadoop's FileSystem API, which supports any Spark path."""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

_scratch_tables: ContextVar[list[OwnedPath]] = ContextVar("scratch_tables")


class StoragePath:
    """A path to a file or folder on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, posixpath.join(self.path, name))

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_mounted(self) -> bool:
        """Return whether the path supports local file I/O, as on a local disk or network mount."""
        return self._files.getUri().getScheme() == "file"

    def working_folder(self) -> str:
        """Return the working directory that this file system resolves relative paths against."""
        return self._files.getWorkingDirectory().toUri().getPath()

    def is_complete(self) -> bool:
        """Return whether this folder has the ``_SUCCESS`` marker of a completed write."""
        return (self / "_SUCCESS").exists()

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def mark_complete(self) -> None:
        self._files.create((self / "_SUCCESS")._handle, False).close()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        ]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the folder."""
        return self._files.getContentSummary(self._handle).getLength()

    def read_json(self) -> Any:
        stream = self._files.open(self._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> OwnedPath:
        """Atomically create a small JSON file."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_path = StoragePath(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path._handle, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_path._move_to(self)
        return OwnedPath(self.spark, self.path)

    def new_folder(self, prefix: str) -> OwnedPath:
        """Return a uniquely named subfolder path."""
        return OwnedPath(
            self.spark, posixpath.join(self.path, f"{prefix}-{uuid.uuid4().hex}")
        )

    def fill(self, write: Callable[[str], None]) -> None:
        """Create or overwrite this folder by calling ``write`` with an output path.

        Existing content stays in place until the new content is complete. It is then archived in
        the sibling folder ``_replaced``, which Spark's readers skip.
        """
        if not self.exists():
            write(self.path)
            return
        staging = self._aside("draft")
        write(staging.path)
        self.take_over(staging)

    def take_over(self, source: StoragePath) -> None:
        """Move a completed file or folder here, archiving any existing content in ``_replaced``."""
        if self.exists():
            self._move_to(self._aside(self._handle.getName()))
        source._move_to(self)

    def _aside(self, prefix: str) -> OwnedPath:
        parent = posixpath.dirname(self.path.rstrip("/"))
        return StoragePath(self.spark, posixpath.join(parent, "_replaced")).new_folder(
            prefix
        )

    def _move_to(self, target: StoragePath) -> None:
        self._files.mkdirs(target._handle.getParent())
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")


class OwnedPath(StoragePath):
    """A file or folder created by the current run. Only these paths can be deleted."""

    def remove(self) -> None:
        self._files.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._handle)


def get_checkpoint_root(spark: SparkSession) -> StoragePath:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="reeltag-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return StoragePath(spark, root)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new persistent folder under the checkpoint root."""
    return output or get_checkpoint_root(spark).new_folder("reeltag-output").path


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as Parquet, replacing any previous output, and return the stored table."""
    StoragePath(rows.sparkSession, folder).fill(rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows to a scratch table that survives executor loss and is deleted on exit.

    Unlike a checkpoint, the table is compressed and splittable, and supports column pruning.
    Inside a `scratch_scope`, it is deleted when the scope exits.
    """
    spark = rows.sparkSession
    folder = get_checkpoint_root(spark).new_folder("reeltag-scratch")
    rows.write.parquet(folder.path)
    folder.remove_on_exit()
    _scratch_tables.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


class MaterializedRDD:
    """An RDD materialized to scratch files that survive executor loss and are deleted on exit.

    If ``scoped`` is true, the files are deleted when the current `scratch_scope` exits.
    """

    def __init__(self, spark: SparkSession, rdd: RDD, scoped: bool = False) -> None:
        self.folder = get_checkpoint_root(spark).new_folder("reeltag-scratch")
        rdd.saveAsPickleFile(self.folder.path, batchSize=1)
        self.folder.remove_on_exit()
        if scoped:
            _scratch_tables.get([]).append(self.folder)
        self.records = spark.sparkContext.pickleFile(self.folder.path, minPartitions=1)

    def release(self) -> None:
        """Delete the scratch files immediately. The records can no longer be read."""
        self.folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables this thread materializes in the block on exit. Write results before then."""
    token = _scratch_tables.set([])
    try:
        yield
    finally:
        scratch_folders = _scratch_tables.get()
        _scratch_tables.reset(token)
        for folder in scratch_folders:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a small DataFrame as a reliable checkpoint."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
