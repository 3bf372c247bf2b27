"""Cluster file system utilities and staging of intermediate data that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyband.session import is_local_mode

# Folders created by this run, keyed by unique name. Only these are ever deleted.
_own_folders: dict[str, Location] = {}

_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


class Location:
    """A file or folder on any file system that the session can access (HDFS, an object store, a mount)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, which resolves identically on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def count_files(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getFileCount()

    def make_own_folder(self) -> Location:
        """Create an empty subfolder that `remove_owned_folder` can delete later in the same run."""
        folder = (self / f"tallyband-{uuid.uuid4().hex}").make_folder()
        _own_folders[folder.name] = folder
        return folder

    def make_temporary_folder(self) -> Location:
        """Create an empty subfolder that is deleted when the application exits."""
        folder = self.make_own_folder()
        self._file_system.deleteOnExit(folder._hadoop_path)
        return folder

    @contextmanager
    def workspace(self) -> Iterator[Location]:
        """Yield a new, empty subfolder and delete it when the context exits."""
        folder = self.make_own_folder()
        try:
            yield folder
        finally:
            remove_owned_folder(folder.name, self)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder, raising FileExistsError if the target exists."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"Cannot move {self.path} to {target.path}")

    def claim(self) -> bool:
        """Create an empty file at this path. Return False if another writer created it first."""
        try:
            return self._file_system.createNewFile(self._hadoop_path)
        except Py4JJavaError:
            if self.exists():
                return False
            raise

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, raising FileExistsError if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """Read this folder as Parquet. The explicit schema avoids an inference job and supports empty tables."""
        return self.spark.read.schema(schema).parquet(self.path)

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet to this folder, which must be empty, and read it back."""
        df.write.mode("append").parquet(self.path)
        return self.read_parquet(df.schema)


def remove_owned_folder(name: str, parent: Location) -> bool:
    """Delete the folder `name` under `parent` only if this run created it. Return whether it was deleted."""
    folder = _own_folders.get(name)
    if folder is None or folder.path != (parent / name).path:
        return False
    del _own_folders[name]
    folder._file_system.cancelDeleteOnExit(folder._hadoop_path)
    return folder._file_system.delete(folder._hadoop_path, True)


def open_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a `Location.qualified` path to a PyArrow file system and a path within it, for use on executors."""
    if qualified_path.startswith("file:"):
        return LocalFileSystem(), qualified_path.removeprefix("file:")
    return FileSystem.from_uri(qualified_path.replace("s3a://", "s3://", 1))


def write_file(qualified_folder: str, name: str, content: bytes) -> None:
    """Write a file from an executor via a temporary file and a rename, so task retries leave one complete file."""
    fs, folder = open_file_system(qualified_folder)
    parent = f"{folder}/{name}".rpartition("/")[0]
    fs.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{folder}/{name}")


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may go without that setting. It gets a temporary folder, which is removed when it ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir
            or Location(spark, tempfile.gettempdir()).make_temporary_folder().path
        )
    return Location(spark, configured_dir or sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the checkpoint folder that is deleted when the application exits."""
    return get_checkpoint_folder(spark).make_temporary_folder().path


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the checkpoint folder, preserving its partitions and their row order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table in the checkpoint folder.

    Unlike a checkpoint, the table has size statistics and supports column pruning, which suits iterative jobs.
    """
    staging_root = get_checkpoint_folder(df.sparkSession)
    scope = _scope.get()
    return (
        scope.enter_context(staging_root.workspace())
        if scope
        else staging_root.make_temporary_folder()
    ).store(df)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete tables written by `stage_table` within this context when it exits, rather than at application exit."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


class IterationStager:
    """Stages the result of each loop iteration, deleting the previous result once the new one is written."""

    def __init__(self, spark: SparkSession):
        self._shared = get_checkpoint_folder(spark)
        self._last = ""

    def stage(self, df: DataFrame) -> DataFrame:
        folder = self._shared.make_temporary_folder()
        staged_df = folder.store(df)
        remove_owned_folder(self._last, self._shared)
        self._last = folder.name
        return staged_df
