"""Working folders on the cluster's shared storage, the place that `spark.checkpoint.dir` names.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss of
executors, and tells the planner their true size when it chooses a join.
"""

import uuid
from contextlib import closing
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ratelake.session import get_checkpoint_dir, is_local


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """List the names of the direct children, or return an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName()
            for child in self._files.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._location, name))

    def count(self, pattern: str) -> int:
        """Count the children that match a glob pattern, without fetching their names."""
        return len(self._files.globStatus(self._to_path(self._location, pattern)) or ())

    def glob(self, pattern: str) -> list[tuple[str, ...]]:
        """Return the relative paths that match a glob pattern, each as a tuple of path components."""
        statuses = self._files.globStatus(self._to_path(self._location, pattern))
        if not statuses:
            return []
        # Fetch all paths as a single string to avoid a JVM round trip per path.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            tuple(path.split("/")[-1 - pattern.count("/") :])
            for path in joined_paths.split("\0")
        )

    def mark(self, name: str, content: str = "") -> None:
        """Write a small marker file to the directory."""
        with closing(self._files.create(self._to_path(self._location, name))) as stream:
            stream.writeBytes(content)

    def note(self, name: str) -> str:
        """Read the contents of a marker file."""
        with closing(self._files.open(self._to_path(self._location, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move(self, relative_path: str, target: Self) -> None:
        """Move a file or subdirectory to the same relative path under `target`, on the same file system."""
        destination = self._to_path(target._location, relative_path)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(
            self._to_path(self._location, relative_path), destination
        ):
            raise OSError(
                f"could not move {relative_path} from {self.path} to {target.path}"
            )


class ScratchFolder(Folder):
    """A temporary directory for intermediate results, deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        super().__init__(spark, new_unique_path(spark, "scratch", parent))

    def keep(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame that reads it back."""
        path = new_unique_path(self.spark, "rows", self.path)
        rows.write.parquet(path, compression=compression)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        self.create()
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to the warehouse directory."""
    if root := get_checkpoint_dir(spark):
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"


def new_unique_path(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Generate a unique path under `parent`, which defaults to the shared root."""
    return f"{parent or get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for the lifetime of the application, so that lazily evaluated results can depend on it."""
    scratch = ScratchFolder(rows.sparkSession)
    scratch.remove_at_exit()
    return scratch.keep(rows)
