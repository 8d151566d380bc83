"""Directory operations for any file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on HDFS, an object store or a local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def contains(self, relative_path: str) -> bool:
        return self._files.exists(self._new_path(self._path, relative_path))

    def rename(self, child: str, relative_path: str) -> None:
        """Move an entry to an unused path within this folder, creating parent directories as needed."""
        target = self._new_path(self._path, relative_path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._new_path(self._path, child), target
        ):
            raise OSError(f"cannot rename {child} to {target.toString()}")

    def size(self) -> int:
        """Return the total size in bytes of all files under the path or glob pattern, or 0 if there are none."""
        matches = self._files.globStatus(self._path) or []
        return sum(
            self._files.getContentSummary(match.getPath()).getLength()
            for match in matches
        )


class TempFolder(Folder):
    """A temporary folder owned by this run. A run only ever deletes folders it created this way."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._path):
            raise FileExistsError(
                f"{path} exists already, so it cannot serve as a scratch folder"
            )
        self.path = path
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder now rather than on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def count_files(df: DataFrame) -> int:
    """Return ``len(df.inputFiles())`` without fetching every file name from the JVM."""
    return len(df._jdf.inputFiles())
