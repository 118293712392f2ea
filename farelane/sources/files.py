"""Path operations and small text file I/O on any file system accessible to the Spark session."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """A thin wrapper around the Hadoop FileSystem API. Not used to read or write table data."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        hadoop_fs, hadoop_path = self.locate(path)
        return hadoop_fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return `path` fully qualified with Spark's default scheme and working directory."""
        hadoop_fs, hadoop_path = self.locate(path)
        return hadoop_fs.makeQualified(hadoop_path).toString()

    def names(self, directory: str) -> list[str]:
        """List sorted names in `directory`, skipping those Spark hides. Empty if it is missing."""
        hadoop_fs, hadoop_path = self.locate(directory)
        if not hadoop_fs.exists(hadoop_path):
            return []
        names = (
            status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size of a file or directory tree in bytes, or zero if it does not exist."""
        hadoop_fs, hadoop_path = self.locate(path)
        return (
            hadoop_fs.getContentSummary(hadoop_path).getLength()
            if hadoop_fs.exists(hadoop_path)
            else 0
        )

    def make_folder(self, directory: str) -> None:
        """Create `directory` and its parents if they do not exist."""
        hadoop_fs, hadoop_path = self.locate(directory)
        hadoop_fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. `target` must not already exist."""
        hadoop_fs, hadoop_path = self.locate(target)
        if hadoop_fs.exists(hadoop_path):
            raise FileExistsError(target)
        hadoop_fs.mkdirs(hadoop_path.getParent())
        if not hadoop_fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read the entire contents of a small UTF-8 file."""
        hadoop_fs, hadoop_path = self.locate(path)
        stream = hadoop_fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. `path` must not already exist."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        hadoop_fs, hadoop_path = self.locate(temp_path)
        stream = hadoop_fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def locate(self, path: str):
        """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path
