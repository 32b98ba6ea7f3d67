"""File utilities that use the Hadoop FileSystem API to support any path Spark can write to."""

import re
import uuid

import pyarrow.fs
from pyspark.sql import SparkSession


def open_folder(uri: str) -> pyarrow.fs.FileSystem:
    """Return a PyArrow file system rooted at the given Hadoop directory URI."""
    if uri.startswith("file:"):
        return pyarrow.fs.SubTreeFileSystem(
            uri.removeprefix("file:"), pyarrow.fs.LocalFileSystem()
        )
    fs, base_dir = pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
    return pyarrow.fs.SubTreeFileSystem(base_dir, fs)


class SharedPath:
    """A file or directory on the Hadoop file system resolved from its URI."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the cluster's default scheme if none was given."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def total_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def last_match(self) -> str | None:
        """Expand the path as a glob and return the last match in sort order, or None."""
        matches = self._files.globStatus(self._path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def matching_names(self) -> list[str]:
        """Expand the path as a glob and return the basenames. Intended for small result sets."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._path) or []
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri())

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_when_application_ends(self) -> None:
        self._files.deleteOnExit(self._path)
