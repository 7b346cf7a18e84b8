"""Lightweight file operations on any Hadoop-compatible file system (HDFS, object stores, local)."""

import posixpath
import re
import uuid

from pyspark.sql import SparkSession


def has_scheme(location: str) -> bool:
    """Return whether ``location`` has a URI scheme, as in ``hdfs://host/folder`` or ``file:/folder``."""
    return bool(re.match(r"[\w+.-]+:/", location))


def literal_path(location: str) -> str:
    """Escape glob characters in ``location`` so that Spark readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


class Folder:
    """A folder accessed through relative paths. Intended for listings and small marker files, not for table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def encoded_uri(self) -> str:
        """Return the folder's URI with special characters percent-encoded."""
        return self._path().toUri().toASCIIString()

    def locate(self, name: str) -> str:
        """Resolve ``name`` to a full URI for Spark readers and writers. A name with a scheme is returned unchanged."""
        if has_scheme(name):
            return name
        return posixpath.join(self.uri, name) if name else self.uri

    def relative(self, location: str) -> str:
        """Return ``location`` relative to this folder, the inverse of :meth:`locate`. External paths stay absolute."""
        return location.replace(":///", ":/", 1).removeprefix(f"{self.uri}/")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def create(self, name: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
        path = self._path(name)
        if not self._fs.isDirectory(path):
            return []
        entries = (status.getPath().getName() for status in self._fs.listStatus(path))
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. An existing file is never overwritten."""
        temp_path = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(self.locate(target))
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(
                f"could not move {self.locate(source)} to {self.locate(target)}"
            )

    def _path(self, name: str = ""):
        return self._new_path(self.locate(name))
