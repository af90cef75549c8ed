"""Path utilities for any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession

_CODEC_FACTORY_CLASS = "org.apache.hadoop.io.compress.CompressionCodecFactory"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory, accessed through Hadoop so that it resolves the same on every executor."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _java(self, class_name: str, *args):
        return getattr(self.spark._jvm, class_name)(*args)

    @cached_property
    def _hadoop(self):
        path = self._java("org.apache.hadoop.fs.Path", self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _statuses(self) -> list:
        fs, path = self._hadoop
        return list(fs.listStatus(path)) if fs.exists(path) else []

    def qualified(self) -> str:
        """Return the absolute path with its scheme, which is unambiguous across applications."""
        fs, path = self._hadoop
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it is missing."""
        return sorted(status.getPath().getName() for status in self._statuses())

    def last_name(self, pattern: str) -> str | None:
        """Return the last of the sorted ``names`` matching a glob, without fetching the others."""
        fs, _ = self._hadoop
        glob_path = self._java(
            "org.apache.hadoop.fs.Path", f"{escape_glob(self.path)}/{pattern}"
        )
        sorted_matches = fs.globStatus(glob_path)
        return (
            sorted_matches[len(sorted_matches) - 1].getPath().getName()
            if sorted_matches
            else None
        )

    def file_times(self) -> dict[str, float]:
        """Map each file directly in this directory to its modification time in epoch seconds."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._statuses()
            if status.isFile()
        }

    def first_line(self) -> str:
        """Read only the first line of the file, decompressing it if needed."""
        fs, path = self._hadoop
        codec_factory = self._java(_CODEC_FACTORY_CLASS, fs.getConf())
        codec = codec_factory.getCodec(path)
        stream = fs.open(path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            line = self._java("org.apache.hadoop.io.Text")
            self._java("org.apache.hadoop.util.LineReader", stream).readLine(line)
            return line.toString()
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Move to ``target`` with a single rename, raising if it already exists."""
        fs, source = self._hadoop
        _, destination = target._hadoop
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_bytes(self, content: bytes = b"") -> None:
        fs, path = self._hadoop
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


class OwnedPath:
    """A new, uniquely named path written by this run. Only owned paths are ever deleted."""

    def __init__(self, parent: Location, prefix: str = ""):
        self.location = parent / f"{prefix}{uuid.uuid4().hex}"

    def publish(self, target: Location) -> None:
        """Move the completed file or directory to its final location."""
        self.location.move_to(target)
        self.location = target

    def remove(self) -> None:
        fs, path = self.location._hadoop
        fs.delete(path, True)


# Cleans up a file or directory that is no longer needed and returns its new path, if any.
CleanupPolicy = Callable[[Location], str | None]


def make_archive_policy(archive_dir: str) -> CleanupPolicy:
    """Return a cleanup policy that moves paths to ``archive_dir`` on the same file system."""

    def archive(source: Location) -> str:
        destination = Location(source.spark, archive_dir) / source.name
        source.move_to(destination)
        return destination.path

    return archive
