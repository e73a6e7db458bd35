"""Access data lake files from executor tasks, where Spark's file system handle is unavailable."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import SparkSession

from lakeweir.storage import StoragePath


@dataclass(frozen=True)
class ObjectStore:
    """Key-based access to files under a root path. Pass a file system as ``files`` to use custom credentials."""

    files: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> ObjectStore:
        """Create a store rooted at ``location``, as resolved by Spark."""
        return cls.of(StoragePath(spark, location))

    @classmethod
    def of(cls, directory: StoragePath) -> ObjectStore:
        filesystem, root = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", directory.uri)
        )
        return cls(filesystem, root.rstrip("/"))

    def path(self, key: str) -> str:
        if ".." in key.split("/"):
            raise ValueError(f"The key {key!r} leads out of the lake")
        return f"{self.root}/{key}"

    def has_file(self, key: str) -> bool:
        """Return whether a file exists at ``key``. Invalid keys return False."""
        if ".." in key.split("/"):
            return False
        if isinstance(self.files, fs.LocalFileSystem):
            # Require a normalized key, since a local file system resolves a//b and a/./b to a/b.
            return key == os.path.normpath(key).lstrip("/") and os.path.isfile(
                self.path(key)
            )
        return self.files.get_file_info(self.path(key)).is_file

    def entries(self, directory: str) -> Iterator[fs.FileInfo]:
        """List a directory non-recursively. Local listings are streamed; other stores are listed in one call."""
        path = self.path(directory)
        if isinstance(self.files, fs.LocalFileSystem) and os.path.isdir(path):
            with os.scandir(path) as dir_entries:
                yield from (
                    self.files.get_file_info(entry.path) for entry in dir_entries
                )
        else:
            yield from self.files.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )

    def path_for_writing(self, key: str) -> str:
        """Return the path for ``key``, creating its parent directory if needed."""
        path = self.path(key)
        self.files.create_dir(path.rpartition("/")[0])
        return path

    def sha256(self, key: str) -> str:
        """Return a file's SHA-256 hex digest, streaming its contents to keep memory use bounded."""
        with self.files.open_input_stream(self.path(key), compression=None) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()
