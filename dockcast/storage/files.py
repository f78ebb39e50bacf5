"""Utilities for the file system Spark is configured to use: HDFS, object stores or local.

This module never deletes data. Staged output and replaced folders are stored under names with a
leading underscore, which Spark and most other readers ignore.
"""

import posixpath
import re
from collections.abc import Callable
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


class Folder:
    """A folder on the shared file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(root).toString()

    def join(self, name: str) -> str:
        """Return the fully qualified path of ``name``."""
        return posixpath.join(self.path, name)

    def _at(self, name: str):
        return self._new_path(self.join(name))

    def create(self, name: str = "") -> None:
        """Create the folder, or its subfolder ``name``, along with any missing parents."""
        self._fs.mkdirs(self._at(name))

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or ``name`` inside it, exists."""
        return self._fs.exists(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of the folder, or of ``name`` inside it."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return (
            self._fs.globStatus(self._new_path(posixpath.join(escaped_path, pattern)))
            or []
        )

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(self.path).lstrip("/")

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        return [self._relative(status) for status in self._matches(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the last path :meth:`find` would list, without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return self._relative(matches[len(matches) - 1]) if matches else None

    def move(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst`` within the folder. The destination must not exist."""
        self.create(posixpath.dirname(dst))
        if self.exists(dst) or not self._fs.rename(self._at(src), self._at(dst)):
            raise OSError(f"cannot move {self.join(src)} to {self.join(dst)}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        staging_file = f"_draft-{generate_unique_name()}"
        stream = self._fs.create(self._at(staging_file), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_file, name)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a hidden staging folder, then rename that folder to ``name``.

        Readers never see partially written output. Any existing data at ``name`` is moved under
        ``_previous``.
        """
        attempt_id = generate_unique_name()
        staging_dir = f"_drafts/{attempt_id}"
        write_fn(self.join(staging_dir))
        self._fs.createNewFile(self._at(self._seal(staging_dir)))
        if self.exists(name):
            self.move(name, f"_previous/{attempt_id}")
        self.move(staging_dir, name)

    def publish_once(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Like :meth:`publish`, but do nothing if ``name`` is already fully published."""
        if not (self.exists(name) and self.exists(self._seal(name))):
            self.publish(name, write_fn)

    def _seal(self, name: str) -> str:
        """Return the path of the completion marker, an empty file named after the folder's size.

        Object stores rename a folder file by file, so a size mismatch reveals a partial rename.
        """
        return f"{name}/_COMPLETE-{self.size(name)}"
