"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from review_aspects.session import new_work_folder

_ASCII_CHARSET_NAMES = ("ANSI_X3.4-1968", "US-ASCII")
_MAX_LOCAL_BYTES = 32 << 20


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, for metadata and small files."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = spark._jvm

    def has_ascii_names_only(self) -> bool:
        """Return whether the file system is local and the JVM's locale limits paths to ASCII."""
        encoding = self._jvm.java.lang.System.getProperty("sun.jnu.encoding")
        return (
            self._fs.getUri().getScheme() == "file" and encoding in _ASCII_CHARSET_NAMES
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._fs.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._path(path)).toString()

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def read_text(self, path: str, encoding: str = "utf-8") -> str:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode(encoding)
        finally:
            stream.close()

    def create_text(self, path: str, text: str, encoding: str = "utf-8") -> None:
        """Write a new text file, failing if it already exists."""
        content = text.encode(encoding)
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


class LocalFiles:
    """Python I/O fallback for local paths that a JVM with an ASCII locale cannot encode."""

    def __init__(self, fs: FileSystem):
        self._absolute = fs.absolute

    def is_file(self, path: str) -> bool:
        return Path(self._absolute(path)).is_file()

    def read_text(self, path: str, encoding: str = "utf-8") -> str:
        source = Path(self._absolute(path))
        if source.stat().st_size > _MAX_LOCAL_BYTES:
            raise OSError(
                f"{path} is too large to read without Spark; give the JVM a UTF-8 locale"
            )
        return source.read_bytes().decode(encoding)

    def create_text(self, path: str, text: str, encoding: str = "utf-8") -> None:
        content = text.encode(encoding)
        target = Path(self._absolute(path))
        target.parent.mkdir(parents=True, exist_ok=True)
        with target.open("xb") as stream:
            stream.write(content)


class ManagedFolders:
    """Generate and track unique subdirectory names. Cleanup deletes only tracked directories."""

    def __init__(self, fs: FileSystem, parent_dir: str):
        self._files = fs
        self._parent = parent_dir
        self._names: set[str] = set()

    def new_name(self) -> str:
        self._names.add(name := uuid.uuid4().hex)
        return name

    def remove_all_but(self, retained_names: Collection[str]) -> None:
        for name in self._names.difference(retained_names):
            self._files._fs.delete(self._files._path(f"{self._parent}/{name}"), True)
        self._names.intersection_update(retained_names)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a unique temporary directory under the shared directory and delete it on exit."""
    temp_dir = new_work_folder(spark, purpose)
    fs = FileSystem(spark, temp_dir)
    fs.make_folder(temp_dir)
    try:
        yield temp_dir
    finally:
        fs._fs.delete(fs._path(temp_dir), True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
