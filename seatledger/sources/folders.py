"""File system operations that the DataFrame API does not provide."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from seatledger.errors import InputError


class Folder:
    """A folder on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> str:
        """Create the folder and return its full URI. Raise if it exists and is not empty."""
        if self.last_name("*") is not None:
            raise InputError(f"{self.path} is not empty")
        self._files.mkdirs(self._path)
        return self.uri()

    def uri(self) -> str:
        """Return the fully qualified URI for Arrow, which expects `s3:` instead of `s3a:`."""
        return re.sub(
            "^s3a:",
            "s3:",
            self._files.makeQualified(self._path).toUri().toASCIIString(),
        )

    def temporary_subfolder(self) -> str:
        """Create a randomly named subfolder that is deleted when Spark exits; return its path."""
        temp_path = self._path_class(self._path, f"seatledger-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return temp_path.toString()

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that the caller created in this run."""
        self._files.delete(self._path, True)

    def is_folder(self) -> bool:
        """Return whether a folder exists at the path."""
        return self._files.isDirectory(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called `name`."""
        return self._files.exists(self._path_class(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """List names matching a glob pattern in ascending order; empty if the folder is missing."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, or None, without fetching the others from the JVM."""
        entries = self._entries(pattern)
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if `name` already exists."""
        return self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> bool:
        """Atomically create a small binary file. Return False if `name` already exists."""
        temp_path = self._path_class(self._path, f".draft-{uuid.uuid4().hex}")
        target_path = self._path_class(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def replace_file(
        self, name: str, prefix: bytes, part_paths: Sequence[str] = ()
    ) -> None:
        """Atomically overwrite `name` with `prefix` followed by the contents of `part_paths`."""
        io_utils = self._jvm.org.apache.hadoop.io.IOUtils
        temp_name = f".{name}.draft"
        with closing(
            self._plain_files().create(self._path_class(self._path, temp_name))
        ) as stream:
            stream.write(prefix)
            for part in map(self._path_class, part_paths):
                with closing(
                    part.getFileSystem(self._files.getConf()).open(part)
                ) as source:
                    io_utils.copyBytes(source, stream, self._files.getConf(), False)
        self.move_into_place(temp_name, name)

    def move_into_place(self, source_name: str, target_name: str) -> None:
        """Atomically rename `source_name` to `target_name`, overwriting any existing file."""
        hadoop = self._jvm.org.apache.hadoop.fs
        raw_fs = self._plain_files()
        source, target = (
            self._path_class(self._path, name) for name in (source_name, target_name)
        )
        if raw_fs is self._files or not raw_fs.rename(source, target):
            options = self._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            context.rename(source, target, options)

    def _plain_files(self) -> JavaObject:
        """Return the file system, unwrapped if local so that Hadoop writes no checksum files."""
        return (
            self._files.getRaw() if self._files.getScheme() == "file" else self._files
        )

    def _entries(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path_class(self._path, pattern)) or []
