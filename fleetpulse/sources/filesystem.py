"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
import shutil
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20

# Matches the entries that a completed or interrupted Spark write leaves in its output directory.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\w+=.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, which resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def arrow_uri(self, path: str) -> str:
        """Return the URI that PyArrow can use to access the path from a task."""
        return quote(re.sub(r"^s3[an]:", "s3:", self.qualified(path)), safe=":/@")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def names(self, folder: str, prefix: str = "") -> list[str]:
        """List the sorted names in ``folder`` starting with ``prefix``; empty if it is missing."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def first_file(self, path: str) -> str | None:
        """Recursively find the first data file at or under ``path``, or return ``None``."""
        if not self._fs.isDirectory(self._path(path)):
            return path
        visible = (name for name in self.names(path) if not name.startswith(("_", ".")))
        return next(
            filter(None, (self.first_file(f"{path}/{name}") for name in visible)), None
        )

    def check_replaceable(self, folder: str) -> None:
        """Raise ``FileExistsError`` if an overwrite would delete anything but Spark output."""
        for name in self.names(folder):
            if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
                raise FileExistsError(
                    f"will not replace {folder}: {name} is no earlier output"
                )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def replace_file(self, source: str, target: str) -> None:
        """Rename a fully written file over ``target``, so that readers never see a partial file."""
        if self._fs.isDirectory(self._path(target)):
            raise IsADirectoryError(target)
        if self._fs.rename(self._path(source), self._path(target)):
            return
        # HDFS and object stores reject a plain rename when the target exists.
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._jvm.java.lang.reflect.Array.newInstance(
            rename_enum.OVERWRITE.getClass(), 1
        )
        options[0] = rename_enum.OVERWRITE
        context = self._jvm.org.apache.hadoop.fs.FileContext
        context.getFileContext(self._fs.getUri(), self._conf).rename(
            self._path(source), self._path(target), options
        )

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small file, or ``None`` if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create or replace a small file."""
        temp_path = f"{path}.draft"
        stream = self._without_checksum_files().create(self._path(temp_path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.replace_file(temp_path, path)

    def concatenate(self, folder: str, names: Sequence[str]) -> str:
        """Concatenate files in ``folder`` and return the output path. The inputs may be consumed.

        HDFS relinks the blocks without copying data. On other file systems, a single task streams
        the inputs into a new file.
        """
        first_part, *other_parts = (f"{folder}/{name}" for name in names)
        other_parts = [
            part
            for part in other_parts
            if self._fs.getFileStatus(self._path(part)).getLen()
        ]
        if not other_parts or self._relink(first_part, other_parts):
            return first_part
        uri = self.arrow_uri(folder)

        def concatenate_parts(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, path = fs.FileSystem.from_uri(uri)
            # Each task attempt writes to its own file.
            output_name = f"whole-{uuid4().hex}"
            with filesystem.open_output_stream(f"{path}/{output_name}") as output:
                for name in names:
                    with filesystem.open_input_stream(f"{path}/{name}") as part:
                        shutil.copyfileobj(part, output, _COPY_BUFFER_BYTES)
            yield pa.record_batch({"name": [output_name]})

        (result,) = (
            self._spark.range(0, 1, 1, 1)
            .mapInArrow(concatenate_parts, "name string")
            .collect()
        )
        return f"{folder}/{result.name}"

    def _without_checksum_files(self):
        """Return the raw file system, to avoid the hidden checksum files Hadoop writes locally."""
        checksum_fs_class = self._jvm.java.lang.Class.forName(
            "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        return (
            self._fs.getRawFileSystem()
            if checksum_fs_class.isInstance(self._fs)
            else self._fs
        )

    def _relink(self, target: str, sources: Sequence[str]) -> bool:
        target_path = self._path(target)
        source_paths = self._jvm.java.lang.reflect.Array.newInstance(
            target_path.getClass(), len(sources)
        )
        for index, source in enumerate(sources):
            source_paths[index] = self._path(source)
        try:
            self._fs.concat(target_path, source_paths)
        except UnsupportedOperationException:
            return False
        return True

    @contextmanager
    def work_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary directory under ``parent`` and delete it on exit."""
        folder = f"{parent}/{prefix}-{uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)
