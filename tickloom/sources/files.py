"""Directory listings and marker files on any file system Spark is configured for."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress
from functools import cached_property
from itertools import compress, islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_GLOB_SPECIAL_CHARS_PATTERN = re.compile(r"[*?{}\[\]\\]")

_FILE_SCHEME_PATTERN = re.compile(r"^file:(//[^/]*)?")

_MAX_CONCURRENT_REQUESTS = 32
_PATH_BATCH_SIZE = 10_000


def folder_name(column: str, value: object) -> str:
    """Return the ``column=value`` partition directory name, escaped the way Spark does."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match.group()):02X}", str(value)
    )
    return f"{column}={escaped}"


def parent(path: str) -> str:
    """Return the parent directory of ``path``."""
    return path.rpartition("/")[0]


def literal(path: str) -> str:
    """Escape glob metacharacters so the pattern matches only ``path``."""
    return _GLOB_SPECIAL_CHARS_PATTERN.sub(r"\\\g<0>", path)


class FileSystem:
    """The Hadoop file system for ``root``. Handles paths, metadata and footers, never row data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def existing(self, paths: Sequence[str]) -> list[str]:
        """Return the paths that exist."""
        if self._mounted_at:
            return [path for path in paths if os.path.exists(self._mounted(path))]
        return list(compress(paths, map_paths_concurrently(self.exists, paths)))

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system.makeQualified(self._path(path)).toUri().getPath()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, sorted by name."""
        matches = self._system.globStatus(self._path(pattern))
        if not matches:
            return []
        # Joining in the JVM takes one Py4J call instead of several per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return path_seq.mkString("\t").split("\t")

    def first_data_file(
        self, path: str, partition_filter: Mapping[str, str] | None = None
    ) -> str | None:
        """Return the first data file at or below ``path``, pruning by ``partition_filter``."""
        if self._system.isFile(self._path(path)):
            return path
        expected_dirs = {
            column: folder_name(column, value)
            for column, value in (partition_filter or {}).items()
        }
        for child in self.glob(f"{path}/[!_.]*"):
            name = child.rpartition("/")[2]
            if expected_dirs.get(name.partition("=")[0], name) == name:
                if data_file := self.first_data_file(child, partition_filter):
                    return data_file
        return None

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path(path), False).close()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def read_bytes(self, path: str, offset: int = 0) -> bytes:
        """Read from ``offset`` to EOF. Intended for small files or the tail of a large one."""
        with closing(self._system.open(self._path(path))) as stream:
            stream.seek(offset)
            return bytes(stream.readAllBytes())

    def rename(self, path: str, target_path: str, is_local: bool = False) -> None:
        """Rename a directory, or a file and its checksum. Set ``is_local`` for native OS paths."""
        if is_local:
            os.rename(path, target_path)
            with suppress(FileNotFoundError):
                os.rename(_get_checksum_path(path), _get_checksum_path(target_path))
        elif not self._system.rename(self._path(path), self._path(target_path)):
            raise OSError(f"could not rename {path} to {target_path}")

    def move(self, path: str, target_path: str) -> None:
        """Move a path, creating parent directories. Skip it if another writer already moved it."""
        self.make_folder(parent(target_path))
        try:
            self.rename(path, target_path)
        except (OSError, Py4JJavaError):
            if self.exists(path):
                raise

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Move each source path to its target, concurrently for large remote batches."""
        if self._mounted_at:
            for path, target_path in moves:
                self._move_mounted(self._mounted(path), self._mounted(target_path))
            return
        for _ in map_paths_concurrently(lambda pair: self.move(*pair), moves):
            pass

    def move_into(self, source_dir: str, target_dir: str) -> None:
        """Merge a directory's data into another without overwriting. New subtrees move as a unit."""
        if self._mounted_at:
            return self._merge_mounted(
                self._mounted(source_dir), self._mounted(target_dir)
            )

        def merge_path(pair: tuple[str, str]) -> list[tuple[str, str]]:
            path, target_path = pair
            if not self.exists(target_path):
                self.move(path, target_path)
                return []
            children = self.glob(f"{literal(path)}/[!_.]*")
            return [
                (child, f"{target_path}/{child.rpartition('/')[2]}")
                for child in children
            ]

        pending = [(source_dir, target_dir)]
        while pending:
            pending = [
                pair
                for child_pairs in map_paths_concurrently(merge_path, pending)
                for pair in child_pairs
            ]

    @cached_property
    def _mounted_at(self) -> str | None:
        """The working directory if this file system is locally mounted, otherwise ``None``.

        Bulk operations on local paths use OS calls directly. Through Hadoop, each path costs
        several Py4J calls, and each new directory spawns a ``chmod`` process.
        """
        if self._system.getUri().getScheme() != "file":
            return None
        return self._system.getWorkingDirectory().toUri().getPath()

    def _mounted(self, path: str) -> str:
        return os.path.join(self._mounted_at, _FILE_SCHEME_PATTERN.sub("", path))

    def _move_mounted(self, path: str, target_path: str) -> None:
        os.makedirs(parent(target_path), exist_ok=True)
        try:
            self.rename(path, target_path, True)
        except OSError:
            if os.path.exists(path):
                raise

    def _merge_mounted(self, path: str, target_path: str) -> None:
        if not os.path.exists(target_path):
            return self._move_mounted(path, target_path)
        names = []
        # Another writer may be moving the same directory.
        with suppress(FileNotFoundError, NotADirectoryError):
            names = os.listdir(path)
        for name in names:
            if not name.startswith(("_", ".")):
                self._merge_mounted(f"{path}/{name}", f"{target_path}/{name}")


class ScratchDirectory(FileSystem):
    """A uniquely named temporary directory owned by this run. The library deletes no other kind."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str = "") -> None:
        super().__init__(spark, parent_dir)
        self.name = prefix + uuid.uuid4().hex
        self.path = f"{parent_dir}/{self.name}"

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path(self.path), True)


def map_paths_concurrently(func: Callable, paths: Iterable) -> Iterator:
    """Apply ``func`` to each path. Large batches use threads because calls are network-bound."""
    paths = iter(paths)
    while batch := list(islice(paths, _PATH_BATCH_SIZE)):
        if len(batch) < 10 * _MAX_CONCURRENT_REQUESTS:
            yield from map(func, batch)
        else:
            with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
                yield from pool.map(func, batch)


def _get_checksum_path(file: str) -> str:
    """Return the path of Hadoop's hidden checksum file for a local file."""
    return f"{parent(file)}/.{os.path.basename(file)}.crc"
