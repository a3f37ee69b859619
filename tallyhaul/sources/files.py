"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class FileContent:
    """A reference to a file whose contents are streamed rather than loaded into memory."""

    path: str


class HadoopFileSystem:
    """Wraps the Hadoop file system for ``directory``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.fs.Path
        fs = self._path(str(directory)).getFileSystem(self._conf)
        # Use the raw local file system to avoid writing hidden checksum files.
        self._system = (
            fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
        )
        self._own: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        """Return whether ``path``, which must exist, is a directory."""
        if not self.exists(path):
            raise FileNotFoundError(f"There is nothing at {path}")
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def names(self, directory: str) -> list[str]:
        """List the non-hidden entry names in ``directory``, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return [name for name in names if not name.startswith((".", "_"))]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        if not self.exists(path):
            raise FileNotFoundError(f"There is no file {path}")
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def publish(self, path: str, chunks: Iterable[str | bytes | FileContent]) -> None:
        """Atomically write ``chunks`` to a single file at ``path``."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        with closing(self._system.create(self._path(temp_path), False)) as target:
            for chunk in chunks:
                if not isinstance(chunk, FileContent):
                    target.write(
                        chunk.encode("utf-8") if isinstance(chunk, str) else chunk
                    )
                    continue
                with closing(self._system.open(self._path(chunk.path))) as source:
                    self._hadoop.io.IOUtils.copyBytes(
                        source, target, COPY_BUFFER_BYTES, False
                    )
        self.rename(temp_path, path)

    def join(self, part_files: Sequence[str], path: str) -> None:
        """Concatenate ``part_files`` into ``path``. They must share one staging directory and may be consumed.

        HDFS concatenates their blocks without copying data. File systems without concat use a streaming copy.
        """
        if len(part_files) == 1:
            self.rename(part_files[0], path)
        elif self._system.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        ):
            concat_path = f"{part_files[0]}.joined"
            self._system.create(self._path(concat_path), False).close()
            self._system.concat(
                self._path(concat_path),
                self._array(self._path, list(map(self._path, part_files))),
            )
            self.rename(concat_path, path)
        else:
            self.publish(path, map(FileContent, part_files))

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, overwriting any existing file."""
        source_path = self._path(source)
        target_path = self._path(target)
        if self.exists(target) and self.is_folder(target):
            raise IsADirectoryError(target)
        if not self._system.rename(source_path, target_path):
            option = self._hadoop.fs.Options.Rename
            context = self._hadoop.fs.FileContext.getFileContext(
                self._system.getUri(), self._conf
            )
            context.rename(
                source_path, target_path, self._array(option, [option.OVERWRITE])
            )

    def move(self, names: Iterable[str], source_dir: str, target_dir: str) -> None:
        """Move the named entries from ``source_dir`` to ``target_dir``, merging directories with the same name."""
        for name in names:
            old = f"{source_dir}/{name}"
            new = f"{target_dir}/{name}"
            if self.exists(new) and self.is_folder(new):
                self.move(self.names(old), old, new)
            elif not (
                self._system.mkdirs(self._path(target_dir))
                and self._system.rename(*map(self._path, (old, new)))
            ):
                raise OSError(f"{old} could not be moved to {new}")

    def reserve(self, path: str) -> str:
        """Register an unused ``path`` as owned by this instance. Only reserved paths can be removed."""
        if self.exists(path):
            raise FileExistsError(f"{path} was written by another job in the meantime")
        self._own.add(path)
        return path

    def new_folder(self, parent: str, prefix: str) -> str:
        """Reserve a path with a unique name under ``parent``."""
        return self.reserve(f"{parent}/{prefix}{uuid.uuid4().hex}")

    def owns(self, path: str) -> bool:
        """Return whether this instance reserved ``path``."""
        return path in self._own

    def remove(self, path: str, at_exit: bool = False) -> None:
        """Delete a reserved path, either immediately or on application exit."""
        if not self.owns(path):
            raise PermissionError(f"{path} was not made by this run and is left alone")
        self._own.discard(path)
        if at_exit:
            self._system.deleteOnExit(self._path(path))
        else:
            self._system.delete(self._path(path), True)

    def make(self, directory: str) -> None:
        """Create ``directory`` and its parents."""
        self._system.mkdirs(self._path(directory))

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a hidden staging path under ``parent`` and delete it when the ``with`` block exits."""
        staging_dir = self.new_folder(parent, "_staging-")
        try:
            yield staging_dir
        finally:
            self.remove(staging_dir)

    def _array(self, java_type, items: Sequence):
        array = self._gateway.new_array(java_type, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
