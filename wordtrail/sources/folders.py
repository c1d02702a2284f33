"""Atomic writes on any Spark-accessible file system that supports atomic renames."""

import uuid
from collections.abc import Callable, Iterable
from typing import ClassVar, NamedTuple

from pyspark.sql import SparkSession


class Batch(NamedTuple):
    """Identifier for a single write, used to make retries idempotent.

    Each writer numbers its batches in ascending order.
    """

    writer: str
    number: int

    @classmethod
    def one_off(cls) -> "Batch":
        """Create a unique identifier for a non-streaming write."""
        return cls(uuid.uuid4().hex, 0)

    @classmethod
    def parse(cls, name: str) -> "Batch":
        """Parse a batch directory name, as produced by :attr:`name`."""
        writer, _, number = name.rpartition("-")
        if not number.isdigit():
            raise ValueError(
                f"{name} is not a batch; is this the folder of another kind of table?"
            )
        return cls(writer, int(number))

    @property
    def name(self) -> str:
        """The name of the batch's subdirectory."""
        return f"{self.writer}-{self.number:010d}"


class Folder:
    """A directory whose subdirectories become visible only once fully written."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._sequences = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of the named entry."""
        return f"{self.path}/{name}"

    def uri(self, name: str = "") -> str:
        """Return the qualified URI of the directory or entry, for readers without Spark's config."""
        return self._files.makeQualified(self._locate(name)).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._locate(name))

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a directory."""
        return self._files.isFile(self._locate())

    def create(self, name: str = "") -> None:
        """Create the directory, or the named subdirectory, if it does not exist."""
        if not self.exists(name):
            self._files.mkdirs(self._locate(name))

    def names(self) -> list[str]:
        """List the names of all non-hidden entries."""
        if not self.exists():
            return []
        paths = self._file_util.stat2Paths(self._files.listStatus(self._locate()))
        # Join with NUL, which no path can contain, to fetch all entries in a single Py4J call.
        joined_paths = self._sequences.unsafeWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return [name for name in names if not name.startswith(("_", "."))]

    def batches(self) -> list[Batch]:
        """List the committed batches, sorted by writer and batch number."""
        return sorted(map(Batch.parse, self.names()))

    def commit(self, batch: Batch, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a hidden staging directory, then rename it to the batch's name."""
        staging_name = f"_staging-{uuid.uuid4().hex}"
        write_fn(self.child(staging_name))
        renamed = self._files.rename(
            self._locate(staging_name), self._locate(batch.name)
        )
        # Renaming onto an existing directory moves the source inside it, where it stays hidden.
        if self.exists(f"{batch.name}/{staging_name}"):
            raise FileExistsError(
                f"{self.child(batch.name)} was committed by another job."
            )
        if not renamed:
            raise OSError(f"Could not commit {self.child(batch.name)}.")
        return self.child(batch.name)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file."""
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def _locate(self, name: str = ""):
        return self._hadoop_path(self.child(name))


class PrunableFolder(Folder):
    """A directory whose superseded subdirectories can be deleted.

    Only subdirectories committed by this process can be deleted, so an incorrect path in an
    argument or setting cannot destroy other data.
    """

    _made_in_this_run: ClassVar[set[str]] = set()

    def commit(self, batch: Batch, write_fn: Callable[[str], None]) -> str:
        """Commit via :meth:`Folder.commit` and record that this process created the path."""
        path = super().commit(batch, write_fn)
        self._made_in_this_run.add(path)
        return path

    def discard(self, paths: Iterable[str]) -> None:
        """Delete the given subdirectories, skipping any that this process did not commit."""
        for path in self._made_in_this_run.intersection(paths):
            self._files.delete(self._hadoop_path(path), True)
            self._made_in_this_run.discard(path)
