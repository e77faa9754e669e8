"""Directory operations on any file system that the Spark session can access."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable
from contextlib import closing
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import SparkSession

# The characters that are percent-encoded in the folder names of a Hive-style partitioned table.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\\[\]^{]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def format_partition_name(column: str, value: str) -> str:
    """Return the folder name that Spark uses for a partition value."""
    return f"{column}=" + (
        _ESCAPED_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        or _HIVE_DEFAULT_PARTITION
    )


def parse_partition_value(name: str) -> str:
    """Parse the partition value from a name produced by :func:`format_partition_name`."""
    value = name.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :meth:`Folder.uri` to a PyArrow file system and path for use in Python tasks."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


class Folder:
    """A folder on a Hadoop file system, which may not exist yet. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._root = path.rstrip("/")
        self._files = self._hadoop_path(self._root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _path(self, name: str):
        return self._hadoop_path(f"{self._root}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, in the form that prefixes the paths of scanned files."""
        return self._files.makeQualified(self._path("")).toString().rstrip("/")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path(""))

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._files.create(self._path(name), False)) as stream:
            stream.write(content)

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes())

    def move_into(self, target: Folder, names: Iterable[str]) -> None:
        """Move files or subfolders to the same relative paths under ``target``, where they must not exist yet."""
        created_parents = set()
        for name in names:
            if (parent := posixpath.dirname(name)) not in created_parents:
                created_parents.add(parent)
                self._files.mkdirs(target._path(parent))
            if not self._files.rename(self._path(name), target._path(name)):
                raise OSError(
                    f"could not move {name} from {self._root} to {target._root}"
                )

    def has(self, name: str = "") -> bool:
        """Return whether a file or folder exists."""
        return self._files.exists(self._path(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the names of a subfolder's direct children, or return an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return [
            posixpath.basename(path)
            for path in self._paths(self._files.listStatus(self._path(subfolder)))
        ]

    def _paths(self, statuses) -> list[str]:
        """Return the paths of a ``FileStatus`` array, fetched from the JVM in a single transfer."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return path_seq.mkString("\0").split("\0")

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or ``None`` if nothing matches."""
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, which may include subfolders."""
        paths = self._paths(self._files.globStatus(self._path(pattern)))
        return ["/".join(path.split("/")[-len(pattern.split("/")) :]) for path in paths]

    def any_file(self, subfolder: str) -> str | None:
        """Return an arbitrary file in a subfolder without a full listing, or ``None`` if there is none."""
        if not self.has(subfolder):
            return None
        statuses = self._files.listStatusIterator(self._path(subfolder))
        return (
            f"{subfolder}/{statuses.next().getPath().getName()}"
            if statuses.hasNext()
            else None
        )

    def partition_values(self, column: str) -> list[int]:
        """Return the integer values of the ``column=n`` partition folders, in ascending order."""
        prefix = f"{column}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )


class OwnedFolder(Folder):
    """A uniquely named subfolder that the current run owns and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name, self._parent = uuid.uuid4().hex, parent
        super().__init__(spark, f"{parent}/{self.name}")

    @property
    def path(self) -> str:
        return self._root

    def claim(self, name: str) -> bool:
        """Rename the folder to ``name``, or delete it if that name is taken. Exactly one concurrent run succeeds.

        Hadoop moves a folder *into* an existing target, so the winner is the run whose marker file is at the top level.
        """
        marker = f"{self.name}.owner"
        target = f"{self._parent}/{name}"
        self.write(marker, b"")
        renamed = self._files.rename(self._path(""), self._hadoop_path(target))
        if self._files.exists(self._hadoop_path(f"{target}/{marker}")):
            self._root = target
            return True
        if not self._files.exists(self._hadoop_path(target)):
            raise OSError(f"could not rename {self._root} to {target}")
        if renamed:
            self._root = f"{target}/{self.name}"
        self.remove()
        return False

    def remove(self) -> None:
        self._files.delete(self._path(""), True)

    def discard(self, pattern: str, should_delete: Callable[[str], bool]) -> None:
        """Delete this run's subfolders that match a glob pattern and satisfy ``should_delete``."""
        for name in filter(should_delete, self.matching(pattern)):
            self._files.delete(self._path(name), True)
