"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cache, cached_property
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop FileSystem for `location`. Methods take full paths as strings."""

    def __init__(self, spark: SparkSession, location: str):
        self._context = spark.sparkContext
        self._location = location

    @cached_property
    def is_mounted(self) -> bool:
        """Whether the file system is a local disk or network mount that the OS can access directly."""
        return self._fs.getUri().getScheme() == "file"

    def mounted_path(self, path: str) -> str:
        """Return the local OS path for `path`. Only valid if `is_mounted`."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def count_matches(self, pattern: str) -> int:
        return len(self._fs.globStatus(self._path(pattern)) or ())

    def names(self, folder: str) -> list[str]:
        """List the entry names that Spark does not treat as hidden. Empty if `folder` is missing."""
        if not self.exists(folder):
            return []
        statuses = self._fs.listStatus(self._path(folder))
        paths = self._hadoop_class("fs.FileUtil").stat2Paths(statuses)
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        array_seq_class = getattr(
            self._context._gateway.jvm, "scala.collection.immutable.ArraySeq"
        )
        listing = array_seq_class.unsafeWrapArray(paths).mkString("\0")
        entry_names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the recursive size of a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str, replace: bool = False) -> None:
        """Write a small text file atomically. Fail if it exists, unless `replace` is set."""
        temp_file = OwnPath(self, f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}")
        with temp_file.removed_on_failure():
            with closing(self._fs.create(self._path(temp_file.path), False)) as stream:
                stream.write(text.encode())
            (self.replace_file if replace else self.move)(temp_file.path, path)

    def pinned_text(self, path: str, default_factory: Callable[[], str]) -> str:
        """Read a small text file, first creating it from `default_factory` if it is missing."""
        if not self.exists(path):
            self.create_text(path, default_factory())
        return self.read_text(path)

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising FileExistsError if `target` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._rename(source, target)

    def replace_file(self, source: str, target: str) -> None:
        """Rename a file, overwriting `target`. Atomic where the file system supports it."""
        if not self.is_file(target):
            self.move(source, target)
        elif self.is_mounted:
            self._rename(source, target)
        else:
            rename_enum = self._hadoop_class("fs.Options$Rename")
            file_context_class = self._hadoop_class("fs.FileContext")
            file_context = file_context_class.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            rename_options = self._array(rename_enum, [rename_enum.OVERWRITE])
            file_context.rename(self._path(source), self._path(target), rename_options)

    def can_relink(self) -> bool:
        """Return whether files can be concatenated without copying data, as on HDFS."""
        location = self._path(self._location)
        can_concat = self._fs.hasPathCapability(location, "fs.capability.paths.concat")
        return can_concat and not self.is_mounted

    def relink(self, part_paths: Sequence[str], target: str) -> None:
        """Concatenate two or more files from one directory into `target`, in order. Requires `can_relink`."""
        first_part, *remaining_parts = map(self._path, part_paths)
        self._fs.concat(first_part, self._array(self._path, remaining_parts))
        self.move(part_paths[0], target)

    def new_folder(self, parent: str, prefix: str) -> "OwnPath":
        """Return a unique directory path under `parent` without creating it."""
        return OwnPath(self, f"{parent}/{prefix}-{uuid4().hex}")

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a staging directory that Spark readers ignore, and delete it recursively on exit."""
        staging_dir = self.new_folder(parent, "_staging")
        self.make_folder(staging_dir.path)
        try:
            yield staging_dir.path
        finally:
            staging_dir.remove()

    @cached_property
    def _path(self):
        return self._hadoop_class("fs.Path")

    @cached_property
    def _fs(self):
        fs = self._path(self._location).getFileSystem(
            self._context._jsc.hadoopConfiguration()
        )
        # Use the raw local file system so Hadoop does not write a checksum file beside each file.
        if is_instance_of(
            self._context._gateway, fs, "org.apache.hadoop.fs.LocalFileSystem"
        ):
            return fs.getRaw()
        return fs

    def _rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def _delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def _hadoop_class(self, name: str):
        return getattr(self._context._gateway.jvm, f"org.apache.hadoop.{name}")

    def _array(self, element_class, elements: Sequence):
        array = self._context._gateway.new_array(element_class, len(elements))
        for index, element in enumerate(elements):
            array[index] = element
        return array


class OwnPath:
    """A file or directory created by this process. These are the only paths the library can delete."""

    def __init__(self, storage: Storage, path: str):
        self._storage = storage
        self.path = path

    def child(self, name: str) -> "OwnPath":
        return OwnPath(self._storage, f"{self.path}/{name}")

    def remove(self) -> None:
        self._storage._delete(self.path)

    @contextmanager
    def removed_on_failure(self) -> Iterator[None]:
        try:
            yield
        except BaseException:
            self.remove()
            raise


class OwnFolders:
    """Registry of the directories this process wrote under one path, used for deferred cleanup."""

    def __init__(self) -> None:
        self._parents: dict[str, OwnPath] = {}
        self._retired_at: dict[str, float] = {}

    @staticmethod
    @cache
    def under(path: str) -> "OwnFolders":
        return OwnFolders()

    def add(self, parent: OwnPath, names: Iterable[str]) -> None:
        """Register subdirectories of `parent`. Each name's last path segment must be the base name."""
        self._parents |= dict.fromkeys(names, parent)

    def retire(self, names: Iterable[str]) -> None:
        """Mark directories for deletion, ignoring any created by other processes."""
        self._retired_at |= dict.fromkeys(
            self._parents.keys() & names, time.monotonic()
        )

    def remove_retired(self, after_seconds: float) -> None:
        """Delete directories retired at least `after_seconds` ago, and parents with none left registered."""
        cutoff = time.monotonic() - after_seconds
        for name in [
            name
            for name, retired_at in self._retired_at.items()
            if retired_at <= cutoff
        ]:
            del self._retired_at[name]
            parent = self._parents.pop(name)
            has_siblings = parent in self._parents.values()
            (parent.child(name.rpartition("/")[2]) if has_siblings else parent).remove()
