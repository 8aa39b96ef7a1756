"""File and directory operations on any file system that Spark is configured for."""

import re
import uuid

from pyspark.sql import SparkSession

# Names of the files that Spark's writers create in an output directory.
_SPARK_OUTPUT_FILE_PATTERN = re.compile(r"_SUCCESS|part-\d+-[0-9a-f-]{36}.*")

# Paths created by this process. Nothing outside these paths is ever deleted.
_made_in_this_run: set[str] = set()


class SharedPath:
    """A local, HDFS or object-store path, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        entries = self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []
        return [entry.getPath().toString() for entry in entries]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None."""
        matches = self._fs.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def create(self, content: bytes) -> None:
        """Create the file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())
        _made_in_this_run.add(str(self))

    def move_over(self, target: "SharedPath") -> None:
        """Move this file to ``target``, overwriting it if it exists."""
        self._fs.mkdirs(target._path.getParent())
        if not target.exists() and self._fs.rename(self._path, target._path):
            return
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(
            *(self._fs.makeQualified(p._path) for p in (self, target)), rename_options
        )

    def make_folder(self) -> None:
        """Create this directory, which must not already exist."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)
        _made_in_this_run.add(str(self))

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._fs.deleteOnExit(temp_dir._path)
        return str(temp_dir)

    def remove_own(self) -> bool:
        """Delete this run's output under this path and return whether the path no longer exists.

        Pre-existing paths are preserved, as are files added externally to this run's directories.
        """
        path = self._fs.makeQualified(self._path)
        while path is not None and path.toString() not in _made_in_this_run:
            path = path.getParent()
        if path is not None and self.exists():
            self._remove_written(self._fs.getFileStatus(self._path))
        return not self.exists()

    def _remove_written(self, entry) -> bool:
        path = entry.getPath()
        if entry.isDirectory():
            can_delete = all(
                [self._remove_written(child) for child in self._fs.listStatus(path)]
            )
        else:
            can_delete = (
                _SPARK_OUTPUT_FILE_PATTERN.fullmatch(path.getName())
                or str(path) in _made_in_this_run
            )
        return bool(can_delete) and self._fs.delete(path, False)
