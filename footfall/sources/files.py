"""File system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        entries = self._system.listStatus(self._path(path))
        return sorted(entry.getPath().getName() for entry in entries)

    def any_data_entry(self, path: str) -> str | None:
        """Return the path of one directory entry that Spark would read, or None if none exists."""
        entries = self._system.listStatus(self._path(path)) if self.exists(path) else ()
        names = (entry.getPath().getName() for entry in entries)
        return next(
            (f"{path}/{name}" for name in names if not name.startswith(("_", "."))),
            None,
        )

    def version_of_file(self, path: str) -> str | None:
        """Return a fingerprint of a file's size and modification time, or None for a directory."""
        status = self._system.getFileStatus(self._path(path))
        return (
            f"{status.getLen()}@{status.getModificationTime()}"
            if status.isFile()
            else None
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")


class ScratchDirectory(HadoopFileSystem):
    """A new, uniquely named directory under `parent`. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{uuid4().hex}"

    def discard(self) -> None:
        self._system.delete(self._path(self.path), True)

    def discard_on_exit(self) -> None:
        self._system.deleteOnExit(self._path(self.path))
