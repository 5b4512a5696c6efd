"""Thin wrappers around the Hadoop FileSystem API, for any storage that Spark can access."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, name: str):
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


class Folder:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")
        self._store = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(self.child(name))

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory and the default file system."""
        return self._store.makeQualified(self._at("")).toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._store.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in ``subfolder``, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._store.listStatus(self._at(subfolder))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._store.getContentSummary(self._at(name)).getLength()

    def touch(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._store.createNewFile(self._at(name))

    def write_note(self, name: str, text: str) -> None:
        """Write a short string to a new file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write ``content`` to a new file."""
        with closing(self._store.create(self._at(name), False)) as stream:
            stream.write(content)

    def read_note(self, name: str) -> str | None:
        """Return the text written by ``write_note``, or None if the file does not exist."""
        if not self.has(name):
            return None
        with closing(self._store.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()


class TemporaryFolder(Folder):
    """A new folder under ``parent`` that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/cuadre-{uuid.uuid4().hex}")
        self._store.mkdirs(self._at(""))
        self._store.deleteOnExit(self._at(""))

    def remove(self) -> None:
        self._store.cancelDeleteOnExit(self._at(""))
        self._store.delete(self._at(""), True)
