"""Utilities for small files and directories on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._entry("")).toString()

    def create(self) -> None:
        self._files.mkdirs(self._entry(""))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if ``subfolder`` does not exist."""
        if not self.holds(subfolder):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(subfolder))
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def holds(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on paths that the caller created."""
        self._files.delete(self._entry(name), True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f".{name}.{uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory without overwriting an existing one."""
        self._files.mkdirs(self._entry(new_name).getParent())
        if self.holds(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
