"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, child: str = "") -> bool:
        """Return whether the directory, or the path `child` inside it, exists."""
        return self.file_system.exists(self.location.suffix(f"/{child}"))

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self.file_system.makeQualified(self.location).toString()

    def create(self, child: str, text: str = "") -> None:
        """Write `text` to a new file `child` in the directory."""
        with closing(
            self.file_system.create(self.location.suffix(f"/{child}"), False)
        ) as stream:
            stream.write(text.encode())

    def is_file(self) -> bool:
        return self.file_system.isFile(self.location)

    def modified_at(self) -> int:
        return self.file_system.getFileStatus(self.location).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list for a missing directory."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.location)
        return sorted(entry.getPath().getName() for entry in entries)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted names of entries that match the glob `pattern`."""
        entries = self.file_system.globStatus(self.location.suffix(f"/{pattern}")) or ()
        return sorted(entry.getPath().getName() for entry in entries)
