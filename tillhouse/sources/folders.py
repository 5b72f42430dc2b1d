"""Path utilities for any file system that Spark can access (HDFS, object stores, NFS)."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop file system, used for marker files and metadata rather than row data."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    def __str__(self) -> str:
        return self.location

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def names(self) -> Iterator[str]:
        """Yield this folder's entry names in arbitrary order, or nothing if it does not exist."""
        fs, path = self.hadoop()
        if fs.exists(path):
            entries = fs.listStatusIterator(path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def data_files(self) -> Iterator[str]:
        """Yield the relative paths of the files that Spark would read from this folder."""
        for name in self.names():
            if "=" in name:
                yield from (f"{name}/{child}" for child in (self / name).data_files())
            elif not name.startswith(("_", ".")):
                yield name

    def size(self) -> int:
        fs, path = self.hadoop()
        return fs.getFileStatus(path).getLen()

    def make_folder(self) -> None:
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def move_to(self, target: SharedPath) -> None:
        fs, path = self.hadoop()
        _, destination = target.hadoop()
        if fs.exists(destination):
            raise FileExistsError(target.location)
        if not fs.exists(destination.getParent()):
            fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self} to {target}")

    def write_bytes(self, content: bytes) -> None:
        fs, path = self.hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def uri(self) -> str:
        """Return the fully qualified URI, usable from any process in the cluster."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()
