"""Helpers for small files and directories on any Hadoop-compatible file system (local, HDFS, S3)."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


class HadoopPath:
    """A Hadoop path wrapper for working with marker files, reports and temporary directories."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self._name = self._path.toString()

    def __str__(self) -> str:
        return self._name

    def __truediv__(self, name: str) -> "HadoopPath":
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the path is a file or is missing."""
        if not self._files.isDirectory(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def matches_anything(self) -> bool:
        """Return whether this path, which may be a glob pattern, matches any file or directory."""
        return bool(self._matches())

    def holds_parquet(self) -> bool:
        """Return whether the first data file at or under this path is a Parquet file."""
        for match in self._matches():
            files = self._files.listFiles(match.getPath(), True)
            while files.hasNext():
                name = files.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    return name.endswith(".parquet")
        return False

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def overwrite(self, content: bytes) -> None:
        """Overwrite the file in place. Not atomic: concurrent readers may see a partial file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def root_depth(self) -> int:
        """Return the number of leading directories before any glob pattern or file name."""
        segments = [name for name in self._path.toUri().getPath().split("/") if name]
        glob_depths = [
            depth for depth, name in enumerate(segments) if set(name) & set("*?[{")
        ]
        return (
            min(glob_depths)
            if glob_depths
            else len(segments) - self._files.isFile(self._path)
        )

    def create_folder(self, name: str) -> "OwnFolder":
        """Create a subdirectory, raising ``FileExistsError`` if the path already exists."""
        directory = OwnFolder(self._spark, f"{self}/{name}")
        if directory.exists() or not self._files.mkdirs(directory._path):
            raise FileExistsError(str(directory))
        return directory

    def _matches(self) -> Sequence:
        return self._files.globStatus(self._path) or []


class OwnFolder(HadoopPath):
    """A directory created by this run via ``create_folder``. Only these may be deleted."""

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def validate_paths(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Raise ``ValueError`` if a path is blank, an input is missing or an output overlaps a path."""
    if not all(location and str(location).strip() for location in [*inputs, *outputs]):
        raise ValueError("a location is empty")
    used_paths = [HadoopPath(spark, location) for location in inputs]
    for path in used_paths:
        if not path.matches_anything():
            raise ValueError(f"{path} does not exist")
    for location in outputs:
        output = HadoopPath(spark, location)
        for other in used_paths:
            if f"{output}/".startswith(f"{other}/") or f"{other}/".startswith(
                f"{output}/"
            ):
                raise ValueError(f"the output {output} overlaps {other}")
        used_paths.append(output)
