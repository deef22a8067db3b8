"""File access through the Hadoop FileSystem API, supporting any path that Spark can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for doubles, since prices and ratios rarely repeat."""
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return df.write.format("parquet").options(**encoding_options)


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a ``parquet_writer`` for persistent tables, using Zstandard because Snappy barely compresses prices."""
    return parquet_writer(df).option("compression", "zstd")


class Files:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the absolute path as a percent-encoded URI, as expected by tools other than Spark."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def remove_folder(self, directory: str) -> None:
        self._system.delete(self._path(directory), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, temp_dir: str, path: str) -> None:
        """Commit a fully written directory by renaming it to ``path``, so readers never see partial output."""
        # If another job creates the destination first, Hadoop moves the source inside it instead of failing.
        nested_path = f"{path}/{self._path(temp_dir).getName()}"
        if (
            self.exists(path)
            or not self._system.rename(self._path(temp_dir), self._path(path))
            or self.exists(nested_path)
        ):
            raise FileExistsError(f"{path} was written by another job")

    def claim(self, directory: str) -> None:
        """Mark an output directory as safe for later runs to overwrite. Fail if it is non-empty and unmarked."""
        parent, _, name = directory.rstrip("/").rpartition("/")
        marker_path = f"{parent}/_{name}.tidemark"
        if self.exists(marker_path):
            return
        if self.names_in(directory):
            raise FileExistsError(
                f"{directory} is not an earlier output of this job, and will not be overwritten"
            )
        self.write_text(marker_path, "")
