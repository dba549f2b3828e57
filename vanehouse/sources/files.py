"""File stream readers and small control files, on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Directory where Spark's file sink logs the files of committed batches.
SINK_METADATA_DIR = "_spark_metadata"


def build_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of modification time.

    By default, Spark silently skips files more than a week older than the newest one, which can
    happen after a move or a restore.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "3650000d")


class ControlFiles:
    """Write-once text files in one directory, accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._new_path(folder)
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._new_path(self._folder, name))

    def names(self, pattern: str) -> list[str]:
        """List the names that match a glob ``pattern``."""
        matches = self._system.globStatus(self._new_path(self._folder, pattern))
        return [status.getPath().getName() for status in matches or ()]

    def read(self, name: str, skip: int = 0) -> str:
        """Read the file as text, starting at byte offset ``skip``."""
        stream = self._system.open(self._new_path(self._folder, name))
        try:
            stream.seek(skip)
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self, name: str) -> None:
        """Create a directory if it does not exist."""
        self._system.mkdirs(self._new_path(self._folder, name))

    def publish(self, name: str, text: str) -> None:
        """Write the file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._folder, f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(
            temp_path, self._new_path(self._folder, name)
        ):
            raise FileExistsError(f"{self._folder.toString()}/{name}")
