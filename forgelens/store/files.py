"""File system operations missing from the DataFrame API, for any file system Spark supports."""

from pyspark.sql import DataFrame, SparkSession


def input_files(df: DataFrame) -> list[str]:
    """Return the same paths as ``df.inputFiles()`` without its two JVM calls per file."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    urls = string_utils.join("\n", df._jdf.inputFiles())
    return urls.split("\n") if urls else []


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.url = self._file_system.makeQualified(path).toString()

    def url_of(self, name: str) -> str:
        return f"{self.url}/{name}"

    def _path(self, name: str):
        return self._hadoop_path(self.url_of(name))

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._path(name))

    def names_in(self, name: str) -> list[str]:
        if not self.has(name):
            return []
        entries = self._file_system.listStatus(self._path(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._file_system.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, name: str, new_name: str) -> bool:
        """Rename a file unless the destination exists, and return whether it was renamed."""
        if self.has(new_name):
            return False
        return self._file_system.rename(self._path(name), self._path(new_name))

    def remove(self, name: str) -> None:
        self._file_system.delete(self._path(name), True)

    def remove_at_exit(self, name: str) -> None:
        self._file_system.deleteOnExit(self._path(name))
