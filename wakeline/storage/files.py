"""File operations that the DataFrame API lacks, implemented with Spark's Hadoop client."""

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the input files of ``df`` in a ``value`` column, without collecting them to Python."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark)


class FileSystem:
    """Hadoop file system client for ``path``, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, escaped as in Spark's file listings."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._hadoop.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_absent(self, source: str, target: str) -> bool:
        """Rename ``source`` to ``target`` unless it already exists. Return True on success."""
        return not self.exists(target) and self._hadoop.rename(
            self._path(source), self._path(target)
        )

    def remove(self, directory: str) -> None:
        self._hadoop.delete(self._path(directory), True)

    def remove_at_exit(self, directory: str) -> None:
        self._hadoop.deleteOnExit(self._path(directory))
