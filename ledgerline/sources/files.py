"""File-system metadata helpers (no data is read)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark uses for it, for
    code in tasks that opens files by itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def folder_exists(spark: SparkSession, path: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers pass only what they wrote themselves."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of ``column`` for the ``column=value`` folders under ``root``,
    from a listing of the file system Spark is configured for."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    prefix = f"{column}="
    return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(path)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)]
