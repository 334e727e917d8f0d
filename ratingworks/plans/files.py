"""Moving finished folders into place."""

from __future__ import annotations

from pyspark.errors.exceptions.captured import convert_exception
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def move_once(spark: SparkSession, source: str, target: str) -> bool:
    """Rename the folder ``source`` to ``target`` in one step, unless ``target`` exists; returns whether it was moved."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    new.getFileSystem(conf).mkdirs(new.getParent())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.getFileSystem(conf).getUri(), conf)
    try:
        files.rename(files.makeQualified(old), files.makeQualified(new), options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName() or new.getFileSystem(conf).exists(new):
            return False
        raise convert_exception(error.java_exception) from None
    return True


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in order; none if it doesn't exist."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(found) if s.isDirectory()) if files.exists(found) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(found, True)
