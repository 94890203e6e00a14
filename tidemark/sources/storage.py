"""Files that a job makes for itself in shared storage.

Spark writes and reads tables; this module adds the two things that a table
write cannot do: put a finished file in place only if its name is still free,
and take away what the job itself wrote.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import scratch_path


def _open(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as its object."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def publish_file(spark: SparkSession, written: str, target: str) -> bool:
    """Give the only Parquet file in folder ``written`` the name ``target``.

    Returns False, changing nothing, when that name is taken.  Of several
    writers at the same moment exactly one succeeds: on a local disk by a hard
    link, elsewhere by a rename, which fails on a taken name in HDFS and the
    stores that follow its rules.
    """
    fs, place = _open(spark, target)
    fs.mkdirs(place.getParent())
    source = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{written}/part-*"))[0].getPath()
    place = spark._jvm.org.apache.hadoop.fs.Path(fs.resolvePath(place.getParent()), place.getName())
    if place.toUri().getScheme() != "file":
        return not fs.exists(place) and fs.rename(source, place)
    files = spark._jvm.java.nio.file
    old, new = (spark._jvm.java.io.File(p.toUri().getPath()).toPath() for p in (fs.resolvePath(source), place))
    try:
        files.Files.createLink(new, old)
    except Py4JJavaError as err:
        if "FileAlreadyExistsException" in str(err.java_exception):
            return False
        raise
    return True


class OwnFolders:
    """Folders that this object has made and may remove again."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: set[str] = set()

    def made(self, path: str) -> str:
        """Note a folder that is about to be written."""
        self._made.add(path)
        return path

    def store(self, table: DataFrame, name: str) -> tuple[DataFrame, str]:
        """Write ``table`` to a new folder; what it holds now, and the folder."""
        path = self.made(scratch_path(self.spark, name))
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path), path

    def remove(self, path: str) -> bool:
        """Remove ``path`` if it is one of these folders or lies in one."""
        if not any(path == own or path.startswith(f"{own}/") for own in self._made):
            return False
        fs, place = _open(self.spark, path)
        self._made.discard(path)
        return fs.delete(place, True)
