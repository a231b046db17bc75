"""Versions of a stored table: rewrite it as a whole, then switch to the new files at once.

A table starts as plain files in its folder. A rewrite goes to a new folder
under ``_versions``, which readers of the plain files don't see. When all of it
is written, an empty marker file named after it is created. That is one step
for the file system, so readers find either the old table or the new one,
never a mixture, and a job that stops before it leaves the old table in
force. The newest marker tells the current version. Older versions stay until
somebody removes them; ``superseded`` lists them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

VERSIONS, CURRENT = "_versions", ".current"


class VersionConflict(RuntimeError):
    """The table changed while a new version of it was being written."""


def file_system(spark: SparkSession, location: str):
    """The Hadoop file system of a path, and the path itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _marked(spark: SparkSession, table: str) -> list[str]:
    fs, root = file_system(spark, table)
    # Some file systems refuse to look below a plain file, which a table may be.
    if not fs.exists(root) or not fs.getFileStatus(root).isDirectory():
        return []
    folder = file_system(spark, f"{table}/{VERSIONS}")[1]
    if not fs.exists(folder):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(folder))
    return sorted(name.removesuffix(CURRENT) for name in names if name.endswith(CURRENT))


def current_location(spark: SparkSession, table: str) -> str:
    """Where the files of the table's current version are."""
    marked = _marked(spark, table)
    return f"{table}/{VERSIONS}/{marked[-1]}" if marked else table


def new_version(spark: SparkSession, table: str) -> str:
    """An unused folder for the next version; it counts for nothing until ``switch`` names it."""
    marked = _marked(spark, table)
    number = int(marked[-1].split("-")[0]) + 1 if marked else 1
    return f"{table}/{VERSIONS}/{number:08d}-{uuid.uuid4().hex}"


def file_names(spark: SparkSession, location: str) -> set[str]:
    """All data files of the version stored at ``location``."""
    return set(spark.read.schema("created_at timestamp_ntz").parquet(location).inputFiles())


def switch(spark: SparkSession, table: str, version: str, replaced: str, files: set[str], read: str = "") -> None:
    """Make ``version`` the current one, if ``replaced`` still is and still has the ``files`` that were read.

    These files lie in its folder ``read``, or directly in it. Raises ``VersionConflict`` otherwise; the rewrite can then be done again.
    """
    if current_location(spark, table) != replaced or file_names(spark, replaced + read) != files:
        raise VersionConflict(f"{table} changed while it was rewritten")
    fs, marker = file_system(spark, version + CURRENT)
    fs.create(marker, False).close()


def superseded(spark: SparkSession, table: str) -> list[str]:
    """Folders of versions that no reader needs any more, oldest first, unfinished ones included."""
    fs, folder = file_system(spark, f"{table}/{VERSIONS}")
    if not fs.exists(folder):
        return []
    current = current_location(spark, table)
    folders = sorted(f"{table}/{VERSIONS}/{s.getPath().getName()}" for s in fs.listStatus(folder) if s.isDirectory())
    return [name for name in folders if name != current]
