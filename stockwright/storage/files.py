"""File and directory utilities for any file system that Spark supports."""

from __future__ import annotations

import re
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def plain_path(uri: str) -> str:
    """Return the percent-decoded path of a file URI, without its scheme or host."""
    return unquote(urlsplit(uri).path)


def literal_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so Spark readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_text(lines: DataFrame, directory: str, suffix: str) -> None:
    """Write one column as UTF-8 lines to a new ``directory``, naming part files with ``suffix``."""
    spark = lines.sparkSession
    lines.toDF("line").select(make_valid_utf8("line")).write.text(
        directory, lineSep="\n"
    )
    for name in list_directory(spark, directory):
        if name.startswith("part-"):
            file_system, source = resolve_hadoop_path(spark, f"{directory}/{name}")
            _, target = resolve_hadoop_path(
                spark, f"{directory}/{name.replace('.txt', suffix)}"
            )
            if not file_system.rename(source, target):
                raise OSError(f"could not rename {name} in {directory}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)
