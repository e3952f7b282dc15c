"""Folder operations and small JSON file I/O on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any of a job's output paths already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} exists already and will not be overwritten")


def list_partition_folders(
    spark: SparkSession, path: str, column: str
) -> dict[int, str]:
    """Return the `column=N` partition folders by ascending N; empty if the table is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    # Fetch the listing as a single string to avoid one JVM call per name.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    partition_values = sorted(
        map(int, re.findall(rf"/{column}=(-?[0-9]+)[,}}]", listing))
    )
    return {value: f"{path}/{column}={value}" for value in partition_values}


def publish_folder(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Rename a staged folder to its final path so that readers do not see partial output."""
    require_paths_absent(spark, target_path)
    fs, hadoop_path = resolve_hadoop_path(spark, target_path)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {target_path}")


@contextmanager
def staging_folder(spark: SparkSession, sibling_path: str) -> Iterator[str]:
    """Yield a new staging path next to `sibling_path`, deleting anything unpublished on exit."""
    staging_path = f"{sibling_path.rstrip('/')}-staged-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)


def write_json(
    spark: SparkSession, path: str, content: Any, indent: int | None = 2
) -> None:
    """Write a small JSON document; fails if the file exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=indent).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by `write_json`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
