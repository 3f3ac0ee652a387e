"""Direct file I/O from Spark tasks through PyArrow file systems.

Supports mounted directories, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from assaykit.storage.files import absolute_uri


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that ``FileSystem.from_uri`` accepts."""
    return re.sub("^s3[an]:", "s3:", absolute_uri(spark, path))


def put_file(file_system: FileSystem, path: str, content: Iterable[bytes]) -> int:
    """Write a hidden temporary file, rename it to ``path`` and return its size in bytes.

    The write is atomic, so a retried task can safely repeat it.
    """
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path) as stream:
        bytes_written = sum(map(stream.write, content))
    file_system.move(temp_path, path)
    return bytes_written
