"""Small file-system helpers over Hadoop's FileSystem API.

Paths may be on any Hadoop file system (local, HDFS, ABFS, S3A), so listing,
renaming and existence checks go through the JVM's FileSystem rather than
Python's ``os`` module, which would only see the driver's local disk.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """One entry of a folder listing."""

    name: str
    path: str
    size_bytes: int
    modified_at: datetime
    is_dir: bool


@lru_cache(maxsize=1)
def _path_class(jvm):
    # Every part of the dotted name is looked up in the JVM, which takes longer than most file operations.
    return jvm.org.apache.hadoop.fs.Path


def _jvm_path(spark: SparkSession, path: str):
    return _path_class(spark.sparkContext._jvm)(path)


def _fs(spark: SparkSession, path: str):
    p = _jvm_path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_entries(spark: SparkSession, folder: str) -> list[Entry]:
    """Entries directly inside ``folder``; an absent folder raises FileNotFoundError."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        raise FileNotFoundError(folder)
    out = []
    for st in fs.listStatus(p):
        sp = st.getPath()
        out.append(Entry(
            name=sp.getName(),
            path=sp.toString(),
            size_bytes=int(st.getLen()),
            modified_at=datetime.fromtimestamp(st.getModificationTime() / 1000.0, tz=timezone.utc),
            is_dir=bool(st.isDirectory()),
        ))
    return out


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; ``dst`` must not exist yet."""
    fs, s = _fs(spark, src)
    d = _jvm_path(spark, dst)
    parent = d.getParent()
    if parent is not None:
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move the file ``src`` to ``dst``; the file system replaces an existing ``dst``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = _jvm_path(spark, src), _jvm_path(spark, dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), conf)
    context.mkdir(d.getParent(), None, True)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(s, d, options)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a staging path that the calling job created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` on its file system."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def uuid_hex(n: int = 12) -> str:
    """A short random name part for staging folders."""
    import uuid
    return uuid.uuid4().hex[:n]
