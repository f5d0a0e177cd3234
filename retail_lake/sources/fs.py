"""File-system operations through Hadoop's FileSystem API.

The same calls work on local disks, HDFS and object stores, which is why the
jobs go through the JVM's FileSystem instead of Python's ``os`` module.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    name: str
    size: int
    is_dir: bool
    modified: int = 0


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; the parent of ``dst`` is created if needed."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a path that the calling job created itself in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    """Entries of a directory (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        sp = st.getPath()
        out.append(FileInfo(sp.toString(), sp.getName(), int(st.getLen()), bool(st.isDirectory()), int(st.getModificationTime())))
    return out


def data_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """Data files of a snapshot, which is either one file or a directory of parts.

    Names starting with '_' or '.' (markers, checksums) are not data.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    st = fs.getFileStatus(p)
    if not st.isDirectory():
        return [FileInfo(p.toString(), p.getName(), int(st.getLen()), False, int(st.getModificationTime()))]
    return [
        f
        for f in list_dir(spark, path)
        if not f.is_dir and not f.name.startswith("_") and not f.name.startswith(".")
    ]


def table_files(spark: SparkSession, path: str) -> set[tuple[str, int, int]]:
    """Path, size and modification time of every data file of a table, partition folders included."""
    found = {(f.path, f.size, f.modified) for f in data_files(spark, path)}
    for f in list_dir(spark, path):
        if f.is_dir and not f.name.startswith(("_", ".")):
            found |= table_files(spark, f.path)
    return found


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def unique_name(base: str) -> str:
    return f"{base}.{uuid.uuid4().hex[:12]}"


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the cluster's shared checkpoint folder.

    The base is the session's ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the SparkContext); there is no machine-local fallback, since
    executors on other hosts must see the same files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared working folder")
    return f"{base.rstrip('/')}/retail_lake/{unique_name(job)}"
