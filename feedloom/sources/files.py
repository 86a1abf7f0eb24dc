"""Small file-system helpers over the Hadoop FileSystem API, so paths work on HDFS,
object stores and local disks alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly inside `folder` (hidden and marker files skipped)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Bytes of each file directly inside `folder`, by file name."""
    fs, p = _fs(spark, folder)
    return {s.getPath().getName(): s.getLen() for s in fs.listStatus(p) if s.isFile()}


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    d = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def join(spark: SparkSession, parts: list[str], target: str) -> None:
    """One file with the bytes of `parts`, in order; a single part is moved instead."""
    if len(parts) == 1:
        return rename(spark, parts[0], target)
    fs, p = _fs(spark, target)
    copy_bytes = spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    out = fs.create(p, True)
    try:
        for part in parts:
            source, at = _fs(spark, part)
            stream = source.open(at)
            try:
                copy_bytes(stream, out, 1 << 20, False)
            finally:
                stream.close()
    finally:
        out.close()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create (or replace) a small file with the given bytes."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        if data:
            out.write(bytearray(data))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def copy(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one small file."""
    jvm = spark.sparkContext._jvm
    fs_src, s = _fs(spark, src)
    fs_dst, d = _fs(spark, dst)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(fs_src, s, fs_dst, d, False, conf):
        raise OSError(f"could not copy {src} to {dst}")
