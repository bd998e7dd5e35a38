"""File operations through Hadoop's FileSystem API, so any storage URI works.

Only small metadata (schemas, fingerprints, markers) is written here; table
data always moves through Spark's readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Creates a small UTF-8 file; returns False, changing nothing, if it already exists.

    Files are written once and never replaced: versions get new names.
    """
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        return False
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    """Reads a small UTF-8 file, or None when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def latest_version(spark: SparkSession, folder: str, suffix: str = "") -> tuple[int, str] | None:
    """(number, text) of the highest-numbered file ``<number><suffix>`` in a folder."""
    numbers = [int(n[: len(n) - len(suffix)]) for n in list_names(spark, folder)
               if n.endswith(suffix) and n[: len(n) - len(suffix)].isdigit()]
    if not numbers:
        return None
    top = max(numbers)
    return top, read_text(spark, f"{folder}/{top:012d}{suffix}") or ""


def write_version(spark: SparkSession, folder: str, number: int, text: str, suffix: str = "") -> bool:
    """Writes version ``number`` of a small file kept as numbered files in ``folder``."""
    return write_new_text(spark, f"{folder}/{number:012d}{suffix}", text)


def escape_glob(path: str) -> str:
    """Escapes the characters Hadoop would read as a glob, such as ``[``."""
    out = []
    for ch in path:
        if ch in "[]{}*?\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a table stored at ``path``.

    A table may be a folder of files or a single file. The stream source wants
    a folder or a glob, so a single file is named by a glob that matches only
    that file (its last character as a one-letter class).
    """
    if is_dir(spark, path):
        return escape_glob(path)
    head, last = path[:-1], path[-1]
    return f"{escape_glob(head)}[{escape_glob(last)}]"
