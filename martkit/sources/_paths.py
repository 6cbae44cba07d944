"""Path checks shared by readers and writers, done through Hadoop's file system API so they hold on any store."""

from __future__ import annotations

import os
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme and authority included), without a trailing slash."""
    fs, jpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(jpath).toString()).rstrip("/")


def local_file(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system knows it when it lies on a local or mounted disk, else None."""
    fs, jpath = _fs_and_path(spark, path)
    uri = fs.makeQualified(jpath).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder (or file) exists and holds at least one visible file, at any depth."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def require_input(spark: SparkSession, path: str) -> None:
    """Stop before any work when an input folder is missing or holds no file."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input path does not exist: {path}")
    if not has_data_files(spark, path):
        raise FileNotFoundError(f"input path holds no data file: {path}")


def is_same_or_inside(spark: SparkSession, candidate: str, container: str) -> bool:
    """True when ``candidate`` equals ``container`` or lies below it."""
    c, p = qualified(spark, candidate), qualified(spark, container)
    return c == p or c.startswith(p + "/")


def refuse_overlap(spark: SparkSession, src: str, dst: str) -> None:
    """Rewriting a table into itself deletes the files being read, so reject equal or nested paths up front."""
    if is_same_or_inside(spark, dst, src) or is_same_or_inside(spark, src, dst):
        raise ValueError(f"target {dst} overlaps source {src}; write to a distinct path")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder; none when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def last_name(spark: SparkSession, path: str, pattern: str) -> str | None:
    """The last name in a folder, in name order, that fits a glob pattern, found without handing every name to Python."""
    literal = re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
    fs, names = _fs_and_path(spark, f"{literal}/{pattern}")
    found = fs.globStatus(names)  # in name order
    return found[len(found) - 1].getPath().getName() if found else None


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file that appears whole or not at all; False when the file exists already.

    The text is written under another name and renamed without replacing, which the store must do in one step
    (HDFS does). On a local disk it gets its name by a link, which fails when the name is taken.
    """
    if local := local_file(spark, path):
        return _create_local_text(local, text)
    jvm = spark.sparkContext._jvm
    fs, target = _fs_and_path(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    replace_nothing = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), replace_nothing)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def _create_local_text(path: str, text: str) -> bool:
    folder = os.path.dirname(path)
    os.makedirs(folder, exist_ok=True)
    draft = os.path.join(folder, f".{uuid.uuid4().hex}.draft")
    with open(draft, "x", encoding="utf-8") as stream:
        stream.write(text)
    try:
        os.link(draft, path)
    except FileExistsError:
        return False
    finally:
        os.unlink(draft)
    return True
