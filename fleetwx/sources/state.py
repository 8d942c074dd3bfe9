"""Folders of state that later runs over the same input find again.

A folder's name follows from the files of its input: their paths, sizes and
modification times.  Other input, or input that has changed, never meets old state.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from fleetwx import session

_FINISHED = "_FINISHED"


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def input_key(spark: SparkSession, paths: list[str]) -> str:
    """A name for the content of some datasets, from the list of their files."""
    seen = []
    for path in paths:
        fs, jpath = _file_system(spark, path)
        if not fs.exists(jpath):
            continue
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            status = files.next()
            seen.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:32]


def stable_folder(spark: SparkSession, purpose: str, paths: list[str]) -> str:
    """The folder for ``purpose`` that belongs to these datasets, new or from an earlier run."""
    return os.path.join(session.shared_dir(spark), "fleetwx", "state", input_key(spark, paths), purpose)


def resumable_folder(spark: SparkSession, purpose: str, paths: list[str]) -> str:
    """The folder of the last run of ``purpose`` over these datasets if that was stopped, else a new one."""
    parent = stable_folder(spark, purpose, paths)
    fs, jpath = _file_system(spark, parent)
    runs = sorted(int(s.getPath().getName()[4:]) for s in fs.listStatus(jpath) if s.getPath().getName().startswith("run=")) if fs.exists(jpath) else []
    last = runs[-1] if runs else 0
    if last and not is_finished(spark, os.path.join(parent, f"run={last}")):
        return os.path.join(parent, f"run={last}")
    return os.path.join(parent, f"run={last + 1}")


def is_finished(spark: SparkSession, folder: str, marker: str = _FINISHED) -> bool:
    fs, jpath = _file_system(spark, os.path.join(folder, marker))
    return fs.exists(jpath)


def finish(spark: SparkSession, folder: str, marker: str = _FINISHED) -> None:
    """Mark the run in ``folder`` as complete, so that the next one starts anew."""
    fs, jpath = _file_system(spark, os.path.join(folder, marker))
    fs.create(jpath, True).close()
