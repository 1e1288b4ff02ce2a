"""Stored tables: read a finished Parquet table, or build and store it.

Nothing is ever deleted.  Every build writes a fresh attempt folder named
``attempt=<time>-<id>`` below the table folder; an attempt counts only when
its ``_SUCCESS`` marker exists, and readers take the newest complete one.  A
build that died half-way is therefore ignored, and a refresh replaces the
table as read without touching earlier files (their retention is up to the
operator of the shared folder).

A table built from files is kept apart by their names, sizes and times, so it is
built anew as soon as one of them changes, comes or goes.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def subfolders(spark: SparkSession, path: str, pattern: str) -> list[tuple[str, re.Match]]:
    """(full path, match) for each direct subfolder whose name matches ``pattern``."""
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs(spark, path)
    out = []
    for st in fs.listStatus(hpath):
        if st.isDirectory():
            m = re.fullmatch(pattern, st.getPath().getName())
            if m:
                out.append((f"{path.rstrip('/')}/{st.getPath().getName()}", m))
    return sorted(out, key=lambda t: t[0])


def new_attempt(path: str) -> str:
    """A fresh attempt folder below ``path``; names sort by creation time."""
    return f"{path.rstrip('/')}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_complete_attempt(spark: SparkSession, path: str) -> str | None:
    done = [p for p, _ in subfolders(spark, path, r"attempt=.+") if is_complete(spark, p)]
    return done[-1] if done else None


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the name, size and time of every file at or below ``paths``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    one = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(one).alias("files")).first()
    return hashlib.sha1(f"{row['n']} {row['files']}".encode()).hexdigest()[:12]


def stored_table(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    *,
    sources: Sequence[str] = (),
    refresh: bool = False,
) -> DataFrame:
    """Return the newest complete build at ``path``, building a new one when asked, missing or outdated.

    ``sources`` are the files and folders that ``build`` reads; a build made
    before one of them changed is outdated.
    """
    if sources:  # taken before the build, so that a change meanwhile leads to another build
        path = f"{path.rstrip('/')}/source={fingerprint(spark, sources)}"
    current = None if refresh else newest_complete_attempt(spark, path)
    if current is None:
        current = new_attempt(path)
        build().write.mode("errorifexists").parquet(current)
    return spark.read.parquet(current)


def default_store_path(spark: SparkSession, job: str, source_dir: str) -> str:
    """Stored-table location for ``job`` built from ``source_dir``, under the work folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/tables/{job}/{digest}"
