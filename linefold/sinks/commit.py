"""Committing an output folder so that a stopped run can be finished.

A result is first written whole to an attempt folder beside the output, whose
name starts with a dot, so no reader takes it for data.  Then its file names
are recorded, its files are moved into the output one by one, and the
``_SUCCESS`` marker comes last.  Files appear in the output complete or not at
all, also where a store can't move a whole folder at once.

A run that stops while it moves files leaves some of them in the output and no
marker.  The next run finds the attempt that recorded them and moves the rest.
A run that stops earlier leaves the output untouched.  Files that no attempt
recorded belong to someone else, and the output is refused.  Only the attempt
folder made by the same run is ever removed; those of stopped runs stay beside
the output until their owner clears them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"
RECORD = "moved-files"


class OutputExists(RuntimeError):
    """The output folder holds a completed result or files of another origin."""


class Files:
    """Listing, moving and marking files wherever Spark can write."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """Names in a folder, none if it doesn't exist."""
        if not self.exists(path):
            return []
        return sorted(x.getPath().getName() for x in self._fs.listStatus(self._path(path)))

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def write(self, path: str, content: str = "") -> None:
        out = self._fs.create(self._path(path))
        out.write(bytearray(content.encode()))
        out.close()

    def read(self, path: str) -> str:
        source = self._fs.open(self._path(path))
        try:
            return bytes(source.readAllBytes()).decode()
        finally:
            source.close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def remove_folder(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


def visible(names: list[str]) -> list[str]:
    return [x for x in names if not x.startswith(("_", "."))]


def _attempts(path: str) -> tuple[str, str]:
    """The folder that holds attempts for an output, and how their names begin."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent or ("/" if path.startswith("/") else "."), f".{name}.attempt-"


def stage(df: DataFrame, path: str, fmt: str = "parquet", origin: str = "") -> str:
    """Write a result beside ``path`` and record its files; returns the attempt's folder.

    ``origin`` says what the result was made from.
    """
    parent, prefix = _attempts(path)
    attempt = f"{parent}/{prefix}{uuid.uuid4().hex}"
    df.write.format(fmt).save(f"{attempt}/data")
    files = Files(df.sparkSession, path)
    files.write(f"{attempt}/{RECORD}", "\n".join([origin, *visible(files.names(f"{attempt}/data"))]))
    return attempt


def publish(spark: SparkSession, attempt: str, path: str) -> Iterator[str]:
    """Move an attempt's files into place, one a step, and set the marker at the end."""
    files = Files(spark, path)
    files.make_folder(path)
    present = set(files.names(path))
    for name in files.read(f"{attempt}/{RECORD}").split("\n")[1:]:
        if name not in present:
            files.move(f"{attempt}/data/{name}", f"{path}/{name}")
            yield name
    files.write(f"{path}/{MARKER}")


def _stopped_attempt(files: Files, path: str, origin: str) -> str:
    """The attempt that the files in an unfinished output come from."""
    found = set(visible(files.names(path)))
    parent, prefix = _attempts(path)
    for name in files.names(parent):
        record = f"{parent}/{name}/{RECORD}"
        if name.startswith(prefix) and files.exists(record):
            made_from, *recorded = files.read(record).split("\n")
            if found <= set(recorded):
                if made_from != origin:
                    raise OutputExists(f"{path} holds a part of a result made from other input")
                return f"{parent}/{name}"
    raise OutputExists(f"{path} holds files that no stopped run recorded")


def commit(df: DataFrame, path: str, fmt: str = "parquet", resume: bool = False,
           origin: str = "") -> None:
    """Write ``df`` to ``path``, or with ``resume`` finish what a stopped run began there."""
    spark = df.sparkSession
    files = Files(spark, path)
    if files.exists(f"{path}/{MARKER}"):
        raise OutputExists(f"{path} holds a completed result ({MARKER}); not overwriting")
    if files.exists(path) and not resume:
        raise OutputExists(f"{path} exists without {MARKER}; resume=True finishes a stopped run")
    if visible(files.names(path)):
        for _ in publish(spark, _stopped_attempt(files, path, origin), path):
            pass
        return
    attempt = stage(df, path, fmt, origin)
    for _ in publish(spark, attempt, path):
        pass
    files.remove_folder(attempt)


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``path`` unless it is already committed there.

    Returns False when the folder was committed before (a replayed batch).
    """
    if Files(df.sparkSession, path).exists(f"{path}/{MARKER}"):
        return False
    commit(df, path, fmt, resume=True)
    return True
